"""Small labelled datasets for bootstrapping the secret and URL classifiers until reviewed labels are available.

All rows are synthetic and generated from a seed. None is a real credential or is meant to name a real site.
"""

import random
import string
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chalklake.llm.expressions import constant_table
from chalklake.llm.secret_scan import CONTEXT_CHARS, DICTIONARY

# Variable names that values are assigned to, and paths of the files that contain them.
_CREDENTIAL_NAMES = """
    access_token api_key apiKey auth AWS_SECRET_ACCESS_KEY client_secret DB_PASSWORD password pwd secret token TOKEN
""".split()
_IDENTIFIER_NAMES = "build checksum commit digest etag hash id md5 order request_id revision sha256 trace".split()
_PRODUCTION_PATHS = (
    "",
    "blog",
    "crawl/web",
    ".env",
    "config/prod.yml",
    "deploy/settings.py",
    "src/client.js",
)
_SAMPLE_PATHS = (
    "README.md",
    "docs/setup.md",
    "examples/demo.py",
    "tests/fixtures.json",
)

# Keywords for gambling, adult, drug, advertising and scam sites, and for benign sites.
_BLOCKED_WORDS = """
    bet bets betting casino jackpot lotto poker roulette slots adult cams escort nude porn xxx meds pharma pills
    steroids viagra ads adserver affiliate banner clicks popunder track tracker cracked giveaway payday phish
    replica scam spam warez
""".split()
_SPAM_WORDS = "best bonus cheap easy fast free hot mega top win".split()
_BENIGN_WORDS = """
    academy archive art books city code college cooking daily docs energy forum garden guide health history
    journal kitchen learn library maps museum music nature news open photo press recipes research review school
    science sport studio tech theatre travel university weather wiki
""".split()
_SECTIONS = "about articles blog de en es fr id index page posts pt wiki".split()

_BASE62 = string.ascii_letters + string.digits


def generate_labelled_findings(
    spark: SparkSession, rows: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate synthetic findings with `path`, `before`, `value`, `after` and an `is_secret` label."""
    draw = random.Random(seed)
    schema = (
        "path: string, before: string, value: string, after: string, is_secret: boolean"
    )
    return constant_table(spark, (_random_finding(draw) for _ in range(rows)), schema)


def generate_labelled_urls(
    spark: SparkSession, rows: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate synthetic rows with a `url` and a `blocked` label."""
    draw = random.Random(seed)
    return constant_table(
        spark,
        (_random_labelled_url(draw) for _ in range(rows)),
        "url: string, blocked: boolean",
    )


def _random_text(draw: random.Random, alphabet: str, *lengths: int) -> str:
    return "".join(draw.choices(alphabet, k=draw.choice(lengths)))


def _random_pseudoword(draw: random.Random, num_syllables: int) -> str:
    def random_syllable() -> str:
        return (
            draw.choice("bcdfghklmnprstvw")
            + draw.choice("aeiou")
            + draw.choice(["", "", *"lnrst"])
        )

    return "".join(random_syllable() for _ in range(num_syllables))


def _random_provider_key(draw: random.Random) -> str:
    prefix = draw.choice(
        ["AIza", "eyJ", "ghp_", "glpat-", "hf_", "sk-", "sk_live_", "xoxb-"]
    )
    aws_key = "AKIA" + _random_text(draw, string.ascii_uppercase + "234567", 16)
    pem_body = _random_text(draw, _BASE62 + "+/", 64, 256)
    pem_key = "-----BEGIN PRIVATE KEY-----" + draw.choice(
        ["", f"\n{pem_body}\n-----END PRIVATE KEY-----"]
    )
    return draw.choices(
        [prefix + _random_text(draw, _BASE62, 20, 32, 36, 48), aws_key, pem_key],
        [4, 2, 1],
    )[0]


def _random_value(draw: random.Random) -> str:
    alphabet = draw.choice(
        [
            "0123456789abcdef",
            "0123456789abcdef",
            "0123456789ABCDEF",
            _BASE62,
            _BASE62 + "+/",
        ]
    )
    value = _random_text(draw, alphabet, 16, 24, 32, 40, 64)
    return (
        str(uuid.UUID(int=draw.getrandbits(128), version=4))
        if draw.random() < 0.1
        else value
    )


def _random_password(draw: random.Random) -> str:
    memorable = (
        _random_pseudoword(draw, 3).capitalize()
        + str(draw.randrange(10, 9999))
        + draw.choice(["", *"!#%"])
    )
    return draw.choice([memorable, _random_text(draw, _BASE62 + "!#@", 10, 12, 14)])


def _random_benign_value(draw: random.Random) -> str:
    words = draw.sample(DICTIONARY, draw.randint(2, 4))
    name = "_".join(words)
    identifiers = [
        name,
        name.upper(),
        "-".join(words),
        ".".join(words),
        "".join(map(str.capitalize, words)),
    ]
    placeholders = [
        f"${{{name.upper()}}}",
        f"<{name}>",
        draw.choice("xX0*") * draw.randint(8, 40),
    ]
    return draw.choice([*identifiers, *placeholders])


def _random_long_token(draw: random.Random) -> str:
    word = _random_pseudoword(draw, draw.randint(7, 10))
    number = _random_text(draw, string.digits, 16, 19, 22)
    return draw.choice(
        [word.upper(), number, "/".join([*draw.sample(_BENIGN_WORDS, 3), number[:4]])]
    )


def _random_finding(draw: random.Random) -> dict:
    generators: list[Callable] = [
        _random_provider_key,
        _random_value,
        _random_password,
        _random_benign_value,
        _random_long_token,
    ]
    generator = draw.choices(generators, [2, 5, 2, 3, 1])[0]
    names = draw.choice([_CREDENTIAL_NAMES, _CREDENTIAL_NAMES, _IDENTIFIER_NAMES, None])
    path = draw.choice(_PRODUCTION_PATHS * 2 + _SAMPLE_PATHS)
    before, after = (
        " ".join(_random_pseudoword(draw, draw.randint(1, 3)) for _ in range(5))
        for _ in range(2)
    )

    quote = draw.choice(['"', '"', "'", ""]) if names else ""
    before += (
        f" {draw.choice(names)}{draw.choice([' = ', '=', ': '])}{quote}"
        if names
        else " "
    )
    if names is _CREDENTIAL_NAMES and draw.random() < 0.1:
        before, quote = "Authorization: Bearer ", ""
    is_sample = draw.random() < 0.1
    after = f"{quote} {draw.choice(['# example', '(dummy value)', '# fake']) if is_sample else after}"

    has_credential_name = names is _CREDENTIAL_NAMES
    is_live_password = (
        generator is _random_password
        and has_credential_name
        and path in _PRODUCTION_PATHS
        and not is_sample
    )
    return {
        "path": path,
        "before": before[-CONTEXT_CHARS:],
        "value": generator(draw),
        "after": after[:CONTEXT_CHARS],
        "is_secret": generator is _random_provider_key
        or (generator is _random_value and has_credential_name)
        or is_live_password,
    }


def _random_labelled_url(draw: random.Random) -> dict:
    def random_benign_word() -> str:
        return draw.choice(
            [draw.choice(_BENIGN_WORDS), _random_pseudoword(draw, draw.randint(2, 3))]
        )

    def random_name(use_blocked_word: bool) -> str:
        words = [
            draw.choice(_BLOCKED_WORDS) if use_blocked_word else random_benign_word()
        ]
        if draw.random() < 0.6:
            use_spam_word = draw.random() < (0.5 if use_blocked_word else 0.03)
            words.insert(
                draw.randrange(2),
                draw.choice(_SPAM_WORDS) if use_spam_word else random_benign_word(),
            )
        return draw.choice(["-", ""]).join(words)

    blocked = draw.random() < 0.35
    signal_in_host = draw.random() < 0.75
    subdomain = draw.choice(["", "", "www.", "m.", "blog.", "cdn."])
    host = f"{subdomain}{random_name(blocked and signal_in_host)}.{draw.choice(['com', 'net', 'org', 'info', 'io', 'de'])}"
    slug = (
        random_name(not signal_in_host and blocked)
        if not signal_in_host
        else str(draw.randrange(10_000))
    )
    path = f"/{draw.choice(_SECTIONS)}/{slug}{draw.choice(['', '/', '.html'])}"
    return {"url": f"https://{host}{path}", "blocked": blocked}
