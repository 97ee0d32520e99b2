"""Keyed surrogate generation for individual entities, preserving their kind, gender, script and format."""

import hashlib
import hmac
import re
import string
import unicodedata
from collections.abc import Sequence
from itertools import count

from chalklake.llm.entities import (
    GIVEN_NAMES,
    NUMBER_KINDS,
    iban_remainder,
    luhn_remainder,
)

# Lengthen the surrogate each time this many collisions occur, so a small value space cannot be exhausted.
ATTEMPTS_PER_LENGTH = 4

# Classes of interchangeable characters: digits, then Latin, Cyrillic and Greek vowels and consonants.
_CHAR_CLASSES = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)

# Surname and patronymic suffixes that indicate gender.
_GENDERED_ENDINGS = "dóttir ova ová ska ski son ая ев ева евич евна ий ин ина ов ова ович овна ας ης ος ου".split()

# IPv4 octet ranges by digit count.
_OCTET_RANGES = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}

# Matches an IPv6 group without its leading zeros, so matches are the same in compressed and expanded notation.
_HEX_GROUP = re.compile("[1-9a-f][0-9a-f]*", re.IGNORECASE)


class _KeyedRandom:
    """Deterministic HMAC-based RNG seeded by a secret key and a label. Reveals nothing of the label without the key."""

    def __init__(self, key: bytes, *label: object):
        self._key = key
        self._label = "\0".join(map(str, label))
        self._counter = count()

    def choice(self, options: Sequence):
        digest = hmac.digest(
            self._key, f"{self._label}\0{next(self._counter)}".encode(), hashlib.sha256
        )
        return options[int.from_bytes(digest) % len(options)]


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate for an entity. Increment `attempt` to get another candidate."""
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    if kind == "email":
        local, domain = value.split("@")
        domain, tld = domain.rsplit(".", 1)
        *prefix, local = local.rpartition("'")
        return f"{''.join(prefix)}{_scramble_text(local + '0' * extra_length, rng)}@{_scramble_text(domain, rng)}.{tld}"
    if kind == "ip":
        return ".".join(
            str(rng.choice(range(256) if extra_length else _OCTET_RANGES[len(octet)]))
            for octet in value.split(".")
        )
    if kind == "ipv6":
        return value[:4] + _HEX_GROUP.sub(
            lambda group: _random_hex(4 if extra_length else len(group[0]), rng),
            value[4:],
        )
    if kind == "iban":
        country = value[:2]
        account = _scramble_text(value[4:], rng)
        return f"{country}{98 - iban_remainder(country + '00' + account):02}{account}"
    if kind == "card":
        body = value[0] + _scramble_text(value[1:-1], rng)
        return body + str(-luhn_remainder(body + "0") % 10)
    if kind in NUMBER_KINDS:
        return rng.choice("2345678") + _scramble_text(
            value[1:] + "0" * (extra_length // ATTEMPTS_PER_LENGTH), rng
        )
    if names := GIVEN_NAMES.get((kind, _unicode_script(value[0]))):
        if value in names and not attempt:
            # Map known names through a keyed cyclic permutation so they never collide with one another.
            cycle = sorted(
                names, key=lambda name: hmac.digest(key, name.encode(), hashlib.sha256)
            )
            return cycle[cycle.index(value) - 1]
        return "-".join(rng.choice(names) for _ in range(2 + extra_length))
    suffix = max(
        (ending for ending in _GENDERED_ENDINGS if value[2:].endswith(ending)),
        key=len,
        default="",
    )
    stem = value.removesuffix(suffix)
    return _scramble_text(stem + stem[-2:].lower() * extra_length, rng) + suffix


def match_format(original: str, kind: str, surrogate: str) -> str:
    """Format the surrogate to match the punctuation and case of the original mention."""
    if kind in NUMBER_KINDS:
        digits = iter(surrogate)
        return "".join(
            next(digits) if char.isalnum() else char for char in original
        ) + "".join(digits)
    if kind == "ipv6":
        groups = iter(
            _HEX_GROUP.findall(surrogate.upper() if original.isupper() else surrogate)
        )
        return _HEX_GROUP.sub(lambda _: next(groups), original)
    if kind == "email":
        case_template = original.ljust(len(surrogate))
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(case_template, surrogate)
        )
    return surrogate


def _random_hex(num_digits: int, rng: _KeyedRandom) -> str:
    return f"{rng.choice(range(16 ** (num_digits - 1), 16**num_digits)):x}"


def _unicode_script(char: str) -> str:
    return unicodedata.name(char, "?").split()[0]


def _replacement_chars(char: str) -> Sequence[str]:
    """Return possible replacements for a lowercase character: its class, or else nearby letters of the same script."""
    base_char = unicodedata.normalize("NFD", char)[0]
    if char_class := next(
        (members for members in _CHAR_CLASSES if base_char in members), None
    ):
        return char_class
    if not char.isalnum():
        return char
    block = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    category_and_script = unicodedata.category(char), _unicode_script(char)
    return [
        other
        for other in block
        if (unicodedata.category(other), _unicode_script(other)) == category_and_script
    ]


def _scramble_text(text: str, rng: _KeyedRandom) -> str:
    replacements = (rng.choice(_replacement_chars(char.lower()[0])) for char in text)
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(text, replacements)
    )
