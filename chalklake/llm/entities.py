"""Detection of personally identifiable information (PII) in a single text."""

from collections.abc import Iterator
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

import regex

# Common given names, by gender and script.
GIVEN_NAMES = {
    (
        "female",
        "LATIN",
    ): """
        Aisha Alice Ana Anna Camille Carmen Claire Dewi Elena Elizabeth Emily Emma Fatima Greta Hannah Ingrid Isabel
        Jane Jennifer Julia Laura Linda Lucía Maria Marie Mary Olivia Priya Sarah Siti Sofia Susan
    """.split(),
    (
        "male",
        "LATIN",
    ): """
        Ahmed Andrew Antonio Budi Carlos Daniel David Diego François Hans Hiroshi Jacques James Javier John José Juan
        Klaus Luis Lukas Marco Michael Omar Paul Peter Pierre Rahul Richard Robert Stefan Thomas William
    """.split(),
    (
        "female",
        "CYRILLIC",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "male",
        "CYRILLIC",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("female", "GREEK"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "male",
        "GREEK",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics, grouped by the gender they imply.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra".split(),
    "male": "Herr Monsieur Mr Señor Sr".split(),
    "given": "Dr Prof".split(),
}

# Particles that can precede a family name.
PARTICLES = (
    "bin, binti, da, de, de la, del, della, di, du, van, van den, van der, von".split(
        ", "
    )
)

NAME_KINDS = ("female", "male", "given", "family")
NUMBER_KINDS = ("card", "iban", "ssn", "phone")

_CARD_NETWORK_DIGITS = "23456"
_NON_PERSONAL_IPS = ("0.0.0.0", "127.0.0.1", "255.255.255.0", "255.255.255.255")
_GENDERS = {
    name: gender for (gender, _), names in GIVEN_NAMES.items() for name in names
}
_TITLE_GENDERS = {
    title: gender for gender, titles in TITLES.items() for title in titles
}

_ALNUM = r"\p{L}\p{N}"
_NAME = r"(?:O'|Mc)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_EMAIL_LOCAL_PART = rf"(?:[Oo]')?[{_ALNUM}][{_ALNUM}._%+-]{{0,63}}+"
_EMAIL = (
    rf"(?<email>{_EMAIL_LOCAL_PART}@(?:[{_ALNUM}-]{{1,63}}+\.){{1,8}}\p{{L}}{{2,24}}+)"
)
_IBAN = r"(?<iban>[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: [0-9]{4}){2,6}(?: [0-9]{1,3})?))"
_IPV6 = r"(?i:(?<ipv6>(?:[23][0-9a-f]|f[cde])[0-9a-f]{2}(?:::?[0-9a-f]{1,4}+){2,7}+)(?![.:][0-9a-f]))"
_NUMBERS = (
    r"(?<card>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})",
    r"(?<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})",
    r"(?<![0-9]\.)(?<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\.[0-9])",
    r"(?:\+[0-9]{1,3}[ .-]?)?(?<phone>(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4})",
    r"\+(?:[0-9]{1,3}(?: ?\(0\) ?|[ .-])|[17]|[0-9]{2})(?<phone>[0-9](?:[ .-]?[0-9]){7,11})",
)
_KNOWN_GIVEN_NAME = rf"(?<given>{'|'.join(_GENDERS)})"
_TITLE_PREFIX = (
    rf"(?<title>{'|'.join(_TITLE_GENDERS)})\.?(?: (?<given>{_NAME})(?= \p{{Lu}}))?"
)
_MIDDLE = rf"{_KNOWN_GIVEN_NAME}|\p{{Lu}}\.|(?<family>\p{{Lu}}\p{{Ll}}+(?:вич|вна))"
_PARTICLE = rf"(?:(?:{'|'.join(PARTICLES)}) )?"
_NAME_CONTINUATION = rf"\.? {_PARTICLE}\p{{Lu}}"
_PERSON = rf"(?={_NAME}{_NAME_CONTINUATION})(?:{_TITLE_PREFIX}|{_KNOWN_GIVEN_NAME}) (?:(?:{_MIDDLE}) ){{0,3}}{_PARTICLE}(?<family>{_NAME})"

# Text that does not match this pattern has no mentions. It needs no backtracking, so RE2 checks it in one fast pass.
PREFILTER_PATTERN = (
    r"[^ ]@|[0-9](?:[ .()-]{0,2}[0-9]){7}|(?:\.[0-9]+){3}|[A-Z]{2}[0-9]{2}[A-Z0-9]|[0-9a-fA-F]::?[0-9a-fA-F]+:"
    rf"|(?:{'|'.join(_TITLE_GENDERS | _GENDERS)}){_NAME_CONTINUATION}"
)

_ANY_ENTITY = rf"{_EMAIL}|(?=[0-9+(])(?:{'|'.join(_NUMBERS)})|{_IBAN}|{_IPV6}|{_PERSON}"
_MENTION = regex.compile(rf"(?<![{_ALNUM}])(?:{_ANY_ENTITY})(?![{_ALNUM}])")
_STANDALONE_NAME = regex.compile(rf"(?<![{_ALNUM}]){_NAME}(?![{_ALNUM}])")


class Mention(NamedTuple):
    """A PII span in code point offsets, with its entity `kind` and normalized `value`."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return all non-overlapping PII mentions, sorted by position.

    A person's name is a known given name or a title followed by a capitalised name. Other known given names,
    patronymics, initials and a particle may appear in between; initials and particles are not reported.
    Once a name part is detected, its standalone occurrences elsewhere in the text are reported too.
    """
    mentions = [
        mention
        for match in _MENTION.finditer(text)
        for mention in _mentions_from_match(match)
        if _is_valid(mention)
    ]
    kind_by_name = {
        mention.value: mention.kind
        for mention in mentions
        if mention.kind in NAME_KINDS
    }
    if not kind_by_name:
        return mentions
    gaps = zip(
        [0, *(mention.end for mention in mentions)],
        [*(mention.start for mention in mentions), len(text)],
    )
    standalone_matches = (
        match
        for start, end in gaps
        for match in _STANDALONE_NAME.finditer(text, start, end)
        if match[0] in kind_by_name
    )
    return sorted(
        [
            *mentions,
            *(
                Mention(*match.span(), kind_by_name[match[0]], match[0])
                for match in standalone_matches
            ),
        ]
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN mod-97 checksum, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _mentions_from_match(match: "regex.Match") -> Iterator[Mention]:
    spans = (
        (*span, group)
        for group in _MENTION.groupindex
        if group != "title"
        for span in match.spans(group)
    )
    for start, end, group in sorted(spans):
        raw_value = match.string[start:end]
        kind = (
            (_GENDERS.get(raw_value) or _TITLE_GENDERS[match["title"]])
            if group == "given"
            else group
        )
        yield Mention(start, end, kind, _normalize_entity(kind, raw_value))


def _normalize_entity(kind: str, raw_value: str) -> str:
    """Return the canonical form of an entity, or an empty string for an invalid IPv6 address."""
    if kind == "ipv6":
        try:
            return IPv6Address(raw_value).compressed
        except AddressValueError:
            return ""
    if kind in NUMBER_KINDS:
        return "".join(filter(str.isalnum, raw_value))
    return raw_value.lower() if kind == "email" else raw_value


def _is_valid(mention: Mention) -> bool:
    value = mention.value
    if mention.kind == "ip":
        return value not in _NON_PERSONAL_IPS and max(map(int, value.split("."))) < 256
    if mention.kind == "card":
        return value[0] in _CARD_NETWORK_DIGITS and luhn_remainder(value) == 0
    if mention.kind == "iban":
        return iban_remainder(value) == 1
    return bool(value)
