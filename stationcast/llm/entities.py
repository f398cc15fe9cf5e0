"""PII detection in text: addresses, identifying numbers and person names."""

import re
import unicodedata
from collections.abc import Iterator, Mapping
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

import regex

# Common given names by gender, in the Latin, Cyrillic and Greek scripts.
_GIVEN_NAMES = {
    "female": (
        "Alice Anna Barbara Camille Carmen Claudia Elizabeth Emma Isabel Jane Jennifer Julia Laura "
        "Linda Lucía Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Sabine Sarah "
        "Sophie Susan Ursula Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна "
        "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία"
    ),
    "male": (
        "Andreas Antonio Carlos Charles Daniel David François Hans Jacques James Javier John José "
        "Joseph Juan Jürgen Klaus Manuel Michael Nicolas Paul Peter Pierre Richard Robert Stefan "
        "Thomas William Wolfgang Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей "
        "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος"
    ),
}
GIVEN_NAMES = {
    name: gender for gender, names in _GIVEN_NAMES.items() for name in names.split()
}
# Honorifics that precede a surname.
TITLES = frozenset("Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Sr Sra Srta".split())
# Name particles that can precede a surname.
PARTICLES = "da de del den der di du la le van von".split()

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"
_NATIONAL_PHONE = (
    r"\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\d{3}[.-]\d{3}[.-]\d{4}"
    r"|(?<!\d[ ])(?:\d{3}[ ]\d{3}[ -]\d{4}|0[1-9](?:[ .]\d\d){4})(?![ ]\d)"
)
# The country code is excluded from a phone entity, so a number resolves the same with or without it.
_NUMBERS = re.compile(
    rf"""(?<![\w+])(?<!\d[.-])(?:
        (?P<iban>[A-Z]{{2}}\d\d(?:[ ]?[A-Z0-9]{{4}}){{2,7}}(?:[ ]?\d{{1,3}})?)
      | (?P<card>\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}})
      | (?P<ssn>\d{{3}}-\d\d-\d{{4}})
      | (?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})
      | (?<!:{_HEX}{{2}}:)(?:
            (?P<mac>{_HEX}{{2}}(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}}))
          | (?P<ipv6>(?:{_HEX}{{0,4}}:){{2,7}}{_HEX}{{1,4}})
        )(?!:[\w:])
      | (?P<country>\+\d{{1,3}}?[ .-]?)?
        (?P<phone>{_NATIONAL_PHONE}|(?(country)(?:\d{{7,12}}|\d{{1,4}}(?:[ .-]\d{{2,8}}){{1,4}})|(?!)))
    )(?!\w|[.-]\d)""",
    re.VERBOSE | re.ASCII,
)
_DIGIT = re.compile("[0-9]")
_EMAIL = re.compile(r"(?<![\w.%+-])[.%+-]*+(\w[\w.%+-]*+@(?:[\w-]+\.)+[^\W\d_]{2,})")
_CAPITALISED = r"(?:[DO]['’])?\p{Lu}[\p{L}\p{M}]+(?:-\p{Lu}[\p{L}\p{M}]+)?"
_WORD = regex.compile(rf"\b{_CAPITALISED}\b")
_NEXT_NAME = rf" (?:(?:\p{{Lu}}\.|{'|'.join(PARTICLES)}) ){{0,3}}({_CAPITALISED})\b"
_NAME_SEQUENCE = regex.compile(
    rf"\b(\p{{Lu}}[\p{{L}}\p{{M}}]++)(\.?)(?={_NEXT_NAME}(?:{_NEXT_NAME})?)"
)
# Gendered surname suffixes. The entity covers only the stem, so the suffix stays in the text.
_GENDERED_ENDING = re.compile(
    r"(?i)(?<=..)(?:[оеё]ва?|ина?|ский|ская|[οό]ς|ο[υύ]|[ηή]ς?|ας)$"
)


class Mention(NamedTuple):
    """An entity mention at code points [start, end). `value` is the entity's canonical form."""

    start: int
    end: int
    kind: str
    value: str


def get_script(letter: str) -> str:
    """Return the first word of a letter's Unicode name, such as LATIN or CYRILLIC."""
    return unicodedata.name(letter, "LATIN").split()[0]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def find_mentions(text: str, given_names: Mapping[str, str]) -> list[Mention]:
    """Return the mentions in `text` in order, resolving overlaps by earliest, then longest."""
    candidates = [
        *_find_emails(text),
        *_find_numbers(text),
        *_find_names(text, given_names),
    ]
    mentions = []
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def _find_emails(text: str) -> Iterator[Mention]:
    for match in _EMAIL.finditer(text) if "@" in text else ():
        yield Mention(*match.span(1), "email", match[1].lower())


def _find_numbers(text: str) -> Iterator[Mention]:
    for match in _NUMBERS.finditer(text) if _DIGIT.search(text) else ():
        kind = match.lastgroup
        value = _normalise_number(kind, match[kind])
        if value is None:
            continue
        # Treat 16 digits as a card number even if mistyped; other lengths must pass the Luhn check.
        if kind == "card" and len(value) != 16 and luhn_remainder(value):
            continue
        if (kind == "iban" and iban_remainder(value) != 1) or (
            kind == "phone" and len(value) < 7
        ):
            continue
        yield Mention(*match.span(kind), kind, value)


def _normalise_number(kind: str, raw_value: str) -> str | None:
    """Return a number's canonical form, or None for a time or code that only resembles IPv6."""
    if kind != "ipv6":
        return raw_value if kind == "ipv4" else re.sub(r"\W", "", raw_value).upper()
    try:
        address = IPv6Address(raw_value).compressed
    except AddressValueError:
        return None
    return (
        address
        if len(re.findall(r"\w+", address)) > 2 and _DIGIT.search(address)
        else None
    )


def _find_names(text: str, given_names: Mapping[str, str]) -> Iterator[Mention]:
    """Yield person names, detected as a known given name or title followed by a capitalised word.

    Initials and particles may appear in between, and a title also matches a second capitalised
    word. Once a name is detected, its standalone occurrences in the text are mentions too.
    """
    detected_names = set()
    for first, period, second, third in _NAME_SEQUENCE.findall(text):
        if first in TITLES:
            detected_names |= {second.title(), third.title()}
        elif first.title() in given_names and not period:
            detected_names |= {first.title(), second.title()}
    for match in _WORD.finditer(text) if detected_names else ():
        name = match[0].title()
        if name in detected_names and name in given_names:
            yield Mention(*match.span(), "given_name", name)
        elif name in detected_names and name not in TITLES:
            stem = _GENDERED_ENDING.sub("", match[0])
            yield Mention(
                match.start(), match.start() + len(stem), "surname", stem.lower()
            )
