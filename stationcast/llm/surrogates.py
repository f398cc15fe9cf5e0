"""Keyed surrogates for PII that preserve its type, format, script and gender."""

import hmac
import re
import string
from collections import defaultdict
from collections.abc import Mapping
from ipaddress import IPv6Address
from random import Random

from stationcast.llm.entities import iban_remainder, luhn_remainder, get_script

# The (vowels, consonants) used to generate words in each script.
LETTERS_BY_SCRIPT = {
    "LATIN": ("aeiou", "bcdfghklmnprstvz"),
    "CYRILLIC": ("аеиоу", "бвгдзклмнпрстфхш"),
    "GREEK": ("αεηιο", "βγδζθκλμνξπρτφχ"),
}
# After this many collisions, relax the entity's format where possible to allow more candidates.
ATTEMPTS_BEFORE_EXPANSION = 4

_OCTETS_BY_DIGITS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}


class SurrogateGenerator:
    """Maps an entity and an attempt number to a surrogate that is unpredictable without the key."""

    def __init__(self, key: bytes, given_names: Mapping[str, str]):
        self._key = key
        name_groups = defaultdict(list)
        for name in sorted(
            given_names, key=lambda name: self._random("order", name).random()
        ):
            name_groups[given_names[name], get_script(name[0])].append(name)
        # A keyed cyclic permutation per gender and script, so no names collide or map to themselves.
        self._next_name = {
            name: next_name
            for names in name_groups.values()
            for name, next_name in zip(names, names[1:] + names[:1])
            if next_name != name
        }

    def _random(self, *seed_parts: object) -> Random:
        return Random(
            hmac.digest(self._key, "\0".join(map(str, seed_parts)).encode(), "sha256")
        )

    def propose(self, kind: str, value: str, attempt: int) -> str:
        """Generate a candidate surrogate for `value` in the same normalised form."""
        rng = self._random(kind, value, attempt)
        expansion = attempt // ATTEMPTS_BEFORE_EXPANSION
        match kind:
            case "given_name":
                return (
                    self._next_name.get(value)
                    or _randomise_characters(value, rng, expansion).title()
                )
            case "surname":
                return _randomise_characters(value, rng, expansion)
            case "email":
                user, domain = value.rsplit("@", 1)
                host, tld = domain.rsplit(".", 1)
                host = _randomise_characters(host, self._random("domain", domain))
                return f"{_randomise_characters(user, rng, expansion)}@{host}.{tld}"
            case "ipv4":
                ranges = (_OCTETS_BY_DIGITS[len(octet)] for octet in value.split("."))
                return ".".join(
                    str(rng.choice(range(256) if expansion else r)) for r in ranges
                )
            case "ipv6":
                return re.sub(
                    r"[1-9a-f]\w*", lambda group: _random_hex(len(group[0]), rng), value
                )
            case "mac":
                return rng.randbytes(len(value) // 2).hex().upper()
            case "card":
                payload = value[0] + _randomise_characters(value[1:-1], rng)
                return payload + str(
                    (luhn_remainder(value) - luhn_remainder(f"{payload}0")) % 10
                )
            case "iban":
                country = value[:2]
                account = _randomise_characters(value[4:], rng).upper()
                return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            case _:
                return _randomise_characters(value, rng)


def _random_hex(n_digits: int, rng: Random) -> str:
    return f"{rng.randrange(16 ** (n_digits - 1), 16**n_digits):x}"


def _randomise_characters(value: str, rng: Random, extra_syllables: int = 0) -> str:
    """Replace each digit, vowel and consonant with a random lowercase one of the same class."""
    chars, alphabet = [], LETTERS_BY_SCRIPT["LATIN"]
    for char in value:
        if char.isdigit():
            char = rng.choice(string.digits)
        elif char.isalpha() and get_script(char) in LETTERS_BY_SCRIPT:
            alphabet = LETTERS_BY_SCRIPT[get_script(char)]
            char = rng.choice(alphabet[char.lower() not in alphabet[0]])
        elif char.isalpha():
            char = rng.choice(_same_script_letters(char))
        chars.append(char)
    chars += [
        rng.choice(letters) for _ in range(extra_syllables) for letters in alphabet
    ]
    return "".join(chars)


def _same_script_letters(letter: str) -> list[str]:
    """Return the letters in the same script and 128-code-point block as `letter`, lowercased."""
    block = map(chr, range(ord(letter) & ~127, (ord(letter) | 127) + 1))
    return [
        c.lower()[0]
        for c in block
        if c.isalpha() and get_script(c) == get_script(letter)
    ]


def format_surrogate(kind: str, original: str, surrogate: str) -> str:
    """Format `surrogate` to match the separators or letter case of `original`."""
    if kind in ("card", "iban", "mac", "phone", "ssn"):
        replacements = iter(surrogate.lower() if original.islower() else surrogate)
        return "".join(
            next(replacements) if char.isalnum() else char for char in original
        )
    if kind == "ipv6" and original.lower() == IPv6Address(original).exploded:
        surrogate = IPv6Address(surrogate).exploded
    if original.isupper():
        return surrogate.upper()
    if kind in ("given_name", "surname"):
        return surrogate.title()
    uppercase_indices = {i for i, char in enumerate(original) if char.isupper()}
    return "".join(
        c.upper() if i in uppercase_indices else c for i, c in enumerate(surrogate)
    )
