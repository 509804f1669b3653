"""Format-preserving surrogate values for pseudonymization.

A surrogate is determined by the key, the entity and the attempt number, so every task derives the same value
without a lookup. Without the key, it reveals only the format of the original value.
"""

import hashlib
import hmac
import ipaddress
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from itertools import count

from paged_events.llm.entities import iban_remainder, luhn_remainder

# Latin, Cyrillic and Greek vowels and consonants. Preserving the vowel/consonant pattern keeps names pronounceable.
_PHONETIC_CLASSES = (
    "aeiou",
    "bcdfghjklmnprstvwz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
_OCTETS_BY_LENGTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
_HEX_DIGITS = "0123456789abcdef"
_IPV6_DOCUMENTATION_PREFIX = bytes.fromhex("20010db8")
_ATTEMPTS_PER_LENGTH = 4

Choose = Callable[[Sequence], object]


class SurrogateGenerator:
    def __init__(self, key: bytes, given_names: Mapping[str, Sequence[str]]):
        if not key:
            raise ValueError("surrogates need a key")
        self._key = key
        pools = defaultdict(list)
        for name, gender in {
            name: gender for gender, names in given_names.items() for name in names
        }.items():
            pools[gender, _script(name[0])].append(name)
        self._next_name: dict[str, str] = {}
        for pool in pools.values():
            if len(pool) < 2:
                raise ValueError(
                    f"{pool[0]} needs another given name of its gender and script"
                )
            pool.sort(key=lambda name: hmac.digest(key, name.encode(), "sha256"))
            self._next_name |= zip(pool, [*pool[1:], pool[0]], strict=True)

    def identity(self, kind: str, original: str, attempt: int = 0) -> str:
        """Return the canonical surrogate value for the entity ``original``.

        Given names map to the next name in a keyed cycle per gender and script, so they never collide. Other kinds
        may collide and need a retry. They grow by one character every few attempts in case the format is exhausted.
        """
        if kind == "given_name":
            return self._next_name[original]
        choose = self._chooser(kind, original, attempt)
        padding = attempt // _ATTEMPTS_PER_LENGTH
        match kind:
            case "surname":
                return _substitute_chars(
                    original + ("an" * padding)[:padding],
                    choose,
                    _phonetic_alternatives,
                )
            case "email":
                mailbox, _, domain = original.rpartition("@")
                host = _substitute_chars(
                    domain.partition(".")[0],
                    self._chooser("domain", domain, 0),
                    _phonetic_alternatives,
                )
                return f"{_substitute_chars(mailbox + '0' * padding, choose, _phonetic_alternatives)}@{host}.example.org"
            case "ipv4":
                pools = (
                    range(256) if padding else _OCTETS_BY_LENGTH[len(octet)]
                    for octet in original.split(".")
                )
                return ".".join(str(choose(pool)) for pool in pools)
            case "ipv6":
                host = bytes(choose(range(256)) for _ in range(12))
                return ipaddress.IPv6Address(
                    _IPV6_DOCUMENTATION_PREFIX + host
                ).compressed
            case "card":
                body = original[0] + _substitute_chars(
                    original[1:-1], choose, _script_alternatives
                )
                return body + str(
                    (luhn_remainder(original) - luhn_remainder(f"{body}0")) % 10
                )
            case "iban":
                account = _substitute_chars(original[4:], choose, _script_alternatives)
                return f"{original[:2]}{98 - iban_remainder(f'{original[:2]}00{account}'):02}{account}"
            case "phone" | "national_id":
                first_digit = "0" if original[0] == "0" else choose("2345678")
                return first_digit + _substitute_chars(
                    original[1:] + "0" * padding, choose, _script_alternatives
                )
            case _:
                alternatives = (
                    (lambda _: _HEX_DIGITS)
                    if set(original) <= set(_HEX_DIGITS)
                    else _script_alternatives
                )
                return _substitute_chars(original + "0" * padding, choose, alternatives)

    def tag(self, kind: str, original: str) -> str:
        """Return a keyed hash that identifies the entity and can be stored without exposing its value."""
        return hmac.digest(self._key, f"tag {kind} {original}".encode(), "sha256")[
            :16
        ].hex()

    def _chooser(self, kind: str, original: str, attempt: int) -> Choose:
        seed = hmac.digest(self._key, f"{kind} {attempt} {original}".encode(), "sha256")
        digests = (
            hashlib.blake2b(counter.to_bytes(8), key=seed, digest_size=8).digest()
            for counter in count()
        )
        return lambda options: options[int.from_bytes(next(digests)) % len(options)]


def format_surrogate(kind: str, surrogate: str, mention: str) -> str:
    """Format a canonical surrogate value with the separators and capitalization of ``mention``."""
    if kind in ("card", "iban", "national_id", "phone"):
        replacements: Iterator[str] = iter(surrogate)
        return "".join(
            next(replacements) if char.isalnum() else char for char in mention
        ) + "".join(replacements)
    if kind == "email":
        if mention.isupper():
            return surrogate.upper()
        upper_indices = {
            index
            for index, char in enumerate(mention.partition("@")[0])
            if char.isupper()
        }
        return "".join(
            char.upper() if index in upper_indices else char
            for index, char in enumerate(surrogate)
        )
    return surrogate


def _substitute_chars(
    original: str, choose: Choose, alternatives: Callable[[str], str]
) -> str:
    return "".join(choose(alternatives(character)) for character in original)


@cache
def _phonetic_alternatives(character: str) -> str:
    base = unicodedata.normalize("NFD", character.casefold())[0]
    letters = next((letters for letters in _PHONETIC_CLASSES if base in letters), None)
    return (
        _script_alternatives(character)
        if letters is None
        else letters.upper() if character.isupper() else letters
    )


@cache
def _script_alternatives(character: str) -> str:
    """Return nearby letters or digits of the same script and case, or ``character`` itself if not alphanumeric."""
    if not character.isalnum():
        return character
    candidates = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    char_class = unicodedata.category(character), _script(character)
    return "".join(
        char
        for char in candidates
        if (unicodedata.category(char), _script(char)) == char_class
    )


def _script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]
