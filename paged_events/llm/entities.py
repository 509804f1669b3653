"""Detect personally identifiable information (PII) and credentials in text."""

import ipaddress
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import regex

# Common given names by gender, in Latin, Cyrillic and Greek script. Pass longer lists to improve recall.
GIVEN_NAMES = {
    "female": (
        *"Alice Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Fatima Hannah Isabel Jane".split(),
        *"Jennifer Julia Laura Linda Lucía Maria María Marie Mary Olivia Priya Sarah Sophie Susan".split(),
        *"Анна Елена Ирина Мария Наталья Ольга Ελένη Κατερίνα Μαρία Σοφία".split(),
    ),
    "male": (
        *"Ahmed Carlos Daniel David François Hans James Javier John José Juan Klaus Luis Michael".split(),
        *"Miguel Mohammed Paul Peter Pierre Rahul Richard Robert Stefan Thomas William Wolfgang".split(),
        *"Алексей Андрей Дмитрий Иван Михаил Сергей Γιώργος Δημήτρης Κώστας Νίκος".split(),
    ),
}
TITLES = (
    "Dr",
    "Frau",
    "Herr",
    "Madame",
    "Mme",
    "Monsieur",
    "Mr",
    "Mrs",
    "Ms",
    "Prof",
    "Señor",
    "Señora",
    "Sr",
    "Sra",
)

# Gendered surname suffixes. The suffix is preserved, and only the stem is treated as the entity.
_SURNAME_ENDING = re.compile(
    r"(?<=\w\w)(?:ова?|ева?|ина?|ская|ский|ová|ova|ska|ski|ου|ος|ης)$"
)


class Mention(NamedTuple):
    """An entity mention at characters ``start`` to ``stop``. All variants of an entity share one ``identity``."""

    start: int
    stop: int
    kind: str
    identity: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _keep_alphanumeric(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _normalize_card(value: str) -> str | None:
    """Return the card digits, or None if invalid. Any 16 digits pass, since a mistyped number is nearly as sensitive."""
    digits = _keep_alphanumeric(value)
    return digits if len(digits) == 16 or luhn_remainder(digits) == 0 else None


def _normalize_iban(value: str) -> str | None:
    iban = _keep_alphanumeric(value)
    return iban if iban_remainder(iban) == 1 else None


def _normalize_phone(value: str) -> str | None:
    digits = _keep_alphanumeric(value)
    return digits if 7 <= len(digits) <= 13 else None


def _normalize_ipv6(value: str) -> str | None:
    try:
        return ipaddress.IPv6Address(value).compressed
    except ValueError:
        return None


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_NAMES = r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)"
_KEY_PREFIXES = r"AKIA|ASIA|gh[opsur]_|xox[abp]-|sk-"

# (kind, pattern, normalizer) in priority order. Group 1 is the span to replace; a normalizer returns None to reject it.
_PATTERNS: Sequence[tuple[str, str, Callable[[str], str | None]]] = (
    ("secret", r"PRIVATE KEY-----\s+([A-Za-z0-9+/=\s]{16,})-----END", str),
    (
        "email",
        r"(?u:(?<![\w.%+-])[.%+-]*(\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}))",
        str.lower,
    ),
    ("secret", rf"\b(?:{_KEY_PREFIXES})(?=[\w-]*[A-Z\d])([\w-]{{16,}})", str),
    (
        "secret",
        rf"""{_SECRET_NAMES}["']? ?(?:= ?["']?|: ?["']|: ?(?=[^\s\d]{{0,99}}\d))([^\s"',;]{{5,}}\w)""",
        str,
    ),
    ("iban", r"\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?)\b", _normalize_iban),
    (
        "card",
        r"(?<![\w+])(?<!\d\.)(\d{16}|[2-6]\d{12,18}|[2-6]\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5}))\b",
        _normalize_card,
    ),
    ("ipv4", rf"(?<!\w)(?<!\d\.)((?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.\d)", str),
    (
        "ipv6",
        r"(?<![\w:])([\dA-Fa-f]{4}(?::[\dA-Fa-f]{0,4}){1,6}:[\dA-Fa-f]{1,4})(?![\w:])",
        _normalize_ipv6,
    ),
    ("national_id", r"(?<![\w-])(\d{3}-\d\d-\d{4})(?!\w|-\d)", _keep_alphanumeric),
    (
        "phone",
        r"(?<![\w+])((?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4})\b",
        _normalize_phone,
    ),
    (
        "phone",
        r"(?<!\w)\+(?:\d{1,3}[ .-]|[17]|\d\d)(\(?\d{1,12}\)?(?:[ .-]\d{2,8}){0,4})\b",
        _normalize_phone,
    ),
)


class PiiDetector:
    """Detects ``_PATTERNS`` and person names (a known given name or a title, followed by a capitalized surname)."""

    def __init__(self, given_names: Mapping[str, Sequence[str]]):
        names = (
            "|".join(
                re.escape(name) for group in given_names.values() for name in group
            )
            or r"\b\B"
        )
        titles = "|".join(TITLES)
        self._patterns = [
            (kind, re.compile(pattern, re.ASCII), normalize)
            for kind, pattern, normalize in _PATTERNS
        ]
        self._person = regex.compile(
            rf"\b(?:(?:(?:{titles})\.? ){{1,3}}(?:(?P<given>{names}) ){{0,3}}|(?:(?P<given>{names}) ){{1,3}})"
            r"(?:\p{Lu}\. )?(?:(?:de|van|von) )?"
            r"(?P<surname>\p{Lu}(?:\p{Ll}{1,2}\p{Lu}|'\p{Lu})?\p{Ll}+(?:-\p{Lu}\p{Ll}+)?)\b"
        )
        self.hint = (
            rf"[0-9@]|::|PRIVATE KEY|{_KEY_PREFIXES}|{_SECRET_NAMES}|{names}|{titles}"
        )
        """Prefilter pattern for a fast regex engine. Matches every text that contains a mention."""

    def mentions(self, text: str) -> list[Mention]:
        """Return non-overlapping mentions, sorted by position."""
        covered_mask, accepted = bytearray(len(text)), []
        for mention in (*self._by_pattern(text), *self._names(text)):
            if not any(covered_mask[mention.start : mention.stop]):
                covered_mask[mention.start : mention.stop] = b"\1" * (
                    mention.stop - mention.start
                )
                accepted.append(mention)
        return sorted(accepted)

    def _by_pattern(self, text: str) -> Iterator[Mention]:
        for kind, pattern, normalize in self._patterns:
            for match in pattern.finditer(text):
                if identity := normalize(match[1]):
                    yield Mention(*match.span(1), kind, identity)

    def _names(self, text: str) -> Iterator[Mention]:
        """Yield name mentions, including standalone uses of a detected person's given name or surname."""
        kind_by_name: dict[str, str] = {}
        for match in self._person.finditer(text):
            kind_by_name |= {match["surname"]: "surname"} | dict.fromkeys(
                match.captures("given"), "given_name"
            )
        for match in re.finditer(r"\w+(?:['-]\w\w+)*", text) if kind_by_name else ():
            if kind := kind_by_name.get(match[0]):
                name = (
                    _SURNAME_ENDING.sub("", match[0]) if kind == "surname" else match[0]
                )
                yield Mention(match.start(), match.start() + len(name), kind, name)
