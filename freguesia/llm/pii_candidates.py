"""Regex-based detection of PII spans and candidates, and feature extraction for classifying the candidates."""

import ipaddress
import re
from collections.abc import Iterator

from freguesia.llm.spans import Span

BASE_KINDS = ("email", "ip", "card", "phone")

# The email and IP patterns also consume runs that are not a full match, so that a long run is not
# rescanned from every position.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_AT = r"(?: ?[\[({](?:at|AT)[\])}] ?| at | AT | ?@ ?)"
_DOT = r"(?: ?[\[({](?:dot|DOT)[\])}] ?| dot | DOT |\.)"
_USER = r"(?u:[\w%+-]{1,64}+)"
_HOST = r"(?u:[\w-]{1,63}+)"
_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_STREET = (
    r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Way|Court|Square)"
)
# High-recall patterns for each kind. Only ASCII digits match, and matches may overlap.
_CANDIDATE_PATTERNS = {
    "mailbox": [
        rf"{_USER}(?:{_DOT}{_USER}){{0,4}}{_AT}{_HOST}(?:{_DOT}{_HOST}){{1,5}}"
    ],
    "host_address": [
        r"\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}",
        r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}",
    ],
    "card_number": [r"\d{13,19}", r"\d{4}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?"],
    "phone_number": [
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,5}[ .-]\d{3,4}",
        r"(?=[+\d ./-]{8})\+?\d{1,5}(?:[ ./-]\d{2,8}){1,4}",
        r"\+?\d{7,12}",
    ],
    "national_id": [r"\d{3}([ -]?)\d{2}\1\d{4}", r"\d{3}\.\d{3}\.\d{3}-\d{2}"],
    "bank_account": [
        r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
    ],
    "birth_date": [
        r"\d{1,2}([./-])\d{1,2}\1\d{4}|\d{4}-\d{2}-\d{2}",
        rf"\d{{1,2}} {_MONTH} \d{{4}}|{_MONTH} \d{{1,2}}, \d{{4}}",
    ],
    "street_address": [rf"\d{{1,5}}(?: [A-Z][a-z]{{1,20}}){{1,3}} {_STREET}"],
}
LEARNED_KINDS = tuple(_CANDIDATE_PATTERNS)
_CANDIDATE_REGEXES = [
    (kind, re.compile(rf"(?<![\w+])(?a:{pattern})(?!\w)"))
    for kind, patterns in _CANDIDATE_PATTERNS.items()
    for pattern in patterns
]
_MAILBOX_PREFILTER = re.compile(rf"{_AT}[^\s.]{{1,63}}{_DOT}[^\s.]")
# Matches every text that contains a base span or a candidate.
PREFILTER_PATTERN = rf"[0-9]|{_AT}[^\s.]+{_DOT}[^\s.]"

# Cue words that indicate the kind of the following value, in English, German, French, Spanish and Portuguese.
CUES = {
    "mailbox": "email mail contact write reach kontakt courriel correo",
    "host_address": "ip host client server login connected address from",
    "card_number": "card visa mastercard amex credit debit payment karte carte tarjeta cartão",
    "phone_number": "phone tel call mobile cell fax whatsapp telefon téléphone teléfono telefone",
    "national_id": "ssn social security taxpayer passport cpf ausweis dni",
    "bank_account": "iban account bank transfer konto compte cuenta conta",
    "birth_date": "born birth birthday dob geboren naissance nacimiento nascimento",
    "street_address": "lives address home deliver resides adresse dirección endereço",
}
NON_PII_CUES = (
    "order invoice tracking serial version release build isbn sku part ref ticket timestamp total price "
    "population published updated section pages score model"
)
UNITS = "km kg bytes ms people users views items dollars euros usd eur"

_CUE_WORDS = {kind: set(words.split()) for kind, words in CUES.items()}
_ANY_CUE = set().union(*_CUE_WORDS.values())
_IMPERSONAL = set(NON_PII_CUES.split())
_UNITS = set(UNITS.split())
_TOP_LEVEL_DOMAINS = set("com org net edu gov info io de fr es br uk".split())
_DIGITS = re.compile(r"[0-9]+")
_LETTERS = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS = 48
N_FEATURES = 36


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_ip_address(value: str) -> bool:
    try:
        return bool(ipaddress.ip_address(value.replace("[.]", ".")))
    except ValueError:
        return False


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each base kind, skipping those that fail validation."""
    for match in _EMAIL.finditer(text if "@" in text else ""):
        if match[1]:
            yield Span("email", *match.span())
    for match in _IP.finditer(text):
        if match[1] and all(float(octet) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 13 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidates(text: str) -> list[Span]:
    """Return the sorted, distinct spans that match any PII candidate pattern."""
    has_mailbox = _MAILBOX_PREFILTER.search(text)
    has_digit = _DIGITS.search(text)
    regexes = (
        (kind, regex)
        for kind, regex in _CANDIDATE_REGEXES
        if (has_mailbox if kind == "mailbox" else has_digit)
    )
    return sorted(
        {
            Span(kind, *match.span())
            for kind, regex in regexes
            for match in regex.finditer(text)
        }
    )


def _format_features(kind: str, value: str) -> list[float]:
    groups = _DIGITS.findall(value) or [""]
    words = _LETTERS.findall(value.lower()) or [""]
    digits = "".join(groups)
    is_valid = (
        (kind == "card_number" and passes_luhn(digits))
        or (kind == "bank_account" and iban_remainder(value) == 1)
        or (kind == "host_address" and _is_ip_address(value))
        or (kind == "mailbox" and words[-1] in _TOP_LEVEL_DOMAINS)
    )
    return [
        *(kind == learned_kind for learned_kind in LEARNED_KINDS),
        *(
            len(part)
            for part in (
                value,
                digits,
                groups,
                groups[0],
                groups[len(groups) // 2],
                groups[-1],
            )
        ),
        *(value.count(char) for char in "+@([.-/: "),
        len(set(digits)),
        words.count("dot"),
        is_valid,
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    preceding_words = _LETTERS.findall(before.lower())[:-6:-1]

    def cue_proximity(cues: set[str]) -> float:
        return next(
            (
                1 / distance
                for distance, word in enumerate(preceding_words, 1)
                if word in cues
            ),
            0,
        )

    kind_proximity = cue_proximity(_CUE_WORDS[kind])
    non_pii_proximity = cue_proximity(_IMPERSONAL)
    return [
        kind_proximity,
        non_pii_proximity,
        kind_proximity - non_pii_proximity,
        cue_proximity(_ANY_CUE - _CUE_WORDS[kind]),
        any(word in _UNITS for word in _LETTERS.findall(after.lower())[:1]),
        before.rstrip().endswith(("#", "$", "€", "£"))
        and not before.rstrip().endswith(("##", "$$")),
        before[-2:-1].isdigit() and before[-1] != " ",
        after[1:2].isdigit() and after[0] != " ",
        before[-2:-1].isdigit() + after[1:2].isdigit(),
        len(_DIGITS.findall(f"{before} {after}")),
    ]


def features(text: str, span: Span) -> list[float]:
    """Return the ``N_FEATURES`` format and context features of a candidate span."""
    kind, start, end = span
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + _CONTEXT_CHARS]
    return _format_features(kind, text[start:end]) + _context_features(
        kind, before, after
    )
