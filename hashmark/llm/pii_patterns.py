"""Regex patterns for standard PII formats, and the validation checks that every reported span must pass."""

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "ssn")

# All patterns run in linear time. The email pattern also matches a bare local part to avoid rescanning long words.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
DIGIT = re.compile("[0-9]")
NUMBER = re.compile("[0-9]+")
AT_PATTERN = r" ?@ ?| ?[\[(]at[\])] ?| at (?=\S+ dot )"
DOT_PATTERN = r"\.| ?[\[(]dot[\])] ?| dot "
OBFUSCATED_EMAIL_PATTERN = re.compile(
    rf"(?i)[\w.%+-]++(?:{AT_PATTERN})[\w-]++(?:(?:{DOT_PATTERN})[\w-]++)+"
)


class Span(NamedTuple):
    """A labelled text range. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each kind in order, dropping those that fail validation."""
    kinds = PATTERN_KINDS[:1] * ("@" in text) + PATTERN_KINDS[1:] * bool(
        DIGIT.search(text)
    )
    matches = (
        (kind, match) for kind in kinds for match in PATTERNS[kind].finditer(text)
    )
    return [
        Span(kind, *match.span())
        for kind, match in matches
        if _is_valid_format(kind, match[0])
    ]


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a value meets the minimum requirements for its kind, allowing non-standard formats."""
    digits = DIGIT.findall(value)
    match kind:
        case "email":
            return bool(OBFUSCATED_EMAIL_PATTERN.fullmatch(value))
        case "ip":
            return value.count(".") == 3 and _is_valid_format(kind, value)
        case "card":
            return 13 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone":
            return (
                10 <= len(digits) <= 15
                and not value.isdigit()
                and not any(map(str.isalpha, value))
            )
    return list(map(len, NUMBER.findall(value))) == [3, 2, 4]


def _is_valid_format(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    if kind == "ip":
        octets = [octet.lstrip("0").zfill(3) for octet in NUMBER.findall(value)]
        return len(octets) == 4 and all(
            len(octet) == 3 and octet <= "255" for octet in octets
        )
    digits = DIGIT.findall(value)
    return (
        8 <= len(digits) <= 15
        if kind == "phone"
        else 16 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _passes_luhn(digits: list[str]) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
