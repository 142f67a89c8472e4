"""Regex-based PII detection with validation: email addresses, IPv4 addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span over the half-open code point range [`start`, `end`)."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def extract_digits(text: str) -> str:
    return _NON_DIGITS_RE.sub("", text)


def _is_valid_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_valid_card_number(text: str) -> bool:
    digits = extract_digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


_NON_DIGITS_RE = re.compile("[^0-9]+")

# Regex and validator for each PII kind. The email regex also consumes local parts with no domain, and the IP regex
# never starts inside a number. Neither changes the results, but both keep the search linear on very long runs.
_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_valid_ip),
    "card": (re.compile(r"[0-9]+(?:[ -][0-9]+)*"), _is_valid_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}

PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind, excluding those that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _RULES.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def match_pattern_kind(text: str) -> str | None:
    """Return the first PII kind whose regex and validator accept the entire text, or None."""
    return next(
        (
            kind
            for kind, (pattern, is_valid) in _RULES.items()
            if pattern.fullmatch(text) and is_valid(text)
        ),
        None,
    )
