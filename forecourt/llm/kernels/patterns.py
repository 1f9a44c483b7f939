"""Detect PII in standard formats using regular expressions and checksums."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = EMAIL, IP, CARD, PHONE = "email", "ip", "card", "phone"

# The capture group in the email and IP patterns is optional so that a failed candidate is consumed whole. Otherwise
# the search would restart one character into it, taking quadratic time without finding any more matches.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_PATTERN = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = "0123456789"


class Span(NamedTuple):
    """A PII span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind, dropping those that fail validation."""
    spans, offset = [], 0
    for line in text.split("\n"):
        valid_matches = (
            (kind, match)
            for kind, match in _iter_matches(line)
            if is_valid_match(kind, match[0])
        )
        spans += (
            Span(kind, offset + match.start(), offset + match.end())
            for kind, match in valid_matches
        )
        offset += len(line) + 1
    return spans


def is_valid_match(kind: str, value: str) -> bool:
    """Validate the digits regardless of formatting: IP octets, card length and Luhn checksum, or phone length."""
    numbers = re.findall("[0-9]+", value)
    digits = "".join(numbers)
    if kind == IP:
        return len(numbers) == 4 and all(
            len(number.lstrip("0")) <= 3 and int(number[-3:]) <= 255
            for number in numbers
        )
    if kind == CARD:
        weighted = (
            int(digit) << position % 2
            for position, digit in enumerate(reversed(digits))
        )
        return (
            13 <= len(digits) <= 19
            and sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0
        )
    return kind != PHONE or 9 <= len(digits) <= 15


def _iter_matches(line: str) -> Iterator[tuple[str, re.Match]]:
    if "@" in line:
        yield from (
            (EMAIL, match) for match in _EMAIL_PATTERN.finditer(line) if match[1]
        )
    if any(map(line.__contains__, _DIGITS)):
        yield from ((IP, match) for match in _IP_PATTERN.finditer(line) if match[1])
        yield from ((CARD, match) for match in _CARD_PATTERN.finditer(line))
        yield from ((PHONE, match) for match in _PHONE_PATTERN.finditer(line))
