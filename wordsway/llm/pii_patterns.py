"""Detect fixed-format PII in linear time using regex patterns and validators."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The second branch consumes a run that can't start an address, to avoid retrying at each character.
_EMAIL = re.compile(
    r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)|[A-Za-z0-9._%+-]+"
)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")
_IPV4 = re.compile(r"\.".join([r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"] * 4))


class Span(NamedTuple):
    """A PII span of one ``kind``, from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return the ASCII digits in the text, in order."""
    return _NOT_DIGITS.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment card numbers."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def is_ipv4(text: str) -> bool:
    """Return whether the text is four dot-separated octets, each at most 255."""
    return _IPV4.fullmatch(text) is not None


def _is_card(text: str) -> bool:
    return 16 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 8 <= len(extract_digits(text)) <= 15


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches, dropping any that fail validation."""
    if "@" in text:
        yield from (
            Span("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    detectors = (
        ("ip", _IP, is_ipv4),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
        )
