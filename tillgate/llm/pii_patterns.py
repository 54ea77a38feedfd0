"""Rule-based PII detection using regular expressions and checksums."""

from __future__ import annotations

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The email and IP suffixes are optional so that a long prefix is consumed once instead of rescanned at every position.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_PATTERN = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span covering the code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation. Different kinds may overlap."""
    spans = []
    if "@" in text:
        spans += [
            Span("email", *match.span())
            for match in _EMAIL_PATTERN.finditer(text)
            if match[1]
        ]
    if any(digit in text for digit in "0123456789"):
        spans += [
            Span("ip", *match.span())
            for match in _IP_PATTERN.finditer(text)
            if match[1] and _is_ipv4_address(match[0])
        ]
        spans += [
            Span("card", *match.span())
            for match in _CARD_PATTERN.finditer(text)
            if _is_card_number(_extract_digits(match[0]))
        ]
        spans += [
            Span("phone", *match.span())
            for match in _PHONE_PATTERN.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ]
    return spans


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ipv4_address(text: str) -> bool:
    return all(
        len(octet := digits.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for digits in text.split(".")
    )


def _is_card_number(digits: list[int]) -> bool:
    """Return whether the number has 12 to 19 digits and passes the Luhn check."""
    doubled = (2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
