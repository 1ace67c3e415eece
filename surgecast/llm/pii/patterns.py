"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The email and IP patterns also consume runs that are not addresses, to avoid rescanning them.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    """A half-open text span ``[start, end)``, measured in code points."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's valid leftmost matches, sorted by start. Different kinds may overlap."""
    by_kind = {}
    if "@" in text:
        by_kind["email"] = [match for match in _EMAIL.finditer(text) if match[1]]
    if any(digit in text for digit in "0123456789"):
        by_kind["ip"] = [
            match for match in _IP.finditer(text) if match[1] and _is_ip(match[0])
        ]
        by_kind["card"] = [
            match for match in _CARD.finditer(text) if is_card_number(match[0])
        ]
        by_kind["phone"] = [
            m for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15
        ]
    spans = [
        Span(kind, *match.span())
        for kind, matches in by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span.start)


def is_card_number(text: str) -> bool:
    """Return whether the text has 14 to 19 digits that pass the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(text))]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
