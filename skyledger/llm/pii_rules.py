"""Rule-based detection of unambiguous PII, which is always redacted. Every rule runs in linear time."""

import re
from collections.abc import Iterator
from typing import NamedTuple

RULE_BASED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_BASED_KINDS, "ssn", "iban")

_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
# A match can only start at the first digit of a run; the lookbehind avoids retrying from every later digit.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_rule_based_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches that pass validation, ordered by kind and then by position."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP, is_ipv4),
        ("card", _CARD, is_card),
        ("phone", _PHONE, is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def extract_digits(value: str) -> str:
    return _NON_DIGIT.sub("", value)


def is_ipv4(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def is_card(value: str) -> bool:
    return (
        13 <= len(digits := extract_digits(value)) <= 19 and luhn_sum(digits) % 10 == 0
    )


def is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from each ``@``, since a forward search would try a match at every letter."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
