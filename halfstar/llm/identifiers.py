"""Detect direct identifiers (PII): email addresses, IP addresses, card numbers and phone numbers.

Matches are leftmost and non-overlapping within each kind. A match that fails validation is dropped
without trying a shorter one. Every search runs in linear time on any input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Characters allowed before the @ in an email address.
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Every identifier contains this pattern, and prefiltering in Arrow is faster than in Python.
PREFILTER_PATTERN = r"@|\+[0-9]|[0-9]\.[0-9]+\.[0-9]|[0-9]([ -]?[0-9]){11}"


class Span(NamedTuple):
    """A text span, with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return all identifier spans, sorted by start offset and then by ``KINDS`` order."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", IP, _is_ip),
        ("card", CARD, _is_card),
        ("phone", PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def normalize_entity(text: str, span: Span) -> str:
    """Return a lowercase ``kind:value`` key. Only emails and IPs keep non-alphanumerics."""
    value = text[span.start : span.end].lower()
    if span.kind not in ("email", "ip"):
        value = "".join(filter(str.isalnum, value))
    return f"{span.kind}:{value}"


def _find_emails(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(LOCAL_PART))
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15
