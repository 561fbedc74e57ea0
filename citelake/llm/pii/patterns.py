"""Regex detection and validation of fixed-format PII. Every search runs in linear time on any input."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Every IP address, card or phone number lies within one such run, apart from a leading plus sign.
_NUMERIC_RUN = re.compile(r"[0-9][ ().0-9-]{6,}")

# Minimum format requirements, per kind, for accepting a span predicted by the tagger.
_PLAUSIBILITY_PATTERNS = {
    "email": re.compile(r"(?is)(?=.{6,254}\Z).+(@|\bat\b).+(\.|\bdot\b\W*)\w\w"),
    "ip": re.compile(r"(?i)[0-9a-f]{1,4}([\[\].:]{1,3}[0-9a-f]{1,4}){3}"),
    "card": re.compile(r"(\D*+\d){13}"),
    "phone": re.compile(r"(\D*+\d){9}"),
    "ssn": re.compile(r"(\D?\d){9}\Z"),
    "secret": re.compile(r"(?=\D*+\d)(?=\d*+\D)\S{0,12}[A-Za-z0-9]{16}"),
}

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def is_plausible(kind: str, value: str) -> bool:
    """Return whether ``value`` meets the minimum format requirements for ``kind``. Unknown kinds always pass."""
    return kind not in _PLAUSIBILITY_PATTERNS or bool(
        _PLAUSIBILITY_PATTERNS[kind].match(value)
    )


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(text: str) -> bool:
    return 16 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


def _find_email_spans(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def find_pattern_spans(text: str) -> list[Span]:
    """Return (kind, start, end) for the leftmost non-overlapping matches of each kind that pass validation."""
    spans = list(_find_email_spans(text)) if "@" in text else []
    for numeric_run in _NUMERIC_RUN.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            matches = pattern.finditer(
                text, max(numeric_run.start() - 1, 0), numeric_run.end()
            )
            spans += [(kind, *match.span()) for match in matches if is_valid(match[0])]
    return spans
