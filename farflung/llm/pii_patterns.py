"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# A text that does not match this prefilter cannot contain any of the four PII kinds.
PREFILTER_PATTERN = r"@|[0-9][\x20().0-9-]{6}"

# A failed match is never retried from within the same run of characters, which keeps every search linear-time.
_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_EMAIL_LOCAL_CHAR}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_AT_BOUNDARY = re.compile(rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]+(?:[\x20-][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span given by code point offsets, end exclusive."""

    start: int
    end: int
    kind: str


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches that pass validation, sorted by start and then by kind."""
    matches_by_kind = (
        _find_emails(text),
        (
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        (
            match
            for match in _CARD.finditer(text)
            if 12 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)
        ),
        (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match)) <= 15
        ),
    )
    spans = (
        Span(*match.span(), kind)
        for kind, matches in zip(PATTERN_KINDS, matches_by_kind)
        for match in matches
    )
    return sorted(spans, key=lambda span: span.start)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    end = 0
    while match := _EMAIL.match(text, end) or _EMAIL_AT_BOUNDARY.search(text, end):
        yield match
        end = match.end()


def _is_octet(digits: str) -> bool:
    return int(digits.lstrip("0")[:4] or 0) <= 255


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])
