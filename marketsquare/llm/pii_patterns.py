"""Rule-based PII detection using regex patterns and validators. Every search runs in linear time."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A PII match from code point offset ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind in ``PII_KINDS`` order."""
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. Invalid matches are dropped, not truncated."""
    spans = list(_find_emails(text)) if "@" in text else []
    if first_digit := _DIGIT_PATTERN.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            matches = pattern.finditer(text, max(first_digit.start() - 1, 0))
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return sort_spans(spans)


def extract_digits(text: str) -> str:
    """Return only the ASCII digits of the text."""
    return "".join(_DIGIT_PATTERN.findall(text))


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning backwards from each @ to avoid attempting a match at every character."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())


def _is_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    if not 12 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15
