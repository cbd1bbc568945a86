"""Regex detection of fixed-format PII: email and IP addresses, card numbers and international phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """An entity span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class _Pattern:
    """Equivalent to ``re.finditer(char_class + "+" + suffix)``, without retrying at every character of a long run."""

    def __init__(self, char_class: str, suffix: str) -> None:
        self._anywhere = re.compile(f"{char_class}++{suffix}")
        self._at_run_start = re.compile(f"(?<!{char_class}){char_class}++{suffix}")

    def finditer(self, text: str) -> Iterator[re.Match]:
        position = 0
        while match := self._anywhere.match(
            text, position
        ) or self._at_run_start.search(text, position):
            yield match
            position = match.end()


_EMAIL = _Pattern(r"[A-Za-z0-9._%+-]", r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = _Pattern(r"[0-9]", r"(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def luhn_sum(digits: list[int]) -> int:
    """Return the Luhn sum, which is a multiple of 10 for a valid card number."""
    return sum(digits[-1::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each entity type, dropping those that fail validation."""
    spans = (
        [Span("email", *match.span()) for match in _EMAIL.finditer(text)]
        if "@" in text
        else []
    )
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            spans.append(Span("ip", *match.span()))
    for match in _CARD.finditer(text):
        if (
            13 <= len(digits := extract_digits(match[0])) <= 19
            and luhn_sum(digits) % 10 == 0
        ):
            spans.append(Span("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(extract_digits(match[0])) <= 15:
            spans.append(Span("phone", *match.span()))
    return spans
