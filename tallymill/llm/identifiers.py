"""Detect email addresses, IP addresses, card numbers and phone numbers in a text in linear time."""

from collections.abc import Callable, Collection
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return regex.sub("[^0-9]", "", text)


def _is_ipv4_address(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card_number(match: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = extract_digits(match)
    products = (
        int(digit) * (1 + idx % 2) for idx, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(sum(divmod(product, 10)) for product in products) % 10 == 0
    )


def _is_phone_number(match: str) -> bool:
    return 10 <= len(extract_digits(match)) <= 15


# Per kind: prefilter characters (the text must contain at least one), the pattern, and a match validator.
# (*SKIP) does not affect the results. It only stops a failed search from restarting within the same character run.
_DETECTORS: dict[str, tuple[str, regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        "@",
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
        bool,
    ),
    "ip": (
        "0123456789",
        regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]++){3}"),
        _is_ipv4_address,
    ),
    "card": ("0123456789", regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card_number),
    "phone": ("+", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
KINDS = tuple(_DETECTORS)


def find_identifiers(text: str, names: Collection[str] = ()) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, sorted by start and then by ``KINDS`` order.

    Spans of the same kind never overlap; spans of different kinds may. Case-insensitive, whole-word
    matches of ``names`` are also returned, with kind ``name``.
    """
    spans = [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _DETECTORS.items()
        if any(char in text for char in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    if names:
        name_matches = regex.finditer(
            r"(?<!\w)\L<names>(?!\w)", text, regex.IGNORECASE, names=names
        )
        spans += [Span("name", *match.span()) for match in name_matches if match[0]]
    return sorted(spans, key=lambda span: span.start)
