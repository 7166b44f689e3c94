"""Regex patterns for PII in standard formats. Each search runs in linear time."""

from __future__ import annotations

import re
from collections.abc import Iterator

from barloom.llm.tagger import Span

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = re.compile(rf"{_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_AT_WORD_START_PATTERN = re.compile(
    f"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_PATTERN.pattern}"
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind, in ``PII_KINDS`` order and then by start.

    IP octets must be at most 255, card numbers need 16 to 19 digits that pass the Luhn check, and
    phone numbers need a plus sign and 8 to 15 digits. Invalid matches are dropped, not truncated.
    """
    matches_by_kind = {"email": _find_emails(text) if "@" in text else ()}
    if any(digit in text for digit in "0123456789"):
        matches_by_kind["ip"] = (
            m
            for m in _IP_PATTERN.finditer(text)
            if all(map(_is_valid_octet, m[0].split(".")))
        )
        matches_by_kind["card"] = (
            m
            for m in _CARD_PATTERN.finditer(text)
            if _is_valid_card_number(m[0], min_digits=16)
        )
        matches_by_kind["phone"] = (
            m
            for m in _PHONE_PATTERN.finditer(text)
            if 8 <= len(_extract_digits(m[0])) <= 15
        )
    return [
        Span(kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]


def is_plausible_pii(kind: str, value: str) -> bool:
    """Validate a value in any format using checks the tagger cannot learn, such as checksums."""
    match kind:
        case "email":
            return "." in value and ("@" in value or "[at]" in value)
        case "ip":
            octets = re.findall("[0-9]+", value)
            return len(octets) == 4 and all(map(_is_valid_octet, octets))
        case "card":
            return _is_valid_card_number(value, min_digits=13)
        case "phone":
            return 8 <= len(_extract_digits(value)) <= 15
    return True


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches from left to right.

    A leftmost match starts a word or directly follows the previous match, so other start positions
    can be skipped.
    """
    pos = 0
    while match := _EMAIL_PATTERN.match(
        text, pos
    ) or _EMAIL_AT_WORD_START_PATTERN.search(text, pos):
        yield match
        pos = match.end()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def _is_valid_octet(number: str) -> bool:
    significant_digits = number.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _is_valid_card_number(value: str, min_digits: int) -> bool:
    digits = _extract_digits(value)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (
        min_digits <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0
    )
