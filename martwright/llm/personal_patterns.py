"""Regex detection of fixed-format personal data. All searches take linear time, even on long alphanumeric runs."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

BASE_KINDS = ("email", "ip", "card", "phone")
LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"

# Patterns for an email's @domain and for numeric formats. The lookbehind prevents matches starting inside a digit run.
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_IP_PATTERN = re.compile(r"\.".join([r"0*([0-9]{1,3})"] * 4))
_AT_SIGN_PATTERN = re.compile(r"\S(?:@|\s?[\[(]at[\])]\s?)\S", re.IGNORECASE)


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding those that fail :func:`is_plausible`."""
    number_matches = (
        (kind, match)
        for kind, pattern in NUMBER_PATTERNS.items()
        for match in pattern.finditer(text)
    )
    return [
        *find_emails(text),
        *(
            (kind, *match.span())
            for kind, match in number_matches
            if is_plausible(kind, match[0])
        ),
    ]


def find_emails(text: str, local_part_chars: str = LOCAL_PART_CHARS) -> Iterator[Span]:
    """Yield email address spans by matching each @domain, then scanning backwards for the local part."""
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(local_part_chars))
        cursor = domain.end() if start < domain.start() else domain.start() + 1
        if start < domain.start():
            yield "email", start, domain.end()


def is_plausible(kind: str, value: str) -> bool:
    """Validate a value with checks that the search patterns cannot express. Kinds without a check always pass."""
    digits = [int(character) for character in value if character in string.digits]
    match kind:
        case "email":
            return bool(_AT_SIGN_PATTERN.search(value))
        case "ip":
            ip_match = _IP_PATTERN.fullmatch(value)
            return bool(ip_match) and max(map(int, ip_match.groups())) <= 255
        case "card":
            luhn_sum = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        case "phone":
            return 9 <= len(digits) <= 15
        case "secret":
            return len(value) >= 16 and 0 < len(digits) < len(value)
    return True
