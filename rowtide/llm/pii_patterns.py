"""Regex detection of fixed-format PII. Matches are found left to right and kept if they pass their kind's validator."""

import re

from rowtide.llm.span_tagger import Span

# The email pattern's last alternative and the IP pattern's lookbehind skip runs that have already failed to match,
# which keeps the search linear.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++|[A-Za-z0-9._%+-]++"
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(found))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


# Kind -> (regex, validator, trigger characters). The search is skipped if the text has none of the trigger characters.
_DETECTORS = {
    "email": (_EMAIL_PATTERN, lambda found: "@" in found, "@"),
    "ip": (_IP_PATTERN, _is_ip_address, "0123456789"),
    "card": (_CARD_PATTERN, _is_card_number, "0123456789"),
    "phone": (
        _PHONE_PATTERN,
        lambda found: 8 <= len(_DIGIT_PATTERN.findall(found)) <= 15,
        "+",
    ),
}
PATTERN_KINDS = tuple(_DETECTORS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return validated matches, ordered by kind and then start. Only spans of different kinds can overlap."""
    return [
        Span(kind, *found.span())
        for kind, (pattern, is_valid, trigger_chars) in _DETECTORS.items()
        if any(char in text for char in trigger_chars)
        for found in pattern.finditer(text)
        if is_valid(found[0])
    ]
