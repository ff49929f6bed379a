"""Format packed numbers, times and strings as JSON text. Shared by the column and JSON document decoders."""

import math
import re
from json.encoder import encode_basestring

import numpy as np

# Storage size in bytes of a group of 0 to 9 decimal digits.
_DIGIT_BYTES = (0, 1, 1, 2, 2, 3, 3, 4, 4, 4)


def quoted(text: str) -> str:
    """Encode text as a JSON string, escaping only quotes, backslashes and control characters."""
    escaped = encode_basestring(text)
    if "\\u" in escaped:
        return re.sub(
            r"\\(?:u(....)|.)",
            lambda match: f"\\u{match[1].upper()}" if match[1] else match[0],
            escaped,
        )
    return escaped


def format_float(number: float | np.float32) -> str:
    """Return the shortest round-trip form without an exponent. NaN and infinity are invalid JSON and become null."""
    return (
        np.format_float_positional(number, trim="-")
        if math.isfinite(number)
        else "null"
    )


def get_decimal_groups(precision: int, scale: int) -> list[tuple[int, int]]:
    """Return the byte size and radix of each digit group in a packed decimal. Groups align to the decimal point."""
    integer_digits = precision - scale
    if integer_digits < 0 or not precision:
        raise ValueError("impossible decimal size")
    digit_counts = [
        integer_digits % 9,
        *[9] * (integer_digits // 9 + scale // 9),
        scale % 9,
    ]
    return [(_DIGIT_BYTES[count], 10**count) for count in digit_counts if count]


def decode_decimal(data: bytes, groups: list[tuple[int, int]], scale: int) -> str:
    """Decode a packed decimal at full scale. Non-negative values have the top bit set; negatives are bit-inverted."""
    remaining_bits = 8 * len(data)
    is_negative = data[0] < 0x80
    unscaled = 0
    packed = (~int.from_bytes(data) if is_negative else int.from_bytes(data)) & (
        (1 << remaining_bits - 1) - 1
    )
    for size, radix in groups:
        remaining_bits -= 8 * size
        group, packed = divmod(packed, 1 << remaining_bits)
        unscaled = unscaled * radix + group
    digits = str(unscaled).zfill(scale + 1)
    return ("-" if is_negative else "") + (
        f"{digits[:-scale]}.{digits[-scale:]}" if scale else digits
    )


def format_packed_time(packed: int) -> str:
    """Format a packed time (10 bits for hours, 6 for minutes, 6 for seconds) as HH:MM:SS."""
    return "%02d:%02d:%02d" % (packed >> 12 & 1023, packed >> 6 & 63, packed & 63)


def format_packed_datetime(packed: int) -> str:
    """Format a packed datetime (17 bits for year * 13 + month, 5 for day, 17 for time) as YYYY-MM-DD HH:MM:SS."""
    return "%04d-%02d-%02d %s" % (
        *divmod(packed >> 22 & 0x1FFFF, 13),
        packed >> 17 & 31,
        format_packed_time(packed & 0x1FFFF),
    )
