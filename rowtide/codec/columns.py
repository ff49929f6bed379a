"""Row image encodings: the byte size of each column type and how to decode its values to JSON text."""

import struct
import time
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from rowtide.codec.documents import compact_text
from rowtide.codec.scalars import (
    format_packed_datetime,
    format_packed_time,
    decode_decimal,
    get_decimal_groups,
    quoted,
    format_float,
)
from rowtide.model import ColumnType


class ColumnEncoding(NamedTuple):
    """A fixed-width value of ``size`` bytes or, if ``counted``, a value with a ``size``-byte length prefix."""

    size: int
    render: Callable[[bytes], object]
    counted: bool = False


def _decode_signed(data: bytes) -> int:
    return int.from_bytes(data, "little", signed=True)


def _decode_unsigned(data: bytes) -> int:
    return int.from_bytes(data, "little")


def _decode_hex(data: bytes) -> str:
    return f'"{data.hex().upper()}"'


def _decode_text_or_hex(data: bytes) -> str:
    try:
        return quoted(data.decode())
    except UnicodeDecodeError:
        return _decode_hex(data)


def _decode_date(data: bytes) -> str:
    packed = _decode_unsigned(data)
    return '"%04d-%02d-%02d"' % (packed >> 9, packed >> 5 & 15, packed & 31)


def _decode_legacy_time(data: bytes) -> str:
    digits = f"{_decode_signed(data):+07d}".lstrip("+")
    return f'"{digits[:-4]}:{digits[-4:-2]}:{digits[-2:]}"'


def _decode_legacy_datetime(data: bytes) -> str:
    digits = f"{_decode_unsigned(data):014d}"
    return f'"{digits[:-10]}-{digits[-10:-8]}-{digits[-8:-6]} {digits[-6:-4]}:{digits[-4:-2]}:{digits[-2:]}"'


def _decode_micros(fraction: bytes) -> int:
    """Decode fractional seconds to microseconds. Each byte adds two decimal digits of precision."""
    return int.from_bytes(fraction) * 1_000_000 // 100 ** len(fraction)


def _format_timestamp(seconds: int, micros: int = 0) -> str:
    return '"%04d-%02d-%02d %02d:%02d:%02d' % time.gmtime(seconds)[:6] + (
        f'.{micros:06d}"' if micros else '"'
    )


def _decode_datetime(data: bytes) -> str:
    return f'"{format_packed_datetime(int.from_bytes(data[:5]))}.{_decode_micros(data[5:]):06d}"'


def _decode_time(data: bytes) -> str:
    """Decode a TIME value, which is stored in offset binary (biased by half the unsigned range)."""
    signed = int.from_bytes(data) - (1 << 8 * len(data) - 1)
    magnitude = abs(signed).to_bytes(len(data))
    return f'"{"-" if signed < 0 else ""}{format_packed_time(int.from_bytes(magnitude[:3]))}.{_decode_micros(magnitude[3:]):06d}"'


_FIXED_SIZE_ENCODINGS = {
    **{
        code: ColumnEncoding(size, _decode_signed)
        for code, size in ColumnType.INTEGER_BYTES.items()
    },
    ColumnType.FLOAT: ColumnEncoding(
        4, lambda data: format_float(np.float32(*struct.unpack("<f", data)))
    ),
    ColumnType.DOUBLE: ColumnEncoding(
        8, lambda data: format_float(*struct.unpack("<d", data))
    ),
    ColumnType.YEAR: ColumnEncoding(1, lambda data: data[0] and data[0] + 1900),
    ColumnType.DATE: ColumnEncoding(3, _decode_date),
    ColumnType.OLD_TIME: ColumnEncoding(3, _decode_legacy_time),
    ColumnType.OLD_TIMESTAMP: ColumnEncoding(
        4, lambda data: _format_timestamp(_decode_unsigned(data))
    ),
    ColumnType.OLD_DATETIME: ColumnEncoding(8, _decode_legacy_datetime),
}
_FRACTIONAL_TIME_ENCODINGS = {
    ColumnType.TIME: ColumnEncoding(3, _decode_time),
    ColumnType.TIMESTAMP: ColumnEncoding(
        4,
        lambda data: _format_timestamp(
            int.from_bytes(data[:4]), _decode_micros(data[4:])
        ),
    ),
    ColumnType.DATETIME: ColumnEncoding(5, _decode_datetime),
}


def get_column_encoding(
    column_type: int, meta: int, keep_bytes: bool = False
) -> ColumnEncoding:
    """Return a column's encoding from its table map entry. ``keep_bytes`` renders strings, blobs and JSON as hex.

    Raises KeyError for an unsupported type and ValueError for invalid metadata.
    """
    high_byte, low_byte = divmod(meta, 256)
    decode_string = _decode_hex if keep_bytes else _decode_text_or_hex
    if column_type == ColumnType.CHAR and high_byte:
        # The high byte holds the real type, except that two of its bits are flipped to extend the length.
        length_bits = ~high_byte & 0x30
        column_type = (
            high_byte | 0x30
            if length_bits or high_byte in (ColumnType.ENUM, ColumnType.SET)
            else column_type
        )
        meta = low_byte + 16 * length_bits
    if column_type in (ColumnType.VARCHAR, ColumnType.VAR_STRING, ColumnType.CHAR):
        return ColumnEncoding(1 if meta < 256 else 2, decode_string, counted=True)
    if column_type in (*ColumnType.BLOBS, ColumnType.GEOMETRY):
        return ColumnEncoding(meta, decode_string, counted=True)
    if column_type == ColumnType.JSON:
        return ColumnEncoding(
            meta,
            _decode_hex if keep_bytes else lambda data: compact_text(data) or "null",
            counted=True,
        )
    if column_type in (ColumnType.ENUM, ColumnType.SET):
        return ColumnEncoding(low_byte, _decode_unsigned)
    if column_type == ColumnType.BIT:
        bits = 8 * high_byte + low_byte
        return ColumnEncoding(
            (bits + 7) // 8,
            (
                int.from_bytes
                if bits != 1
                else lambda data: "true" if data[0] else "false"
            ),
        )
    if column_type == ColumnType.DECIMAL:
        groups = get_decimal_groups(precision=low_byte, scale=high_byte)
        return ColumnEncoding(
            sum(size for size, _ in groups),
            lambda data: f'"{decode_decimal(data, groups, high_byte)}"',
        )
    if column_type in _FRACTIONAL_TIME_ENCODINGS:
        base_encoding = _FRACTIONAL_TIME_ENCODINGS[column_type]
        return base_encoding._replace(size=base_encoding.size + (meta + 1) // 2)
    return _FIXED_SIZE_ENCODINGS[column_type]
