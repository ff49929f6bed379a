"""Encode column values in MySQL binlog format, given the JSON text they should decode to."""

import calendar
import json
import re
import struct
from decimal import Decimal

from tests.brute_force.schemas import unpack_column_type

_INTEGER_BYTES = {1: 1, 2: 2, 9: 3, 3: 4, 8: 8}


def little(number, size):
    return number.to_bytes(size, "little", signed=number < 0)


def packed(number):
    return (
        bytes([number])
        if number < 251
        else (
            b"\xfc" + little(number, 2)
            if number < 65536
            else b"\xfe" + little(number, 8)
        )
    )


def encode_decimal(text, precision, scale):
    integer_part, _, fraction = text.lstrip("-").partition(".")
    integer_part = integer_part.lstrip("0").zfill(precision - scale)
    leading_digits = len(integer_part) % 9
    groups = [
        integer_part[:leading_digits],
        *re.findall(".{9}", integer_part[leading_digits:]),
        *re.findall(".{1,9}", fraction),
    ]
    data = bytearray(
        b"".join(
            int(group).to_bytes(min(4, (len(group) + 1) // 2))
            for group in groups
            if group
        )
    )
    data[0] |= 0x80
    return bytes(byte ^ 0xFF for byte in data) if text.startswith("-") else bytes(data)


def encode_varint(length):
    return (
        bytes([length])
        if length < 128
        else bytes([length & 127 | 128]) + encode_varint(length >> 7)
    )


def encode_opaque(column_type, data):
    return bytes([15, column_type]) + encode_varint(len(data)) + data


def document_bytes(text, large=False):
    """Encode JSON text as MySQL binary JSON. Decimals whose text won't round-trip as a double are stored as opaque."""
    return _encode_json_node(
        json.loads(text, parse_float=Decimal, object_pairs_hook=tuple), large
    )


def _encode_json_node(node, large):
    if node is None or isinstance(node, bool):
        return bytes([4, {None: 0, True: 1, False: 2}[node]])
    if isinstance(node, int):
        int_types = {5: 2, 6: 2, 7: 4, 8: 4, 9: 8, 10: 8}.items()
        tag, size = next(
            (tag, size)
            for tag, size in int_types
            if 0 <= node + tag % 2 * 256**size // 2 < 256**size
        )
        return bytes([tag]) + little(node, size)
    if isinstance(node, str):
        return b"\x0c" + encode_varint(len(node.encode())) + node.encode()
    if isinstance(node, Decimal):
        text = f"{node:f}"
        if repr(float(text)) == text and not text.endswith(".0"):
            return b"\x0b" + struct.pack("<d", float(text))
        size = len(text.lstrip("-")) - 1, len(text.partition(".")[2])
        return encode_opaque(246, bytes(size) + encode_decimal(text, *size))
    return _encode_json_container(node, large)


def _encode_json_container(node, large):
    offset_size = 4 if large else 2
    is_object = isinstance(node, tuple)
    keys = [key.encode() for key, _ in node] if is_object else []
    header_size = (
        2 * offset_size + len(keys) * (offset_size + 2) + len(node) * (offset_size + 1)
    )
    entries, payload = b"", b""
    for key in keys:
        entries = (
            entries
            + little(header_size + len(payload), offset_size)
            + little(len(key), 2)
        )
        payload = payload + key
    for value in (
        _encode_json_node(member[1] if is_object else member, large) for member in node
    ):
        if 4 <= value[0] <= (8 if large else 6):
            entries += value.ljust(offset_size + 1, b"\0")
        else:
            entries = (
                entries + value[:1] + little(header_size + len(payload), offset_size)
            )
            payload = payload + value[1:]
    return (
        bytes([(0 if is_object else 2) + large])
        + little(len(node), offset_size)
        + little(header_size + len(payload), offset_size)
        + entries
        + payload
    )


def _encode_string(text):
    """Encode text as UTF-8, except that uppercase hex representing invalid UTF-8 is converted to those raw bytes."""
    try:
        bytes.fromhex(text if re.fullmatch("([0-9A-F]{2})+", text) else "").decode()
        return text.encode()
    except UnicodeDecodeError:
        return bytes.fromhex(text)


def _encode_temporal(code, meta, text):
    base_text, _, micros = text.partition(".")
    fields = [int(field) for field in re.findall(r"\d+", base_text)]
    fraction_size = (meta + 1) // 2
    fraction = int(micros[: 2 * fraction_size] or 0).to_bytes(fraction_size)
    sign = -1 if text.startswith("-") else 1
    packed_time = fields[-3] << 12 | fields[-2] << 6 | fields[-1]
    if code == 10:
        return little(fields[0] << 9 | fields[1] << 5 | fields[2], 3)
    if code in (11, 12):
        return little(sign * int(re.sub(r"\D", "", base_text)), 3 if code == 11 else 8)
    if code in (7, 17):
        return (
            calendar.timegm(fields).to_bytes(4, "little" if code == 7 else "big")
            + fraction
        )
    if code == 18:
        return (
            1 << 39 | (fields[0] * 13 + fields[1]) << 22 | fields[2] << 17 | packed_time
        ).to_bytes(5) + fraction
    magnitude = packed_time.to_bytes(3) + fraction
    return (256 ** len(magnitude) // 2 + sign * int.from_bytes(magnitude)).to_bytes(
        len(magnitude)
    )


def encode_value(binlog_type, meta, cell, all_hex=False):
    """Encode one column value. If ``all_hex`` is set, string, blob and JSON inputs are hex-encoded bytes."""
    (code, length), value = unpack_column_type(binlog_type, meta), json.loads(cell)
    if code in _INTEGER_BYTES or code in (247, 248):
        return little(value, _INTEGER_BYTES.get(code, length))
    if code in (4, 5):
        return struct.pack("<f" if code == 4 else "<d", value)
    if code == 13:
        return bytes([value and value - 1900])
    if code == 16:
        return int(value).to_bytes(meta // 256 + (meta % 256 > 0))
    if code == 246:
        return encode_decimal(value, meta % 256, meta // 256)
    if code in (7, 10, 11, 12, 17, 18, 19):
        return _encode_temporal(code, meta, value)
    if all_hex:
        data = bytes.fromhex(value)
    else:
        data = (
            document_bytes(cell, large=len(cell) > 20_000)
            if code == 245
            else _encode_string(value)
        )
    return (
        little(len(data), meta if length is None else 1 if length < 256 else 2) + data
    )
