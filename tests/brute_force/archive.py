"""Reference implementations for jobs on archived binlog files.

Event framing and bodies are parsed independently here. Row images come from the codec, which is tested separately.
"""

import hashlib
import json
import struct
import uuid
import zlib
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import cache
from types import SimpleNamespace

import numpy as np
import zstandard

from rowtide.codec.documents import compact_text
from rowtide.model import EVENT_TYPE_NAMES
from tests.brute_force import gtids
from tests.brute_force.capture import (
    EVENT_TYPES,
    changed_rows,
    compact,
    parse_file_number,
)


class Cursor:
    def __init__(self, data):
        self.rest = data

    def take(self, size):
        chunk, self.rest = self.rest[:size], self.rest[size:]
        return chunk

    def number(self, size, byteorder="little"):
        return int.from_bytes(self.take(size), byteorder)

    def packed(self):
        first_byte = self.number(1)
        return (
            first_byte
            if first_byte < 251
            else self.number({252: 2, 253: 3, 254: 8}[first_byte])
        )

    def text(self, size=None):
        return self.take(len(self.rest) if size is None else size).decode(
            errors="replace"
        )


def parse_event(raw, checksummed):
    header = struct.unpack_from("<IBIIIH", raw)
    names = (
        "binlog_timestamp",
        "type_code",
        "server_id",
        "event_length",
        "next_position",
        "event_flags",
    )
    return SimpleNamespace(
        **dict(zip(names, header)),
        raw=raw,
        body=raw[19:-4] if checksummed else raw[19:],
        rows=None,
    )


def parse_table_map(event):
    body = Cursor(event.body[8:])
    event.table = tuple(body.text(body.number(1) + 1)[:-1] for _ in range(2))
    event.column_types = list(body.take(body.packed()))
    metadata = Cursor(body.take(body.packed()))
    metadata_sizes = {
        **dict.fromkeys((4, 5, 17, 18, 19, 245, 249, 250, 251, 252, 255), 1),
        **dict.fromkeys((15, 16, 246, 247, 248, 254), 2),
    }
    event.column_metas = [
        metadata.number(metadata_sizes.get(code, 0), "big" if code > 246 else "little")
        for code in event.column_types
    ]
    event.null_bits = [
        bool(body.rest[i // 8] >> i % 8 & 1) for i in range(len(event.column_types))
    ]
    event.layout = tuple(zip(event.column_types, event.column_metas, event.null_bits))


def _split_events(data, offset):
    """Split ``data`` into raw events from ``offset``. Return (offset, bytes) pairs, a status and any error offset."""
    raw_events = []
    while offset < len(data):
        length = int.from_bytes(data[offset + 9 : offset + 13], "little")
        if offset + max(length, 19) > len(data) or length < 19:
            return (
                raw_events,
                "truncated" if offset + max(length, 19) > len(data) else "bad_length",
                offset,
            )
        raw_events.append((offset, data[offset : offset + length]))
        offset += length
    return raw_events, "ok", None


def parse_rotate_target(event):
    if event.type_code != 4:
        return event.binlog_filename, event.binlog_position
    return event.body[8:].decode(errors="replace"), int.from_bytes(
        event.body[:8], "little"
    )


def gtid_of(event):
    return f"{uuid.UUID(bytes=event.body[1:17])}:{int.from_bytes(event.body[17:25], 'little')}"


def _parse_gtid_entries(event):
    body, entries = Cursor(event.body), []
    for _ in range(body.number(8)):
        server_uuid = str(uuid.UUID(bytes=body.take(16)))
        entries.append(
            (
                server_uuid,
                [
                    (server_uuid, body.number(8), body.number(8) - 1)
                    for _ in range(body.number(8))
                ],
            )
        )
    return entries


def parse_gtid_intervals(event):
    if event.type_code == 33:
        return gtids.parse_entry(gtid_of(event))
    return [
        interval
        for _, intervals in _parse_gtid_entries(event)
        for interval in intervals
    ]


def _find_first_event(file, type_code):
    return next((event for event in file.outer if event.type_code == type_code), None)


def _parse_query_event(event):
    body = Cursor(event.body)
    if event.type_code == 29:
        return None, None, None, None, event.body[1:].decode(errors="replace")
    thread_id, exec_time, schema_length, error_code = (
        body.number(size) for size in (4, 4, 1, 2)
    )
    body.take(body.number(2))
    return (
        thread_id,
        exec_time,
        error_code,
        body.text(schema_length + 1)[:-1],
        body.text(),
    )


def _parse_xa_prepare(event):
    body = Cursor(event.body)
    one_phase, format_id, *lengths = (body.number(size) for size in (1, 4, 4, 4))
    return bool(one_phase), format_id, *map(body.take, lengths)


def _get_type_name(event):
    return EVENT_TYPE_NAMES.get(event.type_code, "Unknown")


def _count_undecodable(events):
    return sum(event.type_code in EVENT_TYPES and not event.rows for event in events)


def _wrap_cell(cell, type_code):
    if cell == "null":
        return cell
    if type_code in (4, 5):
        return compact(
            f"{'Float' if type_code == 4 else 'Double'}({cell if '.' in cell else cell + '.0'})"
        )
    if type_code in (10, 12, 18):
        year, rest = json.loads(cell).split("-", 1)
        return compact(f"{int(year)}-{rest}")
    if type_code == 13:
        return compact(f"Year({int(cell) or 1900})")
    if tag := {11: "Time", 19: "Time", 247: "Enum", 248: "Set"}.get(type_code):
        return compact(f"{tag}({cell})")
    return compact(bool(json.loads(cell))) if type_code == 16 else cell


def _convert_to_declared_type(value, declared_type):
    base_type = declared_type.replace("(", " ").split()[0]
    if value is None or (
        base_type in ("date", "datetime") and value.startswith("0000")
    ):
        return None
    if base_type in ("char", "varchar", "text"):
        try:
            return bytes.fromhex(value).decode()
        except UnicodeDecodeError:
            return value
    if base_type == "time":
        hours, minutes, seconds = map(Decimal, value.lstrip("-").split(":"))
        return int((hours * 3600 + minutes * 60 + seconds) * 10**6) * (
            -1 if value[0] == "-" else 1
        )
    if "unsigned" in declared_type:
        return value % 2 ** {"int": 32, "bigint": 64}[base_type]
    converters = {
        "float": lambda number: float(np.float32(number)),
        "double": float,
        "decimal": str if declared_type == "decimal(65,30)" else Decimal,
        "date": date.fromisoformat,
        "datetime": datetime.fromisoformat,
        "timestamp": lambda text: datetime.fromisoformat(text).replace(tzinfo=UTC),
        "json": lambda text: compact_text(bytes.fromhex(text)),
    }
    return converters.get(
        base_type, bytes.fromhex if isinstance(value, str) else lambda x: x
    )(value)
