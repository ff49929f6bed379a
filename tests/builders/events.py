"""Build binlog events as (type code, body) tuples and serialize them into files and packets."""

import struct
import uuid
import zlib

import zstandard

from tests.builders.values import little, packed, encode_value

BIGINT = 8, 0, False
VARCHAR = 15, 400, True
BASE_TIMESTAMP = 1_741_780_000


def bitmap(flags):
    return little(sum(flag << n for n, flag in enumerate(flags)), (len(flags) + 7) // 8)


def format_description_event(checksummed=True):
    body = (
        struct.pack("<H50sIB", 4, b"8.0.1-test", 0, 19)
        + bytes(14)
        + bytes([98])
        + bytes(26)
        + bytes([checksummed])
    )
    return 15, body if checksummed else body + bytes(4)


def table_map(table_id, table, layout):
    names = b"".join(
        bytes([len(name.encode())]) + name.encode() + b"\0" for name in table
    )
    metadata_sizes = {
        **dict.fromkeys((4, 5, 17, 18, 19, 245, 252, 255), 1),
        **dict.fromkeys((15, 16, 246, 254), 2),
    }
    metadata = b"".join(
        meta.to_bytes(metadata_sizes.get(code, 0), "big" if code == 254 else "little")
        for code, meta, _ in layout
    )
    codes, _, nullable = zip(*layout)
    columns = (
        packed(len(layout))
        + bytes(codes)
        + packed(len(metadata))
        + metadata
        + bitmap(nullable)
    )
    return 19, little(table_id, 8) + names + columns + b"\x01\x01\x00"


def rows_event(
    code, table_id, layout, rows, included=None, included_before=None, all_hex=False
):
    """Build a rows event from (before, cells) pairs. Cells are JSON strings; ``before`` is None except for updates."""
    masks = [
        mask or [True] * len(layout)
        for mask in ([included_before, included] if code in (24, 31) else [included])
    ]
    body = (
        little(table_id, 8)
        + (b"\x04\0ab" if code >= 30 else b"")
        + packed(len(layout))
        + b"".join(map(bitmap, masks))
    )
    for row in rows:
        for cells, mask in zip(row[-len(masks) :], masks):
            logged_cells = [
                (column, cell)
                for column, cell, flag in zip(layout, cells, mask)
                if flag
            ]
            body += bitmap([cell == "null" for _, cell in logged_cells])
            body += b"".join(
                encode_value(*column[:2], cell, all_hex)
                for column, cell in logged_cells
                if cell != "null"
            )
    return code, body


def query_event(sql, schema="", exec_time=0):
    status_vars = b"\x00\x01\x02"
    return (
        2,
        struct.pack("<IIBHH", 2**32 - 1, exec_time, len(schema.encode()), 0, 3)
        + status_vars
        + schema.encode()
        + b"\0"
        + sql,
    )


def rows_query_event(sql):
    return 29, b"\x07" + sql


def gtid(text):
    server_uuid, transaction_id = text.split(":")
    return 33, b"\x01" + uuid.UUID(server_uuid).bytes + little(
        int(transaction_id), 8
    ) + bytes(17)


def previous_gtids(entries):
    body = little(len(entries), 8)
    for server_uuid, intervals in entries:
        body += (
            uuid.UUID(server_uuid).bytes
            + little(len(intervals), 8)
            + b"".join(struct.pack("<QQ", start, end + 1) for start, end in intervals)
        )
    return 35, body


def commit_event(xid):
    return 16, little(xid, 8)


def rotate(filename, position=4):
    return 4, little(position, 8) + filename.encode()


def xa_prepare_event(gtrid, bqual=b"", one_phase=False):
    return (
        38,
        struct.pack("<BIII", one_phase, 1, len(gtrid), len(bqual)) + gtrid + bqual,
    )


def serialize_event(
    event, start_position=0, timestamp=BASE_TIMESTAMP, checksummed=True
):
    code, body = event
    length = 19 + len(body) + 4 * checksummed
    raw = (
        struct.pack(
            "<IBIIIH",
            timestamp,
            code,
            2**32 - 2,
            length,
            start_position and start_position + length,
            0x8001,
        )
        + body
    )
    return raw + struct.pack("<I", zlib.crc32(raw)) * checksummed


def compressed_payload_event(events):
    uncompressed = b"".join(
        serialize_event(event, checksummed=False) for event in events
    )
    compressed = zstandard.compress(uncompressed)
    header_fields = (
        packed(field) + packed(len(packed(value))) + packed(value)
        for field, value in ((2, 0), (3, len(uncompressed)), (1, len(compressed)))
    )
    return 40, b"".join(header_fields) + b"\0" + compressed


def build_binlog_file(events, checksummed=True):
    content = b"\xfebin"
    for n, event in enumerate([format_description_event(checksummed), *events]):
        content += serialize_event(
            event, len(content), BASE_TIMESTAMP + 3000 * n, checksummed
        )
    return content


def build_insert_transaction(
    row_id,
    table=("shop", "notes"),
    layout=(BIGINT, VARCHAR),
    server_uuid="0" * 8 + "-0000" * 3 + "-" + "0" * 11 + "a",
):
    """Build the events of a single-row insert transaction. ``row_id`` is also used as the GTID number and XID."""
    cells = [str(row_id), *['"note"'] * (len(layout) - 1)]
    insert_events = [
        table_map(7, table, layout),
        rows_event(30, 7, layout, [(None, cells)]),
    ]
    return [
        gtid(f"{server_uuid}:{row_id}"),
        query_event(b"BEGIN"),
        *insert_events,
        commit_event(row_id),
    ]
