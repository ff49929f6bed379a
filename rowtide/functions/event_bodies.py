"""Expressions that decode each event type's fields from the ``body`` column."""

from rowtide.functions.binary import byte_range, text, unsigned, uuid
from rowtide.functions.sql import bind, is_type, comma_join, struct
from rowtide.model import EVENT_TYPE_NAMES, EventType

_TYPE_NAME_PAIRS = comma_join(
    f"{code}, '{name}'" for code, name in EVENT_TYPE_NAMES.items()
)
TYPE_NAME = f"coalesce(try_element_at(map({_TYPE_NAME_PAIRS}), type_code), 'Unknown')"
EVENT_TYPE = f"""CASE WHEN {is_type(*EventType.INSERTS)} THEN 'INSERT'
                      WHEN {is_type(*EventType.UPDATES)} THEN 'UPDATE'
                      WHEN {is_type(*EventType.DELETES)} THEN 'DELETE' END"""

TABLE_ID = unsigned("body", 0, 6)

ROTATE = {
    "next_filename": text("body", 8),
    "next_position": f"try_cast({unsigned('body', 0, 8)} AS BIGINT)",
}

COMMIT = {"xid": unsigned("body", 0, 8)}

GTID = {
    "gtid_flags": unsigned("body", 0, 1),
    "gtid": f"concat({uuid('body', 1)}, ':', {unsigned('body', 17, 8)})",
}

FORMAT_DESCRIPTION = {
    "binlog_version": unsigned("body", 0, 2),
    "server_version": f"trim(TRAILING chr(0) FROM {text('body', 2, 50)})",
    "create_timestamp": unsigned("body", 52, 4),
    "checksum_type": f"if({byte_range('body', unsigned('body', 71, 1), 1)} = X'01', 'CRC32', 'NONE')",
}

_SCHEMA_LENGTH = unsigned("body", 8, 1)
_SCHEMA_OFFSET = f"13 + {unsigned('body', 11, 2)}"
QUERY = {
    "thread_id": unsigned("body", 0, 4),
    "exec_time": unsigned("body", 4, 4),
    "error_code": unsigned("body", 9, 2),
    "default_schema": text("body", _SCHEMA_OFFSET, _SCHEMA_LENGTH),
}
SQL_TEXT = f"""CASE type_code WHEN {EventType.QUERY} THEN {text("body", f"{_SCHEMA_OFFSET} + {_SCHEMA_LENGTH} + 1")}
                              WHEN {EventType.ROWS_QUERY} THEN {text("body", 1)}
                              WHEN {EventType.ANNOTATE_ROWS} THEN {text("body", 0)} END"""

_GTRID = (13, unsigned("body", 5, 4))
_BQUAL = (f"13 + {unsigned('body', 5, 4)}", unsigned("body", 9, 4))
XA_PREPARE = {
    "one_phase": f"{unsigned('body', 0, 1)} <> 0",
    "format_id": unsigned("body", 1, 4),
    "gtrid": text("body", *_GTRID),
    "bqual": text("body", *_BQUAL),
}
# A prepared transaction's ID, formatted as it appears in XA COMMIT and XA ROLLBACK statements.
XA_ID = rf"""concat('X\'', hex({byte_range("body", *_GTRID)}), '\',X\'', hex({byte_range("body", *_BQUAL)}), '\',',
                    {XA_PREPARE["format_id"]})"""


def null_unless_type(type_code: int, fields: dict[str, str]) -> dict[str, str]:
    """Wrap each field expression so that it is null for events of any other type."""
    return {
        name: f"if({is_type(type_code)}, {sql}, NULL)" for name, sql in fields.items()
    }


def parse_mapped_table(table_map: str) -> dict[str, str]:
    """Extract the database and table names from the body of a table map event."""
    schema_length = unsigned(table_map, 8, 1)
    table_length = unsigned(table_map, f"10 + {schema_length}", 1)
    return {
        "event_schema_name": text(table_map, 9, schema_length),
        "event_table_name": text(table_map, f"11 + {schema_length}", table_length),
    }


def parse_previous_gtids() -> str:
    """Parse the entries of a previous-GTIDs event in stored order, each with a ``uuid`` and inclusive ``intervals``.

    Declared counts are capped at what fits in the body, so a corrupt count cannot exhaust memory.
    """
    entry_count = f"CAST(least({unsigned('body', 0, 8)}, length(body) DIV 24) AS INT)"
    interval_count = (
        f"CAST(least({unsigned('rest', 16, 8)}, (length(rest) - 24) DIV 16) AS INT)"
    )
    interval = struct(
        uuid=uuid("rest", 0),
        gno_start=f"try_cast({unsigned('rest', '24 + 16 * i', 8)} AS BIGINT)",
        gno_end=f"try_cast({unsigned('rest', '32 + 16 * i', 8)} - 1 AS BIGINT)",
    )
    entry = struct(
        uuid=uuid("rest", 0),
        intervals=f"transform(array_repeat(0, {interval_count}), (_, i) -> {interval})",
    )
    next_state = struct(
        used="seen.used + 24 + 16 * size(entry.intervals)",
        entries="array_append(seen.entries, entry)",
    )
    empty_entries = """CAST(array() AS ARRAY<STRUCT<
        uuid: STRING, intervals: ARRAY<STRUCT<uuid: STRING, gno_start: BIGINT, gno_end: BIGINT>>>>)"""
    step = bind(
        "rest", byte_range("body", "seen.used"), bind("entry", entry, next_state)
    )
    initial_state = struct(used="8", entries=empty_entries)
    return f"aggregate(array_repeat(0, {entry_count}), {initial_state}, (seen, _) -> {step}, seen -> seen.entries)"
