"""Build tables from the non-row events in an archive's ``log``: statements, transaction markers and file headers."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from rowtide.codec.framing import payload_extent
from rowtide.frames import aggregate, with_columns, with_struct_fields
from rowtide.functions import event_bodies, gtid
from rowtide.functions.event_bodies import null_unless_type
from rowtide.functions.sql import is_type, string_literal
from rowtide.model import ARCHIVE_EVENT_KEY, EventType
from rowtide.operators.decoding import decode_rows
from rowtide.operators.ordered import LOG_ORDER, as_of_join
from rowtide.sinks.scratch import materialize

STATEMENT_TYPES = (EventType.QUERY, EventType.ROWS_QUERY)
MARKER_TYPES = (EventType.GTID, EventType.COMMIT, EventType.XA_PREPARE)
FILE_HEADER_TYPES = (
    EventType.FORMAT_DESCRIPTION,
    EventType.PREVIOUS_GTIDS,
    EventType.ROTATE,
)
COMPRESSION_TYPES = (EventType.GTID, EventType.COMPRESSED_TRANSACTION)
XA_TYPES = (EventType.XA_PREPARE, EventType.QUERY)


def statements(log: DataFrame) -> DataFrame:
    """Return the SQL statement log: DDL, transaction control, and the statements that produced row changes."""
    fields = {
        **null_unless_type(EventType.QUERY, event_bodies.QUERY),
        "sql_text": event_bodies.SQL_TEXT,
    }
    return _select_event_fields(log.filter(is_type(*STATEMENT_TYPES)), fields)


def extract_transaction_markers(log: DataFrame) -> DataFrame:
    """Return the GTID, commit and XA prepare events with their parsed fields."""
    fields = {
        **null_unless_type(EventType.GTID, event_bodies.GTID),
        **null_unless_type(EventType.COMMIT, event_bodies.COMMIT),
        **null_unless_type(EventType.XA_PREPARE, event_bodies.XA_PREPARE),
    }
    return _select_event_fields(log.filter(is_type(*MARKER_TYPES)), fields)


def _select_event_fields(events: DataFrame, fields: dict[str, str]) -> DataFrame:
    aliased_exprs = (f"{sql} AS {name}" for name, sql in fields.items())
    return events.selectExpr(
        *ARCHIVE_EVENT_KEY, "binlog_timestamp", "type_code", *aliased_exprs
    )


def first_body_expr(type_code: int) -> str:
    """Return an aggregate expression for the body of a file's first top-level event of the given type."""
    return f"min_by(body, if({is_type(type_code)} AND inner_ix = 0, binlog_position, NULL))"


def build_file_catalog(log: DataFrame) -> DataFrame:
    """Return one row per file with its format, server version, checksum type, previous GTIDs and next file."""
    last_rotate = f"max_by(body, if({is_type(EventType.ROTATE)} AND inner_ix = 0, binlog_position, NULL))"
    files = aggregate(
        log,
        ["source_id", "binlog_filename", "file_seq"],
        description=first_body_expr(EventType.FORMAT_DESCRIPTION),
        earlier=first_body_expr(EventType.PREVIOUS_GTIDS),
        rotate=last_rotate,
    )
    entry_text = f"concat(entry.uuid, array_join(transform(entry.intervals, span -> {gtid.format_interval('span')}), ''))"
    raw_gtid_set = f"array_join(transform({event_bodies.parse_previous_gtids()}, entry -> {entry_text}), ',')"
    fields_by_column = {
        "description": event_bodies.FORMAT_DESCRIPTION,
        "earlier": {"previous_gtids": raw_gtid_set},
        "rotate": event_bodies.ROTATE,
    }
    for body_column, fields in fields_by_column.items():
        null_safe_fields = {
            name: f"if(body IS NULL, NULL, {sql})" for name, sql in fields.items()
        }
        files = with_columns(
            files.withColumnRenamed(body_column, "body"), **null_safe_fields
        ).drop("body")
    return files


def summarize_compressed_transactions(log: DataFrame) -> DataFrame:
    """Summarize each compressed transaction: GTID, compressed and uncompressed size, and event and row counts."""

    @arrow_udf("compressed_bytes BIGINT, uncompressed_size BIGINT")
    def payload_sizes(bodies: pa.Array) -> pa.Array:
        sizes_type = pa.struct(
            {"compressed_bytes": pa.int64(), "uncompressed_size": pa.int64()}
        )
        return pa.array(map(_parse_payload_sizes, bodies.to_pylist()), sizes_type)

    is_payload = f"{is_type(EventType.COMPRESSED_TRANSACTION)} AND inner_ix = 0"
    is_gtid_event = f"{is_type(EventType.GTID)} AND inner_ix = 0"
    events = decode_rows(
        log.filter(f"inner_ix > 0 OR {is_type(*COMPRESSION_TYPES)}"), "count"
    )
    events = with_struct_fields(
        events, payload_sizes(expr(f"if({is_payload}, body, NULL)"))
    )
    # The preceding GTID event ends where the payload starts, so a single aggregation on that offset covers both.
    events = with_columns(
        events, payload_start=f"if({is_gtid_event}, binlog_position, start_position)"
    )
    transactions = aggregate(
        events,
        ["source_id", "binlog_filename", "payload_start"],
        binlog_position=f"max(if({is_payload}, binlog_position, NULL))",
        gtid=f"max(if({is_gtid_event}, {event_bodies.GTID['gtid']}, NULL))",
        compressed_bytes="max(compressed_bytes)",
        uncompressed_size="max(uncompressed_size)",
        is_readable="count_if(fault = 'broken_payload') = 0",
        inner_events="count_if(inner_ix > 0)",
        row_events="count(event_row_count)",
        row_count="coalesce(sum(event_row_count), 0)",
    )
    return transactions.filter("binlog_position IS NOT NULL").drop("payload_start")


def _parse_payload_sizes(body: bytes | None) -> tuple[int, int] | None:
    try:
        offset, uncompressed_size = payload_extent(body or b"")
    except LookupError:
        return None
    return len(body) - offset, min(uncompressed_size, 2**63 - 1)


def resolve_xa_outcomes(log: DataFrame) -> DataFrame:
    """Match each prepared XA transaction to the first subsequent statement that commits it or rolls it back.

    Changes are logged at prepare time, so the log also contains rolled-back changes that never took effect.
    """
    decision_pattern = string_literal(
        r"\AXA (COMMIT|ROLLBACK) (X'[0-9A-F]*+',X'[0-9A-F]*+',[0-9]++)\z"
    )
    verb, xa_id = (
        f"regexp_extract(upper({event_bodies.SQL_TEXT}), {decision_pattern}, {group})"
        for group in (1, 2)
    )
    is_prepare = is_type(EventType.XA_PREPARE)
    events = with_columns(
        log.filter(is_type(*XA_TYPES)),
        **null_unless_type(EventType.XA_PREPARE, event_bodies.XA_PREPARE),
        xa_id=f"if({is_prepare}, {event_bodies.XA_ID}, {xa_id})",
        verb=verb,
    )
    columns = [
        *ARCHIVE_EVENT_KEY,
        "file_seq",
        "type_code",
        "xa_id",
        "verb",
        *event_bodies.XA_PREPARE,
    ]
    events = materialize(events.filter("xa_id <> ''").select(*columns))

    join_keys = ["source_id", "xa_id"]
    decisions = events.filter(f"NOT {is_prepare}").selectExpr(
        *join_keys,
        *LOG_ORDER.columns,
        "if(verb = 'COMMIT', 'committed', 'rolled_back') AS decision",
        "binlog_filename AS decided_filename",
        "binlog_position AS decided_position",
    )
    return as_of_join(
        events.filter(is_prepare), decisions, join_keys, LOG_ORDER.reversed()
    ).selectExpr(
        *ARCHIVE_EVENT_KEY,
        "format_id",
        "gtrid",
        "bqual",
        "if(one_phase, 'one_phase', coalesce(decision, 'pending')) AS outcome",
        "if(one_phase, NULL, decided_filename) AS decided_filename",
        "if(one_phase, NULL, decided_position) AS decided_position",
    )
