"""Jobs that process the archived binlog files in ``binlog_files``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from rowtide.frames import with_columns
from rowtide.model import ARCHIVE_EVENT_KEY, LAYOUT_COLUMNS, TABLE_KEY, EventType
from rowtide.operators import (
    archive_audit,
    changes,
    decoding,
    filters,
    log_events,
    statements,
    typed,
)
from rowtide.sinks.formats import JSON, PARQUET
from rowtide.sinks.log_files import write_log_files
from rowtide.sinks.scratch import new_scratch_path
from rowtide.sources.archive import (
    IS_EVENT,
    read_archived_files,
    list_log_files,
    read_log,
    scan_files,
)
from rowtide.sources.catalog import get_declared_columns, filter_by_table, read_catalog

_CHANGED_ROW_COLUMNS = (
    *ARCHIVE_EVENT_KEY,
    "event_row_ix",
    "binlog_timestamp",
    "table_id",
    *TABLE_KEY,
)


def event_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archive to files, parse them into a Parquet table of events, and report corrupt files.

    The table stores each event's body. The returned DataFrame has the body's length and MD5 hash instead.
    """
    output_dir = output or new_scratch_path(spark, "event-log")
    files_df = read_archived_files(spark, data_dir)
    write_log_files(files_df, f"{output_dir}/logs")
    header_columns = [
        "start_position",
        "binlog_timestamp",
        "type_code",
        "type_name",
        "server_id",
        "event_length",
        "event_flags",
    ]
    log_df = scan_files(list_log_files(spark, f"{output_dir}/logs", register=files_df))
    log_df = log_df.selectExpr(
        *ARCHIVE_EVENT_KEY, *header_columns, "body", "fault", f"{IS_EVENT} AS is_event"
    )
    stored_df = PARQUET.write_and_read(
        log_df.filter("is_event OR fault IS NOT NULL"), f"{output_dir}/log", "is_event"
    )
    JSON.writer(decoding.faults(stored_df).drop("body")).save(f"{output_dir}/damage")
    digest_exprs = [
        "CAST(length(body) AS BIGINT) AS body_length",
        "md5(body) AS body_md5",
    ]
    return stored_df.filter("is_event").selectExpr(
        *ARCHIVE_EVENT_KEY, *header_columns, *digest_exprs
    )


def integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for invalid magic bytes, truncation, checksum failures and changes that cannot be decoded."""
    return archive_audit.check_file_integrity(
        scan_files(read_archived_files(spark, data_dir))
    )


def faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive position where an export would miss changes, with the reason and the table, if known."""
    return archive_audit.faults(
        scan_files(
            read_archived_files(spark, data_dir),
            (*EventType.ROWS, *EventType.UNDECODED),
        )
    )


def _decode_changed_rows(
    spark: SparkSession, data_dir: str, event_types: Collection[int], output: str | None
) -> DataFrame:
    """Return the changed rows for the given event types, writing decoded and quarantined events in a single pass."""
    events_df = decoding.decode_rows(
        read_log(read_archived_files(spark, data_dir), event_types)
    ).selectExpr(
        *ARCHIVE_EVENT_KEY,
        "start_position",
        "binlog_timestamp",
        "table_id",
        *TABLE_KEY,
        "event_type",
        "mask_before AS included_before",
        "mask AS included",
        "event_row_count",
        "event_rows",
        "decode_fault AS fault",
        f"if({decoding.IS_DECODED}, NULL, body) AS body",
        f"if({decoding.IS_DECODED}, 'decoded', 'quarantined') AS outcome",
    )
    stored_df = PARQUET.write_and_read(
        events_df, output or new_scratch_path(spark, "row-events"), "outcome"
    )
    return changes.explode_rows(stored_df.filter("outcome = 'decoded'"))


def inserted_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every inserted row with a bitmask of its logged columns."""
    return _decode_changed_rows(spark, data_dir, EventType.INSERTS, output).select(
        *_CHANGED_ROW_COLUMNS, "included", "event_row"
    )


def updated_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each update's before and after images, with bitmasks that distinguish unlogged columns from nulls."""
    rows_df = _decode_changed_rows(spark, data_dir, EventType.UPDATES, output)
    return rows_df.select(
        *_CHANGED_ROW_COLUMNS,
        "included_before",
        "included",
        "event_row_before",
        "event_row",
    )


def deleted_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every deleted row, flagged as ``restorable`` if all of its columns were logged."""
    rows_df = with_columns(
        _decode_changed_rows(spark, data_dir, EventType.DELETES, output),
        restorable="NOT contains(included, '0')",
    )
    return rows_df.select(*_CHANGED_ROW_COLUMNS, "included", "restorable", "event_row")


def table_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every table map event in the archive, with its layout arrays serialized as JSON."""
    table_maps_df = decoding.table_maps(
        read_log(read_archived_files(spark, data_dir), [EventType.TABLE_MAP])
    )
    json_exprs = (f"to_json({column}) AS {column}" for column in LAYOUT_COLUMNS)
    return table_maps_df.selectExpr(
        *ARCHIVE_EVENT_KEY, "binlog_timestamp", "table_id", *TABLE_KEY, *json_exprs
    )


def wrapped_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all changes with type-wrapped values, such as ``"Double(2.0)"``, for legacy consumers."""
    events_df = decoding.with_layouts(
        decoding.row_events(
            read_log(read_archived_files(spark, data_dir), EventType.ROWS)
        )
    )
    return decoding.wrap_values(events_df).select(
        *ARCHIVE_EVENT_KEY, *TABLE_KEY, "event_type", "event_rows"
    )


def typed_changes(
    spark: SparkSession,
    data_dir: str,
    schema: str = "lab",
    table: str = "probe_readings",
) -> DataFrame:
    """Decode one table's row images into natively typed columns, using the column names from the catalog."""
    columns = get_declared_columns(read_catalog(spark, data_dir), schema, table)
    return typed.decode_typed_changes(
        filter_by_table(
            read_log(read_archived_files(spark, data_dir), EventType.ROWS),
            schema,
            table,
        ),
        columns,
    )


def allowed_events(
    spark: SparkSession,
    data_dir: str,
    type_names: str = " ExtWriteRows, updaterows ,XID",
) -> DataFrame:
    """Return the events whose type is on the allowlist, plus the events required to decode them."""
    events_df = read_log(
        read_archived_files(spark, data_dir), sorted(filters.allowed_codes(type_names))
    )
    return events_df.select(*ARCHIVE_EVENT_KEY, "type_code", "type_name")


def compressed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the contents and space savings of each compressed transaction."""
    return log_events.summarize_compressed_transactions(
        read_log(read_archived_files(spark, data_dir))
    )


def statement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged SQL statement."""
    return log_events.statements(
        scan_files(read_archived_files(spark, data_dir), log_events.STATEMENT_TYPES)
    )


def transaction_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every GTID, commit ID and XA prepare record."""
    return log_events.extract_transaction_markers(
        scan_files(read_archived_files(spark, data_dir), log_events.MARKER_TYPES)
    )


def xa_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each prepared XA transaction as committed, rolled back or pending."""
    return log_events.resolve_xa_outcomes(
        scan_files(read_archived_files(spark, data_dir), log_events.XA_TYPES)
    )


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's header metadata, including its position in the binlog sequence."""
    return log_events.build_file_catalog(
        scan_files(read_archived_files(spark, data_dir), log_events.FILE_HEADER_TYPES)
    )


def log_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binlog coordinates and executed GTID set from which each archived source would resume."""
    return archive_audit.get_resume_points(
        scan_files(read_archived_files(spark, data_dir), archive_audit.GTID_TYPES)
    )


def continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file is contiguous with the previous one, so the archive can be replayed end to end."""
    return archive_audit.check_continuity(
        scan_files(read_archived_files(spark, data_dir), archive_audit.GTID_TYPES)
    )


def bytes_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum binlog bytes by table and day."""
    return archive_audit.sum_bytes_by_table(
        scan_files(read_archived_files(spark, data_dir), archive_audit.TABLE_TYPES)
    )


def statement_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows changed by each logged statement."""
    return statements.compute_statement_effects(
        scan_files(read_archived_files(spark, data_dir))
    )


def statement_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logged statements by normalized digest and rank them by count, time and rows changed."""
    return statements.statement_digests(
        scan_files(read_archived_files(spark, data_dir))
    )
