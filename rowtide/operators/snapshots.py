"""Reconcile initial table snapshots with the log and apply later changes to them."""

from pyspark.sql import DataFrame

from rowtide.frames import keep_first, union_all, with_columns, with_struct_fields
from rowtide.functions.coordinates import parse_file_number
from rowtide.functions.images import split_image_cells, positional_image
from rowtide.functions.sql import bind, over, struct
from rowtide.model import ROW_KEY, SOURCE_TABLE_KEY
from rowtide.operators.ordered import Ordering, with_previous
from rowtide.operators.row_state import apply_writes, decisive_writes
from rowtide.operators.writes import differing_ordinals
from rowtide.sinks.scratch import broadcast_if_small

# A target row reflects all events that end at or before its coordinate. Deleted rows are tombstones with a null image.
TARGET_SCHEMA = """source_id BIGINT, event_schema_name STRING, event_table_name STRING, row_key STRING,
                   row_image STRING, origin STRING, applied_writes BIGINT, file_seq BIGINT, binlog_position BIGINT"""


def deduplicate_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshot rows and convert them to the target table schema."""
    return snapshots.distinct().selectExpr(
        *ROW_KEY,
        "row_image",
        "'snapshot' AS origin",
        "CAST(0 AS BIGINT) AS applied_writes",
        f"{parse_file_number('binlog_filename')} AS file_seq",
        "binlog_position",
    )


def reconcile(snapshot_rows: DataFrame, writes: DataFrame) -> DataFrame:
    """Compare each snapshot row with the last write to its key at or before the coordinate at which it was read."""
    writes_first_order = Ordering(
        "file_seq", ("binlog_position", "is_dump", "inner_ix", "event_row_ix")
    )
    timeline = with_columns(
        union_all(writes, snapshot_rows), is_dump="write_type IS NULL"
    )
    rows = with_previous(
        timeline,
        ROW_KEY,
        writes_first_order,
        "logged",
        struct("write_type", "row_values"),
    ).filter("is_dump")
    differences = bind(
        "dump",
        split_image_cells("row_image"),
        differing_ordinals("logged.row_values", "dump"),
    )
    return with_struct_fields(
        rows, struct(differences=f"if(logged.row_values IS NULL, NULL, {differences})")
    ).selectExpr(
        *ROW_KEY,
        """CASE WHEN logged IS NULL THEN 'unseen' WHEN logged.write_type = 'DELETE' THEN 'deleted'
                WHEN size(differences) = 0 THEN 'match' ELSE 'differs' END AS status""",
        "nullif(array_join(differences, ','), '') AS differing_columns",
    )


def compute_target_upserts(target: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the rows to upsert into the target so that it reflects the writes to its tables.

    Writes at or before a row's coordinate are already applied and are skipped, which makes the merge idempotent. The
    check runs first within the row's own file and then across files, so no window covers all writes to a hot key.
    """
    target_tables = broadcast_if_small(target.select(*SOURCE_TABLE_KEY).distinct())
    writes = writes.join(target_tables, list(SOURCE_TABLE_KEY), "left_semi")
    stored_rows = target.selectExpr(
        *ROW_KEY,
        "file_seq",
        "binlog_position",
        f"{struct('row_image', 'applied_writes')} AS stored",
    )

    stored_position = (
        f"max(if(stored IS NULL, NULL, binlog_position)) {over([*ROW_KEY, 'file_seq'])}"
    )
    timeline = with_columns(
        union_all(writes, stored_rows),
        is_applied=f"stored IS NULL AND binlog_position <= {stored_position}",
    )
    compacted = decisive_writes(
        timeline.filter("is_applied IS NOT TRUE"),
        [*ROW_KEY, "file_seq"],
        stored="max(stored)",
    )
    compacted = with_columns(
        compacted,
        is_applied=f"file_seq < max(if(stored IS NULL, NULL, file_seq)) {over(ROW_KEY)}",
    )

    initial_cells = f"CAST({split_image_cells('stored.row_image')} AS ARRAY<STRING>)"
    return apply_writes(
        compacted.filter("is_applied IS NOT TRUE"),
        ROW_KEY,
        initial_cells,
        stored="max(stored)",
    ).selectExpr(
        *ROW_KEY,
        f"{positional_image('cells')} AS row_image",
        "'log' AS origin",
        "coalesce(stored.applied_writes, 0) + write_count AS applied_writes",
        "last_write.file_seq",
        "last_write.binlog_position",
    )


def newest_target_rows(rows: DataFrame) -> DataFrame:
    """Return the latest version of each target row by log coordinate."""
    return keep_first(rows, ROW_KEY, ["file_seq DESC", "binlog_position DESC"])
