"""Read staged events: row events, table maps and control events already decoded by a capture process.

A capture redelivers events after a restart, so events are deduplicated by keeping the first delivery.
"""

from pyspark.sql import DataFrame, SparkSession

from rowtide.frames import keep_first
from rowtide.functions.coordinates import parse_file_number
from rowtide.functions.event_bodies import EVENT_TYPE
from rowtide.functions.images import ROW_COUNT
from rowtide.model import EVENT_KEY, EventType
from rowtide.sources.tables import read_table, stream_table

_DERIVED_COLUMNS = {
    "row_events": (
        f"{EVENT_TYPE} AS event_type",
        f"{ROW_COUNT} AS event_row_count",
        "size(included) AS column_count",
    ),
    "table_maps": (f"{EventType.TABLE_MAP} AS type_code",),
    "control_events": (),
}


def with_derived_columns(df: DataFrame, table: str) -> DataFrame:
    """Add the derived columns that operators expect to a batch or streaming staged table.

    They are computed before any shuffle so that a job that only counts rows never shuffles ``event_rows``.
    """
    return df.selectExpr(
        "*",
        f"{parse_file_number('binlog_filename')} AS file_seq",
        "0 AS inner_ix",
        *_DERIVED_COLUMNS[table],
    )


def first_deliveries(events: DataFrame) -> DataFrame:
    """Keep the earliest delivery of each event. ``type_code`` is part of the key so filters on it are still pushed down."""
    return keep_first(events, ["type_code", *EVENT_KEY], ["inserted_at"])


def deliveries(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read every delivery in a staged table, including duplicates."""
    return with_derived_columns(read_table(spark, data_dir, table), table)


def read_all_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the deliveries of row events, table maps and control events, in that order."""
    return [deliveries(spark, data_dir, table) for table in _DERIVED_COLUMNS]


def stream_deliveries(
    spark: SparkSession, data_dir: str, table: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read the deliveries in a staged table as a stream."""
    return with_derived_columns(
        stream_table(spark, data_dir, table, bytes_per_batch), table
    )


def row_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated row events."""
    return first_deliveries(deliveries(spark, data_dir, "row_events"))


def table_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read table maps, including duplicates. Downstream operators filter out most maps and deduplicate the rest."""
    return deliveries(spark, data_dir, "table_maps")


def control_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated control events."""
    return first_deliveries(deliveries(spark, data_dir, "control_events"))
