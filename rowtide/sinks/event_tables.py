"""Deduplication of events across batches."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.frames import aggregate, keep_first, union_all, with_columns
from rowtide.model import ARCHIVE_EVENT_KEY, EVENT_KEY
from rowtide.sinks.batch_tables import BatchTable, UpsertTable
from rowtide.sinks.scratch import materialize

_FILE_NAME_KEY = ["source_id", "binlog_filename"]
_FILE_INDEX_SCHEMA = "source_id BIGINT, binlog_filename STRING, home BIGINT"


def new_events(
    deliveries_df: DataFrame, stored_df: DataFrame, order_column: str = "inserted_at"
) -> DataFrame:
    """Return the first delivery of each event whose source, file and position are not already in ``stored_df``."""
    seen_df = stored_df.selectExpr(*EVENT_KEY, "true AS was_seen")
    # Use a left join and filter: Spark would push an anti join below the deduplication and shuffle every duplicate.
    joined_df = keep_first(deliveries_df, ARCHIVE_EVENT_KEY, [order_column]).join(
        seen_df, list(EVENT_KEY), "left"
    )
    return joined_df.filter("was_seen IS NULL").drop("was_seen")


class EventLedger:
    """Deduplication state that tracks the positions delivered so far in each binlog file.

    Each batch rewrites all positions for the files it touches, and an index records its ID as those files' ``home``.
    Later batches use the index to read only the state for their own files, regardless of event lateness or history size.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._positions = BatchTable(
            spark, f"{path}/positions", f"{_FILE_INDEX_SCHEMA}, binlog_position BIGINT"
        )
        self._homes = UpsertTable(
            spark,
            f"{path}/homes",
            _FILE_INDEX_SCHEMA,
            lambda df: aggregate(df, _FILE_NAME_KEY, home="max(home)"),
        )

    def of_files(self, events_df: DataFrame, before: int) -> DataFrame:
        """Return the positions delivered before batch ``before`` for the files in ``events_df``."""
        batch_paths = self._positions.finished(before)
        if not batch_paths:
            return self._positions.read_folders([])
        index_df = materialize(
            self._homes.read(before).join(
                events_df.select(*_FILE_NAME_KEY).distinct(), _FILE_NAME_KEY
            )
        )
        stored_df = self._positions.read_folders(
            [
                batch_paths[batch_id]
                for (batch_id,) in index_df.select("home").distinct().collect()
            ]
        )
        return stored_df.join(index_df, index_df.columns, "left_semi")

    def record(
        self,
        events_df: DataFrame,
        seen_df: DataFrame,
        batch_id: int,
        files: DataFrame | None = None,
    ) -> None:
        """Write a batch's event positions together with ``seen_df``, the positions already recorded for its files.

        Pass ``files`` to update the file index from a DataFrame that is cheaper to scan than the stored positions.
        """
        positions_df = union_all(seen_df, events_df).select(*EVENT_KEY).distinct()
        stored_df = self._positions.write(
            with_columns(positions_df, home=f"{batch_id}L"), batch_id
        )
        self._homes.upsert(
            stored_df if files is None else with_columns(files, home=f"{batch_id}L"),
            batch_id,
        )
