"""A persisted mirror of source tables, loaded from snapshots and updated by merging changes."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import snapshots
from rowtide.sinks.batch_tables import UpsertTable


class MirrorTable:
    """The merge target table. Each row stores its binlog position, which makes merges idempotent."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(
            spark, folder, snapshots.TARGET_SCHEMA, snapshots.newest_target_rows
        )

    def load(self, snapshots_df: DataFrame) -> None:
        """Load the initial snapshots. Only tables with a snapshot are mirrored."""
        self._table.upsert(
            snapshots.deduplicate_snapshot_rows(snapshots_df), self._table.next_number()
        )

    def merge(self, writes_df: DataFrame) -> None:
        """Upsert the writes that have not been applied yet. Successive merges must be in binlog order."""
        self._table.upsert(
            snapshots.compute_target_upserts(self._table.read(), writes_df),
            self._table.next_number(),
        )

    def rows(self) -> DataFrame:
        return (
            self._table.read()
            .filter("row_image IS NOT NULL")
            .drop("file_seq", "binlog_position")
        )
