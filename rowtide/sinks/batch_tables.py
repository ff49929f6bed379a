"""Parquet tables written in numbered batches, which makes writes idempotent.

Each write goes to a new ``batch=<n>/attempt=<k>`` directory and is committed once Spark writes its ``_SUCCESS`` marker.
A job processing batch n reads only the batches before n, so a retry sees the same state and its new attempt
supersedes the previous one. Existing data is never overwritten.
"""

import re
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.sinks import folders


class BatchTable:
    """A table stored as numbered batches that share a base path and schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def finished(self, before: int | None = None) -> dict[int, str]:
        """Map each committed batch ID, in ascending order, to the path of its latest successful attempt."""
        markers = folders.glob_paths(
            self.spark, f"{self.path}/batch=*/attempt=*/_SUCCESS"
        )
        parsed_markers = (
            re.fullmatch(r"(.*/batch=(\d+)/attempt=(\d+))/_SUCCESS", marker).groups()
            for marker in markers
        )
        attempts = sorted(
            (int(batch_id), int(attempt), path)
            for path, batch_id, attempt in parsed_markers
        )
        return {
            batch_id: path
            for batch_id, _, path in attempts
            if before is None or batch_id < before
        }

    def next_number(self) -> int:
        return max(self.finished(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return a DataFrame that reads it back."""
        batch_path = f"{self.path}/batch={batch_id}"
        attempt_path = f"{batch_path}/attempt={len(folders.glob_paths(self.spark, f'{batch_path}/attempt=*'))}"
        df.select(*self.schema.names).write.parquet(attempt_path)
        return self.read_folders([attempt_path])

    def read_folders(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).filter("false")
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches. Use for append-only tables."""
        return self.read_folders(self.finished(before).values())

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read only the latest committed batch. Use when each batch is a full snapshot."""
        return self.read_folders(list(self.finished(before).values())[-1:])


class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with the batch size rather than the table size.

    ``combine`` reduces rows of the table's schema to one per key. Each batch writes only its own combined rows as an
    increment, which readers merge with the rest. Every ``compact_every`` batches, the table is compacted into a full
    snapshot to limit read amplification. Batches older than the latest snapshot are no longer read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
    ):
        self.copies = BatchTable(spark, f"{path}/full", schema)
        self.increments = BatchTable(spark, f"{path}/increments", self.copies.schema)
        self.combine = combine
        self.compact_every = compact_every

    def next_number(self) -> int:
        return max(self.copies.next_number(), self.increments.next_number())

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        df = df.select(*self.copies.schema.names)
        if (batch_id + 1) % self.compact_every:
            self.increments.write(self.combine(df), batch_id)
        else:
            self.copies.write(
                self.combine(self._parts(before=batch_id).unionByName(df)), batch_id
            )

    def read(self, before: int | None = None) -> DataFrame:
        return self.combine(self._parts(before))

    def _parts(self, before: int | None = None) -> DataFrame:
        snapshot_id = max(self.copies.finished(before), default=-1)
        increment_paths = [
            path
            for batch_id, path in self.increments.finished(before).items()
            if batch_id > snapshot_id
        ]
        return self.copies.read_latest(before).unionByName(
            self.increments.read_folders(increment_paths)
        )
