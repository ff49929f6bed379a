"""Storage that outlives any executor: the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rowtide.sinks import folders
from rowtide.sinks.formats import PARQUET

MAX_BROADCAST_ROWS = 200_000


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. It must be configured, except in local mode, which defaults to a temp dir."""
    spark_context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if root is None:
        if spark_context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="rowtide-")
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate their lineage. Use for narrow rows that several later steps read."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def is_broadcastable(summary_df: DataFrame, weight: str = "1") -> bool:
    """Return whether a narrow DataFrame is small enough to broadcast. A row with an array counts as ``weight`` rows."""
    return (
        summary_df.selectExpr(f"coalesce(sum(greatest({weight}, 1)), 0)").first()[0]
        <= MAX_BROADCAST_ROWS
    )


def broadcast_if_small(summary_df: DataFrame, weight: str = "1") -> DataFrame:
    """Materialize a narrow summary and add a broadcast hint if it is small. A larger one uses a shuffle join.

    Otherwise Spark estimates the summary to be as large as its input, and shuffles the other side of the join
    before runtime statistics are available.
    """
    summary_df = materialize(summary_df)
    return (
        summary_df.hint("broadcast")
        if is_broadcastable(summary_df, weight)
        else summary_df
    )


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a directory at a ``new_scratch_path`` for intermediate results. It is deleted on application exit."""
    temp_dir = new_scratch_path(spark, prefix)
    file_system, hadoop_path = folders.resolve_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return temp_dir


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the scratch directory as Parquet and read them back. Use for wide rows and loop state.

    A checkpoint would keep the planner's size estimate, which each iteration's joins multiply until planning stalls.
    """
    return PARQUET.write_and_read(
        rows, f"{create_temp_folder(rows.sparkSession, 'stored')}/rows"
    )


@contextmanager
def spilled(rows: DataFrame, *partition_columns: str) -> Iterator[DataFrame]:
    """Spill ``rows`` to Parquet within a ``with`` block. Use for wide rows when later steps each read a few columns.

    The directory is created under a random name and deleted when the block exits.
    """
    spark = rows.sparkSession
    spill_dir = new_scratch_path(spark, "spill")
    spilled_df = PARQUET.write_and_read(rows, spill_dir, *partition_columns)
    try:
        yield spilled_df
    finally:
        file_system, hadoop_path = folders.resolve_path(spark, spill_dir)
        file_system.delete(hadoop_path, True)
