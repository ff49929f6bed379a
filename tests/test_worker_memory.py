"""Tests that Python worker memory usage stays bounded regardless of archive size."""

import io
import struct
from random import Random

import pyarrow as pa
import pytest

from rowtide.codec.batching import iter_chunks
from rowtide.sinks.log_files import write_log_files
from rowtide.sources.archive import scan_files
from tests.builders.tables import create_table_df

FILES = 100
FILE_BYTES = 100_000
MOST_BYTES = 3 << 20


@pytest.fixture
def files(spark):
    """Return a single-partition DataFrame of files with synthetic content, created in a new session."""
    return (
        spark.newSession()
        .range(0, FILES, numPartitions=1)
        .selectExpr(
            "1L AS source_id",
            "concat('bin.', id) AS binlog_filename",
            "timestamp_seconds(id) AS archived_at",
            f"binary(rpad(string(id), {FILE_BYTES})) AS content",
        )
    )


@pytest.fixture
def small_batches_only(spark, monkeypatch):
    """Patch mapInArrow to fail the task as soon as its Python worker receives an oversized Arrow batch."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes >= MOST_BYTES:
            raise ValueError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_in_arrow_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_size_check)


def create_single_partition_df(spark, contents):
    rows = [
        {"source_id": 1, "binlog_filename": f"bin.{n}", "content": content}
        for n, content in enumerate(contents)
    ]
    return create_table_df(spark, "binlog_files", rows).coalesce(1)


def measure_max_batch_bytes(df):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    return max(
        size for (size,) in df.mapInArrow(get_batch_sizes, "bytes BIGINT").collect()
    )


def test_restores_complete_files_in_bounded_batches(files, tmp_path):
    write_log_files(files, str(tmp_path))
    assert [path.stat().st_size for path in (tmp_path / "1").iterdir()] == [
        FILE_BYTES
    ] * FILES
    assert measure_max_batch_bytes(files) < MOST_BYTES


def test_restores_large_files_in_chunks(spark, small_batches_only, tmp_path):
    """File contents are synthetic random bytes. Half of the files already exist on the second write."""
    sizes = [9_000_001, 0, 1 << 22, 1, (1 << 22) + 1, (1 << 22) - 1]
    contents = [Random(size).randbytes(size) for size in sizes]
    for file_count in (3, 6):
        write_log_files(
            create_single_partition_df(spark, contents[:file_count]), str(tmp_path)
        )
        assert [
            path.read_bytes() for path in sorted((tmp_path / "1").iterdir())
        ] == contents[:file_count]


def test_iter_chunks_bounds_worker_output_size():
    chunks = list(iter_chunks([FILE_BYTES] * FILES, int))
    assert sum(map(len, chunks)) == FILES and max(map(sum, chunks)) < MOST_BYTES


def test_scans_files_in_bounded_batches(files):
    assert scan_files(files).filter("fault = 'bad_magic'").count() == FILES
    assert measure_max_batch_bytes(files) < MOST_BYTES
