"""Per-document token counts for flat token files: fixed-width ids, concatenated documents, and no index.

Files are split into blocks that are scanned independently for the end-of-document id. Documents that span any
number of blocks are resolved with a prefix scan over one summary row per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowtide.frames import aggregate, repartition_by_keys, with_columns
from rowtide.functions.sql import FRAME_BEFORE_CURRENT_ROW, over
from rowtide.sinks.scratch import stored
from rowtide.sources.archive import resolve_arrow_path

_SEPARATOR_SCHEMA = (
    "path STRING, block BIGINT, number BIGINT, place BIGINT, previous BIGINT"
)


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of the matching files in a directory."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup="true", pathGlobFilter=pattern
    )
    return reader.load(directory).select("path", "length")


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: np.dtype | str = "<u2",
    block_ids: int = 1 << 22,
) -> DataFrame:
    """Return one row per document: ``path``, 0-based ``document_no``, ``start``, ``n_tokens`` and ``is_closed``.

    ``files`` holds each file's fully qualified ``path`` and its ``length`` in bytes. ``start`` is an offset in tokens.
    ``n_tokens`` excludes the separator, so consecutive separators produce an empty document. Tokens after a file's
    last separator form a document with ``is_closed`` set to false.

    Trailing bytes that don't form a complete id are ignored. Empty files, null paths and null lengths produce no rows.
    Duplicate paths are read once, using the largest length. A file shorter than its listed length raises an error.
    """
    dtype = np.dtype(dtype)
    if not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max or block_ids < 1:
        raise ValueError("separator must fit the ids' type, and block_ids be positive")
    file_sizes = aggregate(
        files.filter("path IS NOT NULL"),
        ["path"],
        ids=f"max(length) DIV {dtype.itemsize}",
    )
    file_sizes = stored(file_sizes.filter("ids > 0"))
    blocks = file_sizes.selectExpr(
        "path", "ids", f"explode(sequence(0, (ids - 1) DIV {block_ids})) AS block"
    )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield _find_separators(
                    **block, block_ids=block_ids, separator=separator, dtype=dtype
                )

    separators = stored(
        repartition_by_keys(blocks, "path", "block").mapInArrow(
            scan_blocks, _SEPARATOR_SCHEMA
        )
    )
    block_stats = aggregate(
        separators, ["path", "block"], found="count(*)", last_place="max(place)"
    )
    return _get_closed_documents(separators, block_stats).unionByName(
        _get_unclosed_documents(file_sizes, block_stats)
    )


def _find_separators(
    path: str, ids: int, block: int, block_ids: int, separator: int, dtype: np.dtype
) -> pa.RecordBatch:
    block_start = block * block_ids
    expected_bytes = min(block_ids, ids - block_start) * dtype.itemsize
    file_system, fs_path = resolve_arrow_path(path)
    with file_system.open_input_file(fs_path) as file:
        data = file.read_at(expected_bytes, block_start * dtype.itemsize)
    if len(data) < expected_bytes:
        raise OSError(f"{path} is shorter than listed")
    offsets = block_start + np.flatnonzero(np.frombuffer(data, dtype) == separator)
    indices = np.arange(len(offsets))
    columns = {
        "path": pa.repeat(path, len(offsets)),
        "block": np.full(len(offsets), block),
        "number": indices,
    }
    return pa.record_batch(
        columns
        | {
            "place": offsets,
            "previous": pa.array(np.roll(offsets, 1), mask=indices == 0),
        }
    )


def _get_closed_documents(separators: DataFrame, block_stats: DataFrame) -> DataFrame:
    window = over(["path"], ["block"], FRAME_BEFORE_CURRENT_ROW)
    prefix_stats = with_columns(
        block_stats,
        found_before=f"sum(found) {window}",
        place_before=f"max(last_place) {window}",
    )
    start = "coalesce(previous, place_before, -1) + 1"
    documents = with_columns(
        separators.join(prefix_stats, ["path", "block"]), start=start
    )
    return documents.selectExpr(
        "path",
        "coalesce(found_before, 0) + number AS document_no",
        "start",
        "place - start AS n_tokens",
        "true AS is_closed",
    )


def _get_unclosed_documents(file_sizes: DataFrame, block_stats: DataFrame) -> DataFrame:
    file_stats = aggregate(
        block_stats, ["path"], document_no="sum(found)", start="max(last_place) + 1"
    )
    trailing_docs = (
        file_sizes.join(file_stats, "path", "left").fillna(0).filter("start < ids")
    )
    return trailing_docs.selectExpr(
        "path", "document_no", "start", "ids - start AS n_tokens", "false AS is_closed"
    )
