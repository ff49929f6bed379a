"""Stream the ``content`` column of stored files to Python workers.

An Arrow batch holds at least one row, so batch size limits do not protect against a large file. Each file is therefore
split into one row per chunk, and the worker reads the chunks back as a single stream.
"""

import io
from collections import deque
from collections.abc import Callable, Iterator
from itertools import chain, islice
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowtide.frames import with_columns
from rowtide.functions.sql import bind
from rowtide.session import limit_python_batch_size

_CHUNK_BYTES = 1 << 19


class OpenFile(NamedTuple):
    """A file's byte stream, with the Arrow batch and row index that hold its other columns."""

    batch: pa.RecordBatch
    row: int
    stream: BinaryIO


def map_file_contents(
    files: DataFrame,
    func: Callable[[Iterator[OpenFile]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` iterates over a partition's files, with their length in ``content_bytes``.

    A file's stream is only valid until the iterator advances to the next file.
    """
    limit_python_batch_size(files.sparkSession)
    chunk_starts = f"sequence(1, greatest(content_bytes, 1), {_CHUNK_BYTES})"
    chunks_expr = bind(
        "whole",
        "content",
        f"transform({chunk_starts}, start -> substring(whole, start, {_CHUNK_BYTES}))",
    )
    chunks = with_columns(
        with_columns(files, content_bytes="length(content)"),
        content=f"explode({chunks_expr})",
    )
    return chunks.mapInArrow(lambda batches: func(_reassemble_files(batches)), schema)


def _reassemble_files(batches: Iterator[pa.RecordBatch]) -> Iterator[OpenFile]:
    """Yield one stream per file, skipping unread chunks. Chunks arrive in order since one task splits and reads them."""
    rows = (
        (batch, row_index) for batch in batches for row_index in range(batch.num_rows)
    )
    for batch, row_index in rows:
        remaining_chunks = (
            (batch["content_bytes"][row_index].as_py() or 1) - 1
        ) // _CHUNK_BYTES
        file_rows = chain([(batch, row_index)], islice(rows, remaining_chunks))
        chunks = (
            chunk_batch["content"][chunk_row].as_py() or b""
            for chunk_batch, chunk_row in file_rows
        )
        yield OpenFile(
            batch, row_index, io.BufferedReader(_ChunkStream(chunks), 1 << 16)
        )
        deque(file_rows, maxlen=0)


class _ChunkStream(io.RawIOBase):
    """A read-only stream over an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces, self._current = chunks, io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self._current.readinto(buffer)) and (
            chunk := next(self._pieces, None)
        ):
            self._current = io.BytesIO(chunk)
        return bytes_read
