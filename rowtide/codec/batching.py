"""Limit the size of the Arrow batches that a task builds."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

# A batch uses many times its raw size as Python objects, and each core may run several workers.
_MAX_BATCH_ITEMS = 4096
_MAX_BATCH_BYTES = 1 << 21


def iter_chunks(items: Iterable, size_fn: Callable[[object], int]) -> Iterator[list]:
    """Yield lists of consecutive items, flushing each as soon as it reaches the item or byte limit."""
    chunk, chunk_bytes = [], 0
    for item in items:
        chunk.append(item)
        chunk_bytes += size_fn(item)
        if chunk_bytes >= _MAX_BATCH_BYTES or len(chunk) >= _MAX_BATCH_ITEMS:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def rebatch_to_tables(
    batches: Iterable[pa.RecordBatch], num_rows: int
) -> Iterator[pa.Table]:
    """Combine or split batches into tables of ``num_rows`` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) >= num_rows:
            yield buffer.slice(0, num_rows)
            buffer = buffer.slice(num_rows)
    if buffer:
        yield buffer
