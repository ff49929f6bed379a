"""Limit Python worker memory usage. Workers are reused across tasks and share executor memory with the JVM."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``, unless a limit is already configured.

    The default batch is 10,000 rows, and the JVM and the Python worker each hold two off-heap copies of it.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df


@contextmanager
def borrowed() -> Iterator[None]:
    """Switch Arrow to the system allocator so it can reuse memory freed by NumPy, and release unused memory on exit.

    Otherwise each allocator retains its own peak allocation, and the worker holds their sum in every later stage.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        system_pool.release_unused()
