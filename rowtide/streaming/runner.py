"""Micro-batch execution of streaming queries, with graceful shutdown."""

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunLimits:
    """Stop conditions and batch size for a streaming run.

    Attributes:
        max_seconds: No new batch is started after this many seconds; 0 disables the limit.
        follow: Wait for more input instead of stopping once the available input is processed.
        bytes_per_batch: A batch reads the oldest files up to this size, or a single larger file, and leaves the rest
            for later batches. This lets the time limit stop a run partway through a backlog.
    """

    max_seconds: float = 60
    follow: bool = False
    bytes_per_batch: int | None = 1 << 30


# Process all available input in one batch, so the order in which its files were written doesn't matter.
CATCH_UP = RunLimits(max_seconds=0, bytes_per_batch=None)


class _TimeLimitReached(Exception):
    """Stops the run without an error, leaving the batch uncommitted so that the next run replays it."""


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    limits: RunLimits,
) -> None:
    """Call ``handler`` with each micro-batch and its batch ID until the limits are reached.

    An in-flight batch always runs to completion. If the handler fails, its original exception is re-raised.
    """
    batch_lock = threading.Lock()
    timed_out = threading.Event()
    errors = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with batch_lock:
            try:
                if timed_out.is_set():
                    raise _TimeLimitReached
                handler(batch_df, batch_id)
            except Exception as exc:
                errors.append(exc)
                raise

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    query = (writer if limits.follow else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination(limits.max_seconds or None)
        timed_out.set()
        with batch_lock:
            logger.info("ending the run with checkpoint %s", checkpoint_dir)
    except StreamingQueryException:
        if not errors:
            raise
    finally:
        query.stop()
    if errors and not isinstance(errors[0], _TimeLimitReached):
        raise errors[0]
