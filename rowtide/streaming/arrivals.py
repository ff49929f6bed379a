"""Stream incoming log files without collecting their names on the driver.

Spark's file source sends every file's status to the driver and keeps each name there indefinitely, so this stream reads
Parquet manifests instead. Executors list the folder, and an anti-join against earlier manifests finds the new files.
"""

import math
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowtide.frames import with_columns
from rowtide.functions.coordinates import parse_file_number
from rowtide.operators.ordered import Ordering, with_running_total
from rowtide.sinks import folders
from rowtide.sinks.formats import PARQUET
from rowtide.sinks.scratch import spilled
from rowtide.sources.archive import FILE_SCHEMA, find_log_files
from rowtide.sources.tables import build_stream_reader
from rowtide.streaming.runner import CATCH_UP, RunLimits, run_batches

_FILE_AGE_ORDER = Ordering("minute", ("archived_at", "file_seq", "path"))
_POLL_INTERVAL_SECONDS = 1


class FileArrivalTracker:
    """Tracks the files delivered to a job, using one manifest per micro-batch and the stream's checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._prepared = f"{folder}/arrivals/prepared"
        self._lists = f"{folder}/arrivals/lists"
        self._checkpoint = f"{folder}/checkpoint"

    def run(
        self,
        log_folder: str,
        process_batch: Callable[[DataFrame, int], None],
        limits: RunLimits,
    ) -> None:
        """Retry any batch that a previous run left unfinished, then process new files until the limits are reached."""
        deadline = time.monotonic() + (limits.max_seconds or math.inf)
        if folders.glob_paths(self.spark, f"{self._lists}/*"):
            self._deliver(process_batch)
        elif folders.glob_paths(self.spark, f"{self._checkpoint}/*"):
            raise ValueError(
                f"{self._checkpoint} has no lists of arrivals, so resuming would read files twice"
            )
        folders.create_folder(self.spark, self._lists)
        while time.monotonic() < deadline:
            with spilled(
                self._unlisted(find_log_files(self.spark, log_folder))
            ) as new_files:
                pending_files = new_files
                while time.monotonic() < deadline and not pending_files.isEmpty():
                    self._add_list(
                        _select_oldest_files(pending_files, limits.bytes_per_batch)
                    )
                    self._deliver(process_batch)
                    pending_files = self._unlisted(new_files)
            if not limits.follow:
                return
            time.sleep(_POLL_INTERVAL_SECONDS)

    def _unlisted(self, files: DataFrame) -> DataFrame:
        """Return files not in any manifest. Manifests compress well, so the hint stops Spark from broadcasting them."""
        tracked_files = PARQUET.read(
            self.spark, self._lists, FILE_SCHEMA, recursiveFileLookup="true"
        )
        return files.join(
            tracked_files.select("path").hint("merge"), "path", "left_anti"
        )

    def _add_list(self, files: DataFrame) -> None:
        manifest_id = uuid.uuid4().hex
        PARQUET.writer(files).save(f"{self._prepared}/{manifest_id}")
        folders.publish_folder(
            self.spark,
            f"{self._prepared}/{manifest_id}",
            f"{self._lists}/{manifest_id}",
        )

    def _deliver(self, process_batch: Callable[[DataFrame, int], None]) -> None:
        manifests = (
            build_stream_reader(self.spark).schema(FILE_SCHEMA).parquet(self._lists)
        )
        run_batches(manifests, process_batch, self._checkpoint, CATCH_UP)


def _select_oldest_files(files: DataFrame, max_bytes: int | None) -> DataFrame:
    """Select the oldest files up to ``max_bytes`` in total, or a single file if it alone exceeds the limit."""
    if not max_bytes:
        return files
    with_sort_keys = with_columns(
        files,
        minute="unix_seconds(archived_at) DIV 60",
        file_seq=parse_file_number("binlog_filename"),
    )
    with_totals = with_running_total(
        with_sort_keys, (), _FILE_AGE_ORDER, "total", "length"
    )
    return with_totals.filter(f"total <= {max_bytes} OR total = length").select(
        *files.columns
    )
