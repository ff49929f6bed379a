"""Streaming jobs that process log files as they arrive under ``<log_folder>/<source_id>/``."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from rowtide.exports.archive import export_files
from rowtide.exports.options import ExportOptions
from rowtide.exports.outputs import ExportRoot
from rowtide.exports.selection import offers, starting_after, with_range
from rowtide.exports.writing import Progress
from rowtide.frames import union_all, with_columns
from rowtide.functions.coordinates import coordinate, parse_file_number
from rowtide.model import EventType
from rowtide.operators import decoding
from rowtide.operators.ordered import LOG_ORDER
from rowtide.sinks.batch_tables import BatchTable
from rowtide.sources.archive import FILE_SCHEMA, scan_files
from rowtide.streaming.arrivals import FileArrivalTracker
from rowtide.streaming.progress import ProgressStore
from rowtide.streaming.runner import CATCH_UP, RunLimits

_FILE_NAME_KEY = ["source_id", "binlog_filename"]


class FileJob(ABC):
    """Base class for jobs that process each file once. Recreate the job with the same folder to resume."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._arrivals = FileArrivalTracker(spark, folder)

    def run(self, log_folder: str, limits: RunLimits = CATCH_UP) -> None:
        """Process the files that no previous run has processed, including empty files."""
        self._arrivals.run(log_folder, self.take_batch, limits)

    @abstractmethod
    def take_batch(self, files: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because the batch is retried after a failure."""


class ArchiveChangesJob(FileJob):
    """Decodes incoming files, in any order, into a single change table covering all source tables."""

    _CHANGE_SCHEMA = """source_id BIGINT, binlog_filename STRING, binlog_position BIGINT, inner_ix INT,
                        binlog_timestamp BIGINT, event_schema_name STRING, event_table_name STRING, event_type STRING,
                        event_row_count INT, event_rows STRING"""
    _FAULT_COLUMNS = {
        "start_position": "BIGINT",
        "type_code": "INT",
        "fault": "STRING",
        "body": "BINARY",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        fault_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self._FAULT_COLUMNS.items()
        )
        self._decoded = BatchTable(
            spark, f"{folder}/decoded", f"{self._CHANGE_SCHEMA}, {fault_schema}"
        )

    def take_batch(self, files: DataFrame, batch_id: int) -> None:
        """Store changes and faults in a single write, so each file is read once and the two stay consistent."""
        log = decoding.with_fault(
            decoding.decode_rows(
                scan_files(files, (*EventType.ROWS, *EventType.UNDECODED))
            )
        )
        decoded = with_columns(
            log.filter(f"{decoding.IS_DECODED} OR fault IS NOT NULL"),
            body="if(fault IS NULL, NULL, body)",
        )
        self._decoded.write(decoded, batch_id)

    def changes(self) -> DataFrame:
        return self._decoded.read().filter("fault IS NULL").drop(*self._FAULT_COLUMNS)

    def quarantine(self) -> DataFrame:
        return decoding.faults(self._decoded.read())


class ArchiveExport(FileJob):
    """Exports incoming files incrementally in parts, with ids and schema versions that continue across parts.

    Each source's files must arrive in log order. A source is exported up to the stop position set by ``options`` or
    its row in ``ranges``, while other sources continue. The next run resumes from there, even in the middle of a file.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        options: ExportOptions = ExportOptions(),
        ranges: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self.exports = ExportRoot(spark, f"{folder}/exports")
        self._catalog = catalog
        self._options = options
        self._ranges = ranges
        self._progress = ProgressStore(spark, f"{folder}/progress", LOG_ORDER)
        # Deferred files: those at or past their source's stop position, with the id of the batch they arrived in.
        self._held = BatchTable(
            spark, f"{folder}/progress/held", f"{FILE_SCHEMA}, brought_by BIGINT"
        )

    def run(self, log_folder: str, limits: RunLimits = RunLimits()) -> None:
        """Export the files deferred by previous runs and any that have arrived since.

        Deferred files are exported with the first batch, or separately if there is no batch. In follow mode they are
        exported up front, because the first batch may not arrive for a long time.
        """
        first_part = self._progress.next_part()
        if limits.follow:
            self._export_held()
        super().run(log_folder, limits)
        if self._progress.next_part() == first_part:
            self._export_held()

    def _export_held(self) -> None:
        deferred_files = self._held.read_latest(before=self._progress.next_part())
        if (
            last_batch_id := deferred_files.selectExpr("max(brought_by)").first()[0]
        ) is not None:
            self._export_part(deferred_files, last_batch_id)

    def take_batch(self, files: DataFrame, batch_id: int) -> None:
        part = self._progress.next_part()
        new_files = with_columns(files.filter("length > 0"), brought_by=f"{batch_id}L")
        _validate_log_order(new_files, self._progress.before(part), batch_id)
        pending_files = union_all(
            self._held.read_latest(before=part), new_files
        ).dropDuplicates(_FILE_NAME_KEY)
        # An empty file is seen only once, so report it regardless of its position in the source's log.
        empty_file_faults = files.filter("length = 0").selectExpr(
            *_FILE_NAME_KEY, "0L AS start_position", "'bad_magic' AS fault"
        )
        self._export_part(pending_files, batch_id, empty_file_faults)

    def _export_part(
        self, files: DataFrame, batch_id: int, known_faults: DataFrame | None = None
    ) -> None:
        """Export only the events after the saved progress, so that a retried batch produces no duplicates."""
        part = self._progress.next_part()
        previous_progress = self._progress.before(part)
        resume_at = coordinate("last_read.file_seq", "last_read.binlog_position")
        ranges = starting_after(
            previous_progress.sources.selectExpr("source_id", f"{resume_at} AS ended"),
            self._ranges,
        )
        run = self.exports.next_run(part)
        new_progress = export_files(
            files,
            self._catalog,
            run,
            self._options,
            ranges,
            previous_progress,
            known_faults,
        )
        has_stop = self._options.stop or offers(self._ranges, "range_stop")
        is_deferred = (
            f"length > 0 AND {parse_file_number('binlog_filename')} >= range_stop.file_seq"
            if has_stop
            else "false"
        )
        self._held.write(
            with_range(files, self._options, self._ranges).filter(is_deferred), part
        )
        self._progress.save(part, previous_progress, new_progress, batch_id)


def _validate_log_order(
    files: DataFrame, previous_progress: Progress, batch_id: int
) -> None:
    """Raise if a file is at or before the last file read for its source, unless the batch is a retry."""
    is_out_of_order = f"{parse_file_number('binlog_filename')} <= last_read.file_seq AND stream_batch < {batch_id}"
    if (
        late_file := files.join(previous_progress.sources, "source_id")
        .filter(is_out_of_order)
        .first()
    ):
        raise ValueError(
            f"source {late_file.source_id} went backwards: {late_file.binlog_filename} came after a later file"
        )
