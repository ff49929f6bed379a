"""Streaming jobs over staged events. Their input is a stream from ``sources.staged.stream_deliveries``.

Events can be duplicated and arbitrarily late, so no job uses a watermark. Each job keeps its state in batch tables and
processes micro-batches with the batch operators, which distribute a skewed source or hot row key across many tasks.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from rowtide.frames import aggregate, keep_first, union_all, with_columns
from rowtide.functions import gtid
from rowtide.functions.sql import comma_join, over, struct
from rowtide.functions.times import CAPTURE_LAG_MICROS, period_start
from rowtide.model import EVENT_KEY, FILE_KEY, SOURCE_KEY, SOURCE_TABLE_KEY, EventType
from rowtide.operators import gtid_sets, schemas, transactions, writes
from rowtide.operators.decoding import IS_CONTROL_EVENT
from rowtide.operators.ordered import LOG_ORDER
from rowtide.operators.reports import log_heads
from rowtide.parallel import run_concurrently
from rowtide.sinks.batch_tables import BatchTable, UpsertTable
from rowtide.sinks.event_tables import EventLedger, new_events
from rowtide.sinks.scratch import broadcast_if_small, materialize
from rowtide.sources.staged import first_deliveries
from rowtide.streaming.runner import CATCH_UP, RunLimits, run_batches

_POSITION_SCHEMA = "source_id BIGINT, binlog_filename STRING, file_seq BIGINT, binlog_position BIGINT, inner_ix INT"
_TABLE_KEY_SCHEMA = "event_schema_name STRING, event_table_name STRING"


class StagedJob(ABC):
    """Base class for jobs that store their checkpoint, state and output in one folder. Reuse the folder to resume."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def run(self, deliveries: DataFrame, limits: RunLimits = CATCH_UP) -> None:
        run_batches(deliveries, self.take_batch, f"{self.folder}/checkpoint", limits)

    @abstractmethod
    def take_batch(self, deliveries: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because the batch is replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""


class DeduplicatingJob(StagedJob):
    """Processes each event exactly once, in the batch that first delivers it, even if it is late or duplicated."""

    def take_batch(self, deliveries: DataFrame, batch_id: int) -> None:
        ledger = EventLedger(self.spark, f"{self.folder}/delivered")
        seen = ledger.of_files(deliveries, before=batch_id)
        run_concurrently(
            self.spark,
            lambda: self.take_events(new_events(deliveries, seen), batch_id),
            lambda: ledger.record(deliveries, seen, batch_id),
        )

    @abstractmethod
    def take_events(self, events: DataFrame, batch_id: int) -> None:
        """Process the deduplicated new events of one micro-batch."""


class SchemaVersionJob(StagedJob):
    """Emits each new schema version once. Each source's table maps must arrive in log order, except for duplicates."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._versions = BatchTable(
            spark,
            f"{folder}/versions",
            f"""{_POSITION_SCHEMA}, binlog_timestamp BIGINT, {_TABLE_KEY_SCHEMA},
                schema_version STRING, version_no INT, previous_version STRING,
                column_types ARRAY<INT>, column_metas ARRAY<INT>, null_bits ARRAY<BOOLEAN>""",
        )

    def take_batch(self, deliveries: DataFrame, batch_id: int) -> None:
        """Detect new schema versions by unioning the batch with the first table map of each stored version.

        The stored maps have no staging time, so they count as the first deliveries. A duplicate of any other old map
        sorts after the first map of its version and has the same layout, so it doesn't start a new version. A new
        version that would precede a stored one raises an error.
        """
        table_maps = union_all(deliveries, self._versions.read(before=batch_id))
        table_window = over(SOURCE_TABLE_KEY, LOG_ORDER.columns)
        versions = with_columns(
            schemas.schema_versions(
                with_columns(table_maps, is_new="schema_version IS NULL")
            ),
            previous_version=f"lag(schema_version) {table_window}",
        )
        is_late = f"is_new AND NOT lead(is_new) {table_window}"
        error_message = "concat('a map came out of log order: ', schema_version)"
        validated = with_columns(
            versions, is_new=f"if({is_late}, raise_error({error_message}), is_new)"
        )
        self._versions.write(validated.filter("is_new"), batch_id)

    def result(self) -> DataFrame:
        return self._versions.read().selectExpr(
            *schemas.VERSION_KEY,
            "version_no",
            "previous_version",
            "binlog_timestamp",
            "size(column_types) AS column_count",
        )


class LatestWritesJob(StagedJob):
    """Upserts each row's latest write in log order. Deletes leave tombstones so that late writes can't restore rows.

    A duplicate write is superseded by its first delivery or by a later write, so no deduplication state is needed.
    """

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame):
        super().__init__(spark, folder)
        self._catalog = catalog
        schema = f"""{_POSITION_SCHEMA}, {_TABLE_KEY_SCHEMA}, row_key STRING, event_row_ix INT, is_deleted BOOLEAN, row_image STRING,
                     inserted_at TIMESTAMP"""
        self._rows = UpsertTable(spark, f"{folder}/rows", schema, writes.last_writes)

    def take_batch(self, deliveries: DataFrame, batch_id: int) -> None:
        self._rows.upsert(
            writes.describe_writes(writes.row_writes(deliveries, self._catalog)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._rows.read().select(
            *SOURCE_TABLE_KEY,
            "row_key",
            "binlog_filename",
            "binlog_position",
            "event_row_ix",
            "is_deleted",
            "row_image",
        )


class LagMonitorJob(DeduplicatingJob):
    """Tracks throughput and capture lag per source and event-time period. A late event updates its original period."""

    def __init__(self, spark: SparkSession, folder: str, period_seconds: int = 600):
        super().__init__(spark, folder)
        self._period_seconds = period_seconds
        schema = """source_id BIGINT, period_start TIMESTAMP, event_count BIGINT, row_count BIGINT,
                    min_lag BIGINT, max_lag BIGINT"""
        self._periods = UpsertTable(spark, f"{folder}/periods", schema, self._combine)

    def take_events(self, events: DataFrame, batch_id: int) -> None:
        """Upsert each event as a partial aggregate, which the table merges with the stored metrics for its period."""
        partial_aggregates = events.selectExpr(
            "source_id",
            f"{period_start('binlog_timestamp', self._period_seconds)} AS period_start",
            "1L AS event_count",
            "CAST(event_row_count AS BIGINT) AS row_count",
            f"{CAPTURE_LAG_MICROS} AS min_lag",
            f"{CAPTURE_LAG_MICROS} AS max_lag",
        )
        self._periods.upsert(partial_aggregates, batch_id)

    def result(self) -> DataFrame:
        return self._periods.read()

    @staticmethod
    def _combine(partial_aggregates: DataFrame) -> DataFrame:
        return aggregate(
            partial_aggregates,
            ["source_id", "period_start"],
            event_count="sum(event_count)",
            row_count="sum(row_count)",
            min_lag="min(min_lag)",
            max_lag="max(max_lag)",
        )


class GtidCheckpointJob(DeduplicatingJob):
    """Checkpoints each source's captured GTID set and head coordinate after every batch so that capture can resume."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._checkpoints = BatchTable(
            spark,
            f"{folder}/sets",
            """source_id BIGINT, gtid_set STRING, transaction_count BIGINT, head_filename STRING, head_position BIGINT,
               last_read STRUCT<file_seq: BIGINT, binlog_position: BIGINT, inner_ix: INT>""",
        )

    def take_events(self, events: DataFrame, batch_id: int) -> None:
        prev_checkpoints = self._checkpoints.read_latest(before=batch_id)
        prev_intervals = prev_checkpoints.selectExpr(
            "source_id", f"inline(flatten({gtid.parse_entries('gtid_set')}))"
        )
        merged_sets = gtid_sets.collect_sets(
            union_all(prev_intervals, gtid_sets.extract_gtid_intervals(events)),
            SOURCE_KEY,
        )
        heads = keep_first(
            union_all(prev_checkpoints, log_heads(events)),
            SOURCE_KEY,
            ["last_read DESC"],
        )
        checkpoints = with_columns(
            heads.join(merged_sets, "source_id", "left"),
            gtid_set=f"coalesce({gtid.format_set('intervals')}, '')",
            transaction_count=f"coalesce(CAST({gtid.transaction_count('intervals')} AS BIGINT), 0)",
        )
        self._checkpoints.write(checkpoints, batch_id)

    def result(self) -> DataFrame:
        return self._checkpoints.read_latest().drop("last_read")


class CommittedChangesJob(StagedJob):
    """Buffers a transaction's row events and emits them together once its commit arrives.

    The input is the union of row events and control events. Each source's events must arrive in log order, except for
    duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ledger = EventLedger(spark, f"{folder}/delivered")
        change_schema = (
            f"{_TABLE_KEY_SCHEMA}, event_type STRING, gtid STRING, xid BIGINT"
        )
        # Each source's open transaction, or its last event if none is open. Used to tell new events from duplicates.
        self._held = BatchTable(
            spark,
            f"{folder}/held",
            f"{_POSITION_SCHEMA}, start_position BIGINT, binlog_timestamp BIGINT, type_code INT, {change_schema}, event_rows STRING",
        )
        self._released = BatchTable(
            spark,
            f"{folder}/released",
            f"""source_id BIGINT, binlog_filename STRING, binlog_position BIGINT, {change_schema}, commit_position BIGINT,
                commit_timestamp BIGINT, event_no BIGINT, event_total BIGINT, event_rows STRING""",
        )

    def run(self, deliveries: DataFrame, limits: RunLimits = CATCH_UP) -> None:
        """Prune unused columns before running, because every scan of a micro-batch computes all stream columns."""
        super().run(deliveries.select(*self._held.schema.names, "inserted_at"), limits)

    def take_batch(self, deliveries: DataFrame, batch_id: int) -> None:
        """Emit committed transactions and buffer open ones.

        A single pass summarizes the batch as the last event per file and event type, separately for new and old events.
        The summary shows which files are present, where each source's open transaction starts, and whether any event is
        old (at or before its source's high-water mark).
        """
        buffered = self._held.read_latest(before=batch_id)
        high_water_marks = broadcast_if_small(
            aggregate(buffered, SOURCE_KEY, last_seen=f"max({LOG_ORDER.place})")
        )
        flagged = with_columns(
            deliveries.join(high_water_marks, "source_id", "left"),
            is_behind=f"({LOG_ORDER.place} <= last_seen) IS TRUE",
        )
        group_keys = [*FILE_KEY, "type_code", "inner_ix", "is_behind"]
        summary = materialize(
            aggregate(flagged, group_keys, binlog_position="max(binlog_position)")
        )
        seen = self._ledger.of_files(summary, before=batch_id)
        skipped = flagged.filter(
            "false" if summary.filter("is_behind").isEmpty() else "is_behind"
        )
        pending, last_events = (
            union_all(buffered, df.filter("NOT is_behind")) for df in (flagged, summary)
        )
        run_concurrently(
            self.spark,
            lambda: self._expect_repeats(skipped, seen),
            lambda: self._released.write(
                transactions.committed_events(first_deliveries(pending)), batch_id
            ),
            lambda: self._held.write(
                first_deliveries(self._to_hold(pending, last_events)), batch_id
            ),
            lambda: self._ledger.record(deliveries, seen, batch_id, files=summary),
        )

    @staticmethod
    def _expect_repeats(skipped: DataFrame, seen: DataFrame) -> None:
        """Raise unless every skipped event is a duplicate. A new one would be missing from its transaction."""
        if late_event := new_events(skipped, seen).select(*EVENT_KEY).first():
            raise ValueError(
                "an event came out of log order: source {}, {}:{}".format(*late_event)
            )

    @staticmethod
    def _to_hold(events: DataFrame, last_events: DataFrame) -> DataFrame:
        """Return the events to buffer: each source's open transaction, or its last event if none is open.

        ``last_events`` must include the position and type of each source's last event and last control event.
        """
        position = LOG_ORDER.place
        last_control = struct("type_code", place=position)
        source_ends = aggregate(
            last_events,
            SOURCE_KEY,
            last_event=f"max({position})",
            control=f"max_by({last_control}, if({IS_CONTROL_EVENT}, {position}, NULL))",
        )
        is_open = f"control.type_code IN ({comma_join(EventType.OPENERS)}) AND control.place.file_seq = last_event.file_seq"
        buffer_starts = source_ends.selectExpr(
            "source_id", f"if({is_open}, control.place, last_event) AS hold_from"
        )
        return events.join(broadcast_if_small(buffer_starts), "source_id").filter(
            f"{position} >= hold_from"
        )

    def result(self) -> DataFrame:
        return self._released.read()
