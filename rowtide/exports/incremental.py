"""Incrementally load staged deliveries, one day at a time, into a persistent change table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rowtide.frames import aggregate, union_all, with_columns
from rowtide.functions.sql import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    over,
    struct,
)
from rowtide.functions.times import utc_day
from rowtide.model import SOURCE_KEY
from rowtide.operators.ordered import join_by_block
from rowtide.sinks.batch_tables import BatchTable
from rowtide.sinks.event_tables import new_events
from rowtide.sinks.scratch import materialize
from rowtide.sources.tables import SCHEMAS

_LOAD_KEYS = ("source_id", "load_day")
_LOADED_FILE_KEYS = (*_LOAD_KEYS, "file_seq")


class ChangeTable:
    """Row events deduplicated by source, file and position, each with the UTC day of its first delivery.

    A load writes its new events first and then commits by recording its days. If it is interrupted in between,
    nothing is committed and the next load rewrites the same batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._events = BatchTable(
            spark,
            f"{folder}/events",
            f"{SCHEMAS['row_events']}, file_seq BIGINT, load_day DATE",
        )
        self._days = BatchTable(
            spark,
            f"{folder}/days",
            "source_id BIGINT, load_day DATE, file_seq BIGINT, delivered_rows BIGINT, load INT",
        )

    def load(self, deliveries_df: DataFrame, end_date: date = date.max) -> None:
        """Merge each day that has unrecorded deliveries, oldest first, up to and including ``end_date``.

        A day that received more rows after it was loaded is merged again. Each merge reads only the previous loads
        that share a log file with it, usually just the previous day's.
        """
        dated_df = with_columns(
            deliveries_df, load_day=utc_day("unix_seconds(inserted_at)")
        )
        pending_df = materialize(
            aggregate(dated_df, _LOADED_FILE_KEYS, staged_rows="count(*)")
            .join(self._recorded(_LOADED_FILE_KEYS), list(_LOADED_FILE_KEYS), "left")
            .selectExpr(
                *_LOADED_FILE_KEYS,
                "staged_rows - coalesce(delivered_rows, 0) AS delivered_rows",
            )
            .filter(f"delivered_rows > 0 AND load_day <= DATE '{end_date}'")
        )
        day_by_batch = dict(
            self._days.read().select("load", "load_day").distinct().collect()
        )
        for day, overlapping_days in self._sharing_days(pending_df):
            batch_id = self._days.next_number()
            overlapping_folders = [
                folder
                for prior_id, folder in self._events.finished(batch_id).items()
                if day_by_batch[prior_id] in overlapping_days
            ]
            day_filter = f"inserted_at BETWEEN TIMESTAMP '{day} 00:00:00Z' AND TIMESTAMP '{day} 23:59:59.999999Z'"
            self._events.write(
                new_events(
                    dated_df.filter(day_filter),
                    self._events.read_folders(overlapping_folders),
                ),
                batch_id,
            )
            self._days.write(
                with_columns(
                    pending_df.filter(f"load_day = DATE '{day}'"), load=str(batch_id)
                ),
                batch_id,
            )
            day_by_batch[batch_id] = day

    def _sharing_days(self, pending_df: DataFrame) -> list[tuple[date, list[date]]]:
        """Return each pending day with the days on which any of its log files had deliveries."""
        file_days_df = union_all(self._days.read(), pending_df).selectExpr(
            "source_id", "file_seq", "load_day AS other_day"
        )
        overlaps_df = pending_df.join(file_days_df, ["source_id", "file_seq"])
        return sorted(
            aggregate(
                overlaps_df, ["load_day"], other_days="collect_set(other_day)"
            ).collect()
        )

    def _recorded(self, keys: tuple[str, ...]) -> DataFrame:
        return aggregate(self._days.read(), keys, delivered_rows="sum(delivered_rows)")

    def events(self) -> DataFrame:
        """Return the events of all committed loads."""
        return self._events.read(before=self._days.next_number())

    def load_report(self) -> DataFrame:
        """Report delivered rows, new, late and cumulative event counts, and the high-water mark per source and day."""
        position_expr = struct("file_seq", "binlog_position", "binlog_filename")
        events_df = self.events()
        daily_df = self._recorded(_LOAD_KEYS).join(
            aggregate(
                events_df,
                _LOAD_KEYS,
                new_events="count(*)",
                last=f"max({position_expr})",
            ),
            list(_LOAD_KEYS),
            "left",
        )
        daily_df = with_columns(
            daily_df.fillna(0, ["new_events"]),
            total_events=f"sum(new_events) {over(SOURCE_KEY, ['load_day'], FRAME_THROUGH_CURRENT_ROW)}",
            head=f"max(last) {over(SOURCE_KEY, ['load_day'], FRAME_THROUGH_CURRENT_ROW)}",
            head_before=f"max(last) {over(SOURCE_KEY, ['load_day'], FRAME_BEFORE_CURRENT_ROW)}",
        )
        late_events_df = join_by_block(
            events_df,
            daily_df.select(*_LOAD_KEYS, "head_before"),
            _LOAD_KEYS,
            "file_seq",
        ).filter(f"{position_expr} < head_before")
        return daily_df.join(
            aggregate(late_events_df, _LOAD_KEYS, late="count(*)"),
            list(_LOAD_KEYS),
            "left",
        ).selectExpr(
            *_LOAD_KEYS,
            "delivered_rows",
            "new_events",
            "coalesce(late, 0) AS late_events",
            "total_events",
            "head.binlog_filename AS head_filename",
            "head.binlog_position AS head_position",
        )
