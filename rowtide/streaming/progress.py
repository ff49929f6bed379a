"""Persistent progress state for streaming exports."""

from pyspark.sql import SparkSession

from rowtide.exports.writing import Progress
from rowtide.frames import keep_first, union_all, with_columns
from rowtide.model import SOURCE_KEY
from rowtide.operators.ordered import Ordering
from rowtide.sinks.batch_tables import BatchTable


class ProgressStore:
    """Stores progress after each numbered *part* of an export. A part is committed once its source rows are written.

    Each source's row also records the ``stream_batch`` that last advanced it. Only the current schema version of each
    table is retained, so the state doesn't grow with the history.
    """

    def __init__(self, spark: SparkSession, folder: str, ordering: Ordering):
        order_types = {
            column: "INT" if column == "inner_ix" else "BIGINT"
            for column in ordering.columns
        }
        order_fields = ", ".join(
            f"{column}: {dtype}" for column, dtype in order_types.items()
        )
        position_columns = ", ".join(
            f"{column} {dtype}"
            for column, dtype in {**order_types, "binlog_position": "BIGINT"}.items()
        )
        self._sources = BatchTable(
            spark,
            f"{folder}/sources",
            f"""source_id BIGINT, export_folder STRING, last_read STRUCT<{order_fields}>, last_id BIGINT,
                stream_batch BIGINT""",
        )
        self._versions = BatchTable(
            spark,
            f"{folder}/versions",
            f"""source_id BIGINT, event_schema_name STRING, event_table_name STRING, binlog_filename STRING,
                {position_columns}, id BIGINT, binlog_timestamp BIGINT, inserted_at TIMESTAMP,
                column_types ARRAY<INT>, column_metas ARRAY<INT>, null_bits ARRAY<BOOLEAN>""",
        )

    def next_part(self) -> int:
        return self._sources.next_number()

    def before(self, part: int) -> Progress:
        return Progress(
            self._sources.read_latest(before=part),
            self._versions.read_latest(before=part),
        )

    def save(
        self, part: int, prev_progress: Progress, new_progress: Progress, batch_id: int
    ) -> None:
        """Save a part's progress. Sources that the part didn't advance keep their previous state."""
        self._versions.write(new_progress.versions, part)
        sources = union_all(
            prev_progress.sources,
            with_columns(new_progress.sources, stream_batch=f"{batch_id}L"),
        )
        self._sources.write(keep_first(sources, SOURCE_KEY, ["last_read DESC"]), part)
