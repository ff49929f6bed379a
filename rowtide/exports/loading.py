"""Load the folders of multiple export runs into one change table.

Runs may overlap or leave gaps, and each has its own ids and schema versions. The loader validates every folder
against its manifest, deduplicates events, and reassigns ids and schema versions across all valid folders.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from rowtide.exports.many_folders import list_folders, read_folders
from rowtide.exports.outputs import (
    EVENTS,
    FOLDER,
    MANIFEST,
    SCHEMA_CHANGES,
    STATS,
    ExportRoot,
)
from rowtide.frames import aggregate, union_all, with_columns
from rowtide.functions.coordinates import parse_file_number
from rowtide.functions.sql import comma_join, over
from rowtide.model import EVENT_KEY
from rowtide.operators import reports, schemas
from rowtide.operators.naming import numbered_events
from rowtide.parallel import run_concurrently
from rowtide.sinks.batch_tables import BatchTable
from rowtide.sinks.scratch import broadcast_if_small, materialize, spilled

logger = logging.getLogger(__name__)


class LoadedExports:
    """A target folder holding a change table, a schema history and a validation result for each export folder.

    Each load is a full refresh of all three and commits by writing the validation results last. Loads are therefore
    idempotent and independent of export arrival order, and a failed load leaves the previous one in effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._changes = BatchTable(
            spark,
            f"{folder}/changes",
            f"source_id BIGINT, {EVENTS.schema}, run_id BIGINT, export_count BIGINT",
        )
        self._history = BatchTable(
            spark,
            f"{folder}/schema_changes",
            f"source_id BIGINT, {SCHEMA_CHANGES.schema}",
        )
        self._verdicts = BatchTable(
            spark,
            f"{folder}/folders",
            "part BIGINT, run BIGINT, source_id BIGINT, export_folder STRING, fault STRING",
        )

    def load(self, root: ExportRoot) -> None:
        """Load all exports under ``root``. Events are read several times, so their small files are compacted first."""
        listing = list_folders(root.spark, root.path, root.parts)
        events_df, *metadata_dfs = (
            read_folders(listing, output, root.path, lenient=True)
            for output in (EVENTS, SCHEMA_CHANGES, MANIFEST, STATS)
        )
        with spilled(events_df) as compacted_df:
            self._load(root, compacted_df, *metadata_dfs)

    def _load(
        self,
        root: ExportRoot,
        events_df: DataFrame,
        history_df: DataFrame,
        manifest_df: DataFrame,
        stats_df: DataFrame,
    ) -> None:
        """Validate the folders and write a new batch.

        Schema versioning and id assignment each scan their input several times, so those inputs are materialized.
        """
        batch_id = self._verdicts.next_number()
        validation_df = materialize(_verdicts(events_df, manifest_df, stats_df))
        for fault, count in sorted(
            validation_df.filter("fault IS NOT NULL").groupBy("fault").count().collect()
        ):
            logger.warning(
                "%d folders of %s are not loaded: %s",
                count,
                root.path,
                fault.replace("_", " "),
            )
        # An anti join suffices: every folder with events is validated, and invalid folders stay few at any scale.
        events_df = _filter_by_folder(
            events_df, validation_df.filter("fault IS NOT NULL"), "left_anti"
        )
        history_df = _filter_by_folder(
            history_df, validation_df.filter("fault IS NULL"), "left_semi"
        )
        with spilled(history_df) as parsed_history_df:
            versions_df = materialize(
                schemas.schema_versions(
                    schemas.get_initial_table_maps(parsed_history_df)
                )
            )
        with spilled(_deduplicate_events(events_df)) as deduplicated_df:
            run_concurrently(
                root.spark,
                lambda: self._changes.write(
                    numbered_events(deduplicated_df, versions_df), batch_id
                ),
                lambda: self._history.write(
                    schemas.build_schema_history(versions_df), batch_id
                ),
            )
        self._verdicts.write(validation_df, batch_id)

    def changes(self) -> DataFrame:
        """Return the deduplicated events.

        ``export_count`` is the number of exports containing the event. Row images come from the first, ``run_id``.
        """
        return self._changes.read_latest(before=self._verdicts.next_number())

    def schema_changes(self) -> DataFrame:
        return self._history.read_latest(before=self._verdicts.next_number())

    def quarantine(self) -> DataFrame:
        """Return the rejected folders, whose ``fault`` is ``incomplete`` or ``manifest_mismatch``."""
        return self._verdicts.read_latest().filter("fault IS NOT NULL")


def load_exports(
    spark: SparkSession, export_folder: str, target_folder: str
) -> LoadedExports:
    """Load all exports under ``export_folder`` into ``target_folder``."""
    target = LoadedExports(spark, target_folder)
    target.load(ExportRoot(spark, export_folder))
    return target


def _verdicts(
    events_df: DataFrame, manifest_df: DataFrame, stats_df: DataFrame
) -> DataFrame:
    """Return each folder's ``fault`` by reconciling events with the manifest, and the manifest with the stats total."""
    combined_df = union_all(
        with_columns(reports.manifest(events_df, FOLDER), side="1"),
        with_columns(manifest_df, side="-1"),
    )
    entries_df = aggregate(
        combined_df, manifest_df.columns, is_unmatched="sum(side) <> 0"
    )
    fault_expr = """CASE WHEN count(total_row_count) = 0 THEN 'incomplete'
                    WHEN bool_or(is_unmatched) OR sum(total_row_count) <> coalesce(sum(total_event_row_count), 0)
                        THEN 'manifest_mismatch' END"""
    return aggregate(
        union_all(entries_df, stats_df.select(*FOLDER, "total_row_count")),
        FOLDER,
        fault=fault_expr,
    )


def _filter_by_folder(df: DataFrame, folders_df: DataFrame, how: str) -> DataFrame:
    """Keep or drop the rows of the given folders. A struct join key makes the join null-safe when ``part`` is null."""
    join_key_expr = f"struct({comma_join(FOLDER)}) AS folder"
    folder_keys_df = broadcast_if_small(folders_df.selectExpr(join_key_expr))
    return (
        df.selectExpr("*", join_key_expr)
        .join(folder_keys_df, "folder", how)
        .drop("folder")
    )


def _deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Keep each event's first copy and count its copies. Both windows use the same ordering, so they share one sort."""
    order_by = ["part", "run"]
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    # inner_ix is almost always 0, so the position should be the leading sort key.
    partition_keys = ("inner_ix", *EVENT_KEY)
    ranked_df = with_columns(
        events_df,
        export_count=f"count(*) {over(partition_keys, order_by, unbounded_frame)}",
        copy_no=f"row_number() {over(partition_keys, order_by)}",
    )
    deduplicated_df = (
        ranked_df.filter("copy_no = 1")
        .drop("part", "export_folder")
        .withColumnRenamed("run", "run_id")
    )
    return with_columns(
        deduplicated_df.drop("id", "schema_version", "copy_no"),
        file_seq=parse_file_number("binlog_filename"),
    )
