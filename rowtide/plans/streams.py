"""Backfills that replay stored tables in chunks through a streaming job, which stops and resumes between chunks."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.exports.outputs import EVENTS, EXPORT
from rowtide.exports.ranges import get_archive_midpoints, get_feed_midpoints
from rowtide.exports.writing import summarize
from rowtide.frames import aggregate, union_all, with_columns
from rowtide.model import SOURCE_KEY, TABLE_KEY
from rowtide.sinks.scratch import new_scratch_path
from rowtide.sources.catalog import read_catalog
from rowtide.sources.feed import parse_complete_packets
from rowtide.sources.staged import stream_deliveries
from rowtide.sources.tables import read_table
from rowtide.streaming import backfill, staged
from rowtide.streaming.archive import ArchiveChangesJob, ArchiveExport
from rowtide.streaming.feed import FeedExport
from rowtide.streaming.runner import CATCH_UP


def archive_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode binlog files into a single change table, in the order they were archived."""
    output_dir = output or new_scratch_path(spark, "archive-changes")
    job = ArchiveChangesJob(spark, output_dir)
    files_df = read_table(spark, data_dir, "binlog_files")
    for input_dir in backfill.replay_log_files(
        files_df, output_dir, backfill.BY_ARCHIVING_TIME
    ):
        job.run(input_dir)
    return job.changes()


def archive_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export binlog files as they arrive, and return the sequence ID range and counts per file and schema version.

    The first two runs stop each source at the midpoint of its middle file, and the third resumes from there.
    """
    output_dir = output or new_scratch_path(spark, "archive-stream")
    files_df = read_table(spark, data_dir, "binlog_files")
    catalog_df = read_catalog(spark, data_dir)
    midpoints_df = get_archive_midpoints(files_df)
    input_dirs = backfill.replay_log_files(files_df, output_dir, backfill.BY_FILE)
    for input_dir, ranges_df in zip(
        input_dirs, (midpoints_df, midpoints_df, None), strict=True
    ):
        job = ArchiveExport(spark, output_dir, catalog_df, ranges=ranges_df)
        job.run(input_dir, CATCH_UP)
    return aggregate(
        job.exports.read(EVENTS),
        [*SOURCE_KEY, "binlog_filename", "schema_version", *TABLE_KEY],
        first_seq_id="min(id)",
        last_seq_id="max(id)",
        event_count="count(*)",
        row_count="sum(event_row_count)",
    )


def feed_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export replica connection packets as they arrive, and return the exported events."""
    output_dir = output or new_scratch_path(spark, "feed-stream")
    job = FeedExport(spark, output_dir, read_catalog(spark, data_dir))
    for input_dir in backfill.replay_tables(
        _read_tables(spark, data_dir, ["feed_packets"]), output_dir, backfill.BY_ARRIVAL
    ):
        job.run(input_dir, CATCH_UP)
    return job.exports.read(EVENTS).drop("export_folder", "inner_ix")


def feed_in_two_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each source's feed in two runs, split at the midpoint of its middle file, and return counts per run."""
    output_dir = output or new_scratch_path(spark, "feed-runs")
    tables = _read_tables(spark, data_dir, ["feed_packets"])
    catalog_df = read_catalog(spark, data_dir)
    midpoints_df = get_feed_midpoints(parse_complete_packets(tables["feed_packets"]))
    (input_dir,) = backfill.replay_tables(
        tables, output_dir, backfill.BY_ARRIVAL, instalments=1
    )
    run_summaries = []
    for run_no, ranges_df in enumerate((midpoints_df, None), 1):
        job = FeedExport(spark, output_dir, catalog_df, ranges=ranges_df)
        exports_df = summarize(job.run(input_dir, CATCH_UP)).join(
            job.heads(), list(EXPORT)
        )
        run_summaries.append(
            with_columns(
                midpoints_df.join(exports_df, "source_id", "left"), run_no=str(run_no)
            )
        )
    count_columns = ["event_count", "row_count"]
    return (
        union_all(*run_summaries)
        .fillna(0, count_columns)
        .select("source_id", "run_no", "last_arrival", "export_folder", *count_columns)
    )


def schema_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each schema version once as table maps arrive."""
    job = staged.SchemaVersionJob(
        spark, output or new_scratch_path(spark, "schema-versions")
    )
    return _run_backfill(job, data_dir, ["table_maps"], backfill.BY_LOG_ORDER)


def row_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest write for each row, handling late and duplicate events."""
    job = staged.LatestWritesJob(
        spark,
        output or new_scratch_path(spark, "latest-writes"),
        read_catalog(spark, data_dir),
    )
    return _run_backfill(job, data_dir, ["row_events"], backfill.BY_STAGING_TIME)


def committed_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit row events only after their transaction commits, tagged with the transaction's IDs."""
    job = staged.CommittedChangesJob(
        spark, output or new_scratch_path(spark, "committed-changes")
    )
    return _run_backfill(
        job, data_dir, ["row_events", "control_events"], backfill.BY_LOG_ORDER
    ).drop("event_rows")


def gtid_checkpoint(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each source's captured GTID set and latest binlog coordinates as control events arrive."""
    job = staged.GtidCheckpointJob(
        spark, output or new_scratch_path(spark, "gtid-checkpoint")
    )
    return _run_backfill(job, data_dir, ["control_events"], backfill.BY_STAGING_TIME)


def lag_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each source's throughput and capture lag in ten-minute windows."""
    job = staged.LagMonitorJob(spark, output or new_scratch_path(spark, "lag-monitor"))
    return _run_backfill(job, data_dir, ["row_events"], backfill.BY_STAGING_TIME)


def _read_tables(
    spark: SparkSession, data_dir: str, table_names: list[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in table_names}


def _run_backfill(
    job: staged.StagedJob,
    data_dir: str,
    table_names: list[str],
    order: backfill.DeliveryOrder,
) -> DataFrame:
    for input_dir in backfill.replay_tables(
        _read_tables(job.spark, data_dir, table_names), job.folder, order
    ):
        job.run(
            union_all(
                *(stream_deliveries(job.spark, input_dir, name) for name in table_names)
            )
        )
    return job.result()
