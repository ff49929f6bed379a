"""Jobs that process executed GTID sets: replica reports, edits to those sets, and captured transactions."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.model import EVENT_KEY
from rowtide.operators import gtid_sets, replicas, transactions
from rowtide.parallel import run_concurrently
from rowtide.sinks.batch_tables import BatchTable
from rowtide.sinks.scratch import materialize, new_scratch_path
from rowtide.sources import staged
from rowtide.sources.tables import read_for_decoding, read_table


def _read_gtid_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return gtid_sets.parse_valid_reports(
        read_for_decoding(spark, data_dir, "gtid_reports")
    )


def reported_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode the reported GTID sets into intervals and quarantine malformed reports with their raw text."""
    reports_df = read_for_decoding(spark, data_dir, "gtid_reports")
    gtid_sets.malformed_reports(reports_df).write.parquet(
        output or new_scratch_path(spark, "malformed-reports")
    )
    return gtid_sets.explode_raw_intervals(reports_df)


def canonical_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the intervals of each reported GTID set and format it in canonical form."""
    return gtid_sets.canonicalize_sets(
        read_for_decoding(spark, data_dir, "gtid_reports")
    )


def add_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add transactions to the GTID sets, write the updated sets, and return which additions were new."""
    sets_df = _read_gtid_sets(spark, data_dir)
    additions_df = materialize(
        gtid_sets.validate_edits(
            read_table(spark, data_dir, "gtid_updates").filter("update_kind = 'add'"),
            sets_df,
        )
    )
    gtid_sets.apply_edits(
        gtid_sets.explode_intervals(sets_df), additions_df
    ).write.parquet(output or new_scratch_path(spark, "gtid-sets"))
    return gtid_sets.flag_additions(additions_df)


def apply_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the GTID sets to an interval table, merge in all add and put edits, and quarantine invalid edits."""
    output_dir = output or new_scratch_path(spark, "gtid-sets")
    sets_df = _read_gtid_sets(spark, data_dir)
    updates_df = read_table(spark, data_dir, "gtid_updates")
    table = BatchTable(
        spark,
        f"{output_dir}/intervals",
        "set_id BIGINT, uuid STRING, gno_start BIGINT, gno_end BIGINT",
    )
    intervals_df, edits_df = run_concurrently(
        spark,
        lambda: table.write(gtid_sets.explode_intervals(sets_df), 0),
        lambda: materialize(gtid_sets.validate_edits(updates_df, sets_df)),
    )
    rejected_df = edits_df.filter("rejection IS NOT NULL").select(
        *updates_df.columns, "rejection"
    )
    merged_df, _ = run_concurrently(
        spark,
        lambda: table.write(gtid_sets.apply_edits(intervals_df, edits_df), 1),
        lambda: rejected_df.write.parquet(f"{output_dir}/quarantine"),
    )
    return merged_df


def containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of replicas in a poll, check whether the second's GTID set contains the first's."""
    return replicas.compare_sets(
        replicas.poll_pairs(read_for_decoding(spark, data_dir, "gtid_reports")),
        _read_gtid_sets(spark, data_dir),
    )


def replica_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each replica advanced, stalled, regressed or diverged between its reports."""
    return replicas.replica_progress(_read_gtid_sets(spark, data_dir))


def failover_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which replicas in each poll could be promoted without losing a transaction."""
    return replicas.failover_check(_read_gtid_sets(spark, data_dir))


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transactions that were not captured."""
    return gtid_sets.find_capture_gaps(staged.control_events(spark, data_dir))


def replica_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the binlog coordinates to resume from and the replication lag in seconds for each report."""
    return replicas.replica_delay(
        _read_gtid_sets(spark, data_dir), staged.control_events(spark, data_dir)
    )


def pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that each replica has not yet executed."""
    events_df = transactions.tag_row_events(
        staged.row_events(spark, data_dir), staged.control_events(spark, data_dir)
    )
    return replicas.pending_changes(_read_gtid_sets(spark, data_dir), events_df).select(
        "replica_id", *EVENT_KEY, "set_id", "gtid", "event_type"
    )
