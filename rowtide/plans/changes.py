"""Jobs that filter staged changes or report them at the row and transaction level."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.frames import union_all
from rowtide.model import EVENT_KEY, TABLE_KEY
from rowtide.operators import changes, filters, naming, runs, transactions
from rowtide.plans import inputs
from rowtide.sinks.formats import JSON
from rowtide.sinks.scratch import new_scratch_path
from rowtide.sources import staged
from rowtide.sources.catalog import read_catalog
from rowtide.sources.tables import read_table


def without_denied_tables(
    spark: SparkSession,
    data_dir: str,
    databases: str = "dba, sre ,tmp,temp",
    objects: str = "*.QRTZ_LOCKS, crm.payments,shop.*,shop.daily.totals",
) -> DataFrame:
    """Return the staged log, excluding the row events and table maps of denylisted databases and tables."""
    log_df = union_all(*staged.read_all_deliveries(spark, data_dir))
    return staged.first_deliveries(
        filters.exclude_objects(log_df, databases, objects)
    ).select(*EVENT_KEY, "type_code", *TABLE_KEY)


def run_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the row events between each run's start and stop, and write runs with a malformed range to a report."""
    validated_df = runs.validate_runs(read_table(spark, data_dir, "capture_runs"))
    malformed_df = validated_df.filter("status = 'bad_range'").select(
        "run_id", "from_file", "from_position", "stop_at"
    )
    JSON.writer(malformed_df).save(
        output or new_scratch_path(spark, "malformed-ranges")
    )
    return runs.extract_run_ranges(validated_df, staged.row_events(spark, data_dir))


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of each binlog that are covered by zero, one or multiple capture runs."""
    return runs.compute_run_coverage(
        runs.validate_runs(read_table(spark, data_dir, "capture_runs")),
        staged.row_events(spark, data_dir),
    )


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every changed row with its before and after images, numbered in replay order."""
    return changes.build_replay_rows(staged.row_events(spark, data_dir))


def named_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed rows of every table in the catalog, with their source column names."""
    versions_df = inputs.versions(spark, data_dir)
    return naming.named_rows(
        staged.row_events(spark, data_dir), versions_df, read_catalog(spark, data_dir)
    )


def effective_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row events with no-op updates removed."""
    return changes.drop_noop_updates(staged.row_events(spark, data_dir))


def column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each changed column in each row."""
    return changes.extract_column_changes(
        staged.row_events(spark, data_dir), read_catalog(spark, data_dir)
    )


def undo_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inverse changes, newest first, for rolling a source back to any earlier point."""
    return changes.build_undo_rows(staged.row_events(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values written to each source column, for sizing and validating target tables."""
    return changes.profile_columns(
        staged.row_events(spark, data_dir), read_catalog(spark, data_dir)
    )


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each transaction's outcome, size and duration."""
    return transactions.summarize(
        staged.row_events(spark, data_dir), staged.control_events(spark, data_dir)
    )


def largest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest transactions per day across all sources. These are the usual cause of replica lag."""
    return transactions.largest_per_day(
        staged.row_events(spark, data_dir), staged.control_events(spark, data_dir)
    )
