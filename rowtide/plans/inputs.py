"""Derived inputs shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.model import TABLE_KEY
from rowtide.operators import column_history, naming, schemas, writes
from rowtide.sources import staged
from rowtide.sources.catalog import read_catalog


def versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the schema versions from the staged table maps."""
    return schemas.schema_versions(staged.table_maps(spark, data_dir))


def load_counted_deliveries(
    spark: SparkSession, data_dir: str
) -> naming.CountedDeliveries:
    """Load the staged row events, prepared so that sequence IDs and column names can be assigned in one shuffle."""
    return naming.count_deliveries(staged.deliveries(spark, data_dir, "row_events"))


def load_name_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the column names in effect as of each schema version and ALTER statement."""
    statements_df = staged.control_events(spark, data_dir)
    return column_history.build_name_periods(
        versions(spark, data_dir), statements_df, read_catalog(spark, data_dir)
    )


def row_writes(
    spark: SparkSession, data_dir: str, tables_df: DataFrame | None = None
) -> DataFrame:
    """Load the staged writes with their values, for all keyed tables or only those listed in ``tables_df``."""
    catalog_df = read_catalog(spark, data_dir)
    deliveries_df = staged.deliveries(spark, data_dir, "row_events")
    if tables_df is not None:
        # Semi-join via the catalog so Spark knows the list is small and filters out other tables at the scan.
        catalog_df = catalog_df.join(
            tables_df.select(*TABLE_KEY).distinct(), list(TABLE_KEY), "left_semi"
        )
        deliveries_df = deliveries_df.join(catalog_df, list(TABLE_KEY), "left_semi")
    return writes.row_writes(staged.first_deliveries(deliveries_df), catalog_df)


def load_keyed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated staged row events, replacing each event's row images with the keys it writes."""
    deliveries_df = staged.deliveries(spark, data_dir, "row_events")
    return staged.first_deliveries(
        writes.with_written_keys(deliveries_df, read_catalog(spark, data_dir))
    )


def key_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged writes without their values."""
    return writes.key_writes(load_keyed_events(spark, data_dir))
