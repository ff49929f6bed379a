"""Jobs that process the raw JSON column values in ``json_values``."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import documents
from rowtide.sources.tables import read_for_decoding


def json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored value to JSON text and report its storage format."""
    values_df = read_for_decoding(spark, data_dir, "json_values")
    return documents.with_documents(values_df).select("value_id", "status", "document")


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the paths in each JSON column, with their types and frequencies."""
    return documents.profile_json_paths(
        read_for_decoding(spark, data_dir, "json_values")
    )
