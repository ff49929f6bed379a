"""Column catalog that supplies column names and primary keys, since the binlogs contain no column names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.frames import aggregate
from rowtide.functions.sql import struct
from rowtide.model import TABLE_KEY
from rowtide.sources.tables import read_table

# Maps catalog fields, in ``table_info`` order, to their source expressions in information_schema.columns.
_INFORMATION_SCHEMA_FIELDS = {
    "column_name": "COLUMN_NAME",
    "column_type": "COLUMN_TYPE",
    "is_nullable": "IS_NULLABLE",
    "column_key": "COLUMN_KEY",
    "column_default": "COLUMN_DEFAULT",
    "column_extra": "EXTRA",
    "ordinal_position": "CAST(ORDINAL_POSITION AS INT)",
}


def from_information_schema(columns: DataFrame) -> DataFrame:
    """Convert a server's ``information_schema.columns`` (e.g. read with ``spark.read.jdbc``) to catalog rows."""
    fields = (
        f"{source} AS {name}" for name, source in _INFORMATION_SCHEMA_FIELDS.items()
    )
    return columns.selectExpr(
        "TABLE_SCHEMA AS event_schema_name", "TABLE_NAME AS event_table_name", *fields
    )


def build_catalog(columns: DataFrame) -> DataFrame:
    """Aggregate catalog rows into one row per table, producing the ``catalog`` DataFrame that operators expect.

    Arrays are sorted by ordinal position. ``key_ordinals`` is null for a table without a primary key.
    """
    sorted_entries = f"sort_array(collect_list({struct('ordinal_position', entry=struct(*_INFORMATION_SCHEMA_FIELDS))})).entry"
    primary_key = "filter(entries, entry -> entry.column_key = 'PRI')"
    return aggregate(columns, TABLE_KEY, entries=sorted_entries).selectExpr(
        *TABLE_KEY,
        "entries.column_name AS column_names",
        "entries.column_type AS declared_types",
        "transform(entries, entry -> entry.is_nullable = 'YES') AS declared_nullable",
        f"{primary_key}.column_name AS key_names",
        f"if(size({primary_key}) > 0, {primary_key}.ordinal_position, NULL) AS key_ordinals",
        "to_json(entries, map('ignoreNullFields', 'false')) AS table_info",
    )


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_catalog(read_table(spark, data_dir, "table_columns"))


def filter_by_table(df: DataFrame, schema: str, table: str) -> DataFrame:
    """Filter any DataFrame with ``event_schema_name`` and ``event_table_name`` columns to a single table."""
    return df.filter(
        (col("event_schema_name") == schema) & (col("event_table_name") == table)
    )


def get_declared_columns(catalog: DataFrame, schema: str, table: str) -> dict[str, str]:
    """Return a mapping of a table's column names to their declared types, in ordinal order."""
    entry = (
        filter_by_table(catalog, schema, table)
        .select("column_names", "declared_types")
        .first()
    )
    if entry is None:
        raise ValueError(f"the catalog has no table {schema}.{table}")
    return dict(zip(entry.column_names, entry.declared_types))
