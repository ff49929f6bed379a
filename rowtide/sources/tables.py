"""Schemas and readers for the capture tables, stored in one folder as Parquet datasets named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

_STAGED_EVENT_SCHEMA = """source_id BIGINT, binlog_filename STRING, start_position BIGINT, binlog_position BIGINT,
                   binlog_timestamp BIGINT"""
_TABLE_KEY_SCHEMA = "event_schema_name STRING, event_table_name STRING"

SCHEMAS = {
    "binlog_files": "source_id BIGINT, binlog_filename STRING, archived_at TIMESTAMP, content BINARY",
    "feed_packets": "source_id BIGINT, arrival BIGINT, received_at TIMESTAMP, packet BINARY",
    "row_events": f"""{_STAGED_EVENT_SCHEMA}, type_code INT, table_id BIGINT, {_TABLE_KEY_SCHEMA}, included_before ARRAY<BOOLEAN>,
                      included ARRAY<BOOLEAN>, event_rows STRING, inserted_at TIMESTAMP""",
    "table_maps": f"""{_STAGED_EVENT_SCHEMA}, table_id BIGINT, {_TABLE_KEY_SCHEMA}, column_types ARRAY<INT>, column_metas ARRAY<INT>,
                      null_bits ARRAY<BOOLEAN>, inserted_at TIMESTAMP""",
    "control_events": f"""{_STAGED_EVENT_SCHEMA}, type_code INT, gtid STRING, xid BIGINT, default_schema STRING,
                          sql_text STRING, next_filename STRING, next_position BIGINT, inserted_at TIMESTAMP""",
    "table_columns": f"""{_TABLE_KEY_SCHEMA}, column_name STRING, column_type STRING, is_nullable STRING, column_key STRING,
                         column_default STRING, column_extra STRING, ordinal_position INT""",
    "row_snapshots": f"""source_id BIGINT, {_TABLE_KEY_SCHEMA}, row_key STRING, binlog_filename STRING, binlog_position BIGINT,
                         row_image STRING""",
    "capture_runs": """run_id BIGINT, source_id BIGINT, from_file STRING, from_position BIGINT, stop_at STRING,
                       excluded_dbs STRING, excluded_objects STRING, include_event_types STRING, gtid_set STRING""",
    "gtid_reports": "set_id BIGINT, source_id BIGINT, replica_id BIGINT, polled_at TIMESTAMP, gtid_set STRING",
    "gtid_updates": "update_id BIGINT, set_id BIGINT, update_kind STRING, gtid_text STRING",
    "json_values": f"value_id BIGINT, {_TABLE_KEY_SCHEMA}, column_name STRING, payload BINARY",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a capture table as stored, including duplicate rows."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_decoding(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that is expensive to decode, repartitioning it if it has too few files to use every core."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    return df if len(df.inputFiles()) >= num_cores else df.repartition(num_cores)


def build_stream_reader(
    spark: SparkSession, bytes_per_batch: int | None = None
) -> DataStreamReader:
    """Build a recursive file stream reader that accepts files of any age. By default Spark skips files over a week late."""
    reader = spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read a capture table as a stream, picking up files as they are added."""
    return (
        build_stream_reader(spark, bytes_per_batch)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )
