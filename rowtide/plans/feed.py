"""Jobs that process the replica connection packets in ``feed_packets``."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import feed
from rowtide.sinks.scratch import new_scratch_path
from rowtide.sources.feed import cut_packets, parse_packets, parse_complete_packets
from rowtide.sources.tables import read_table


def file_attribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign binlog coordinates to each complete packet and quarantine truncated packets."""
    packets_df = read_table(spark, data_dir, "feed_packets")
    cut_packets(packets_df).write.parquet(
        output or new_scratch_path(spark, "cut-packets")
    )
    attributed_df = feed.assign_binlog_filenames(parse_complete_packets(packets_df))
    return attributed_df.select(
        "source_id",
        "arrival",
        "binlog_filename",
        "binlog_position",
        "binlog_timestamp",
        "type_code",
    )


def table_map_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each row event to the table map that was in effect when it arrived."""
    return feed.build_table_map_lookup(
        parse_complete_packets(read_table(spark, data_dir, "feed_packets"))
    )


def position_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find position gaps and overlaps, where a connection missed binlog bytes or received them again."""
    return feed.find_position_breaks(
        parse_complete_packets(read_table(spark, data_dir, "feed_packets"))
    )


def silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a connection stalled and received neither events nor heartbeats."""
    return feed.find_heartbeat_gaps(
        parse_packets(read_table(spark, data_dir, "feed_packets"))
    )
