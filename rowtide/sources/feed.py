"""Parse replica feeds: raw events received over a replica connection, one per packet and with no file name."""

from pyspark.sql import DataFrame

from rowtide.frames import with_columns
from rowtide.functions.binary import byte_range, unsigned
from rowtide.functions.times import period_number
from rowtide.model import CHECKSUM_BYTES, HEADER_BYTES

# Arrival numbers are unique within a source, so a block holds at most this many packets.
ARRIVALS_PER_BLOCK = 1 << 14


def parse_packets(packets: DataFrame, has_checksum: bool = True) -> DataFrame:
    """Parse packets into header fields and a body, and deduplicate them. ``is_whole`` is false if truncated in transit."""
    overhead_bytes = HEADER_BYTES + CHECKSUM_BYTES * has_checksum
    parsed = with_columns(
        packets,
        binlog_timestamp=unsigned("packet", 0, 4),
        type_code=unsigned("packet", 4, 1),
        event_length="length(packet)",
        binlog_position=unsigned("packet", 13, 4),
        table_id=unsigned("packet", HEADER_BYTES, 6),
        body=byte_range("packet", HEADER_BYTES, f"length(packet) - {overhead_bytes}"),
        is_whole=f"length(packet) >= {overhead_bytes} AND length(packet) = {unsigned('packet', 9, 4)}",
    )
    # Duplicates are exact copies, so the last two keys are redundant. They allow filter pushdown below the shuffle.
    deduplicated = parsed.dropDuplicates(
        ["source_id", "arrival", "type_code", "is_whole"]
    )
    return with_columns(
        deduplicated, arrival_block=period_number("arrival", ARRIVALS_PER_BLOCK)
    )


def parse_complete_packets(packets: DataFrame) -> DataFrame:
    return parse_packets(packets).filter("is_whole")


def cut_packets(packets: DataFrame) -> DataFrame:
    return parse_packets(packets).filter("NOT is_whole").select(*packets.columns)
