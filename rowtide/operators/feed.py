"""Enrich and validate a replica feed. ``packets`` arguments are DataFrames parsed by ``rowtide.sources.feed``."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rowtide.codec.batching import iter_chunks
from rowtide.codec.framing import LENGTH_FIELD, RECORD_SCHEMA, split_payload
from rowtide.frames import union_all, with_columns
from rowtide.functions import event_bodies
from rowtide.functions.binary import byte_range, unsigned
from rowtide.functions.coordinates import coordinate, parse_file_number
from rowtide.functions.sql import is_type
from rowtide.model import CHECKSUM_BYTES, SOURCE_KEY, TABLE_KEY, EventType
from rowtide.operators.decoding import IS_ROW_EVENT, with_layouts
from rowtide.operators.ordered import ARRIVAL_ORDER, as_of_join, with_previous

HEARTBEAT_SECONDS = 5

TABLE_MAP_KEY = ("source_id", "table_id")

# The connection's binlog file and position after a packet (requires ``binlog_filename``). For a Rotate, its target.
FILE_REACHED, POSITION_REACHED = (
    f"if({is_type(EventType.ROTATE)}, {event_bodies.ROTATE[f'next_{part}']}, binlog_{part})"
    for part in ("filename", "position")
)
COORDINATE = coordinate(parse_file_number(FILE_REACHED), POSITION_REACHED)

_CHANGE_TYPES = (*EventType.ROWS, *EventType.UNDECODED)


def strip_checksums(
    packets: DataFrame, descriptions: DataFrame, blocks: DataFrame | None = None
) -> DataFrame:
    """Strip the checksum from ``body`` if the source's latest format description in ``descriptions`` declares one.

    The artificial Rotate that a server sends to name a file precedes that file's format description, so its checksum
    is detected by verifying the CRC32 instead. See ``as_of_join`` for ``blocks``.
    """
    checksum_flag = (
        f"{event_bodies.FORMAT_DESCRIPTION['checksum_type']} = 'CRC32' AS is_announced"
    )
    settings = descriptions.where(is_type(EventType.FORMAT_DESCRIPTION)).selectExpr(
        *SOURCE_KEY, *ARRIVAL_ORDER.columns, checksum_flag
    )
    crc_offset = f"event_length - {CHECKSUM_BYTES}"
    crc_matches = f"crc32({byte_range('packet', 0, crc_offset)}) = {unsigned('packet', crc_offset, CHECKSUM_BYTES)}"
    has_checksum = f"if({is_type(EventType.ROTATE)} AND binlog_position = 0, {crc_matches}, is_announced)"
    body = f"if({has_checksum}, {byte_range('body', 0, f'length(body) - {CHECKSUM_BYTES}')}, body)"
    return with_columns(
        as_of_join(packets, settings, SOURCE_KEY, ARRIVAL_ORDER, blocks), body=body
    ).drop("is_announced")


def assign_binlog_filenames(
    packets: DataFrame,
    rotations: DataFrame | None = None,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Add ``binlog_filename`` to each packet from the latest preceding Rotate event of its source.

    Rotate events are read from ``rotations`` if given, otherwise from ``packets``, which must then be untruncated.
    See ``as_of_join`` for ``blocks``.
    """
    rotations = (packets if rotations is None else rotations).where(
        is_type(EventType.ROTATE)
    )
    filename_expr = f"{event_bodies.ROTATE['next_filename']} AS binlog_filename"
    filenames = rotations.selectExpr(*SOURCE_KEY, *ARRIVAL_ORDER.columns, filename_expr)
    return as_of_join(packets, filenames, SOURCE_KEY, ARRIVAL_ORDER, blocks)


def extract_table_maps(packets: DataFrame) -> DataFrame:
    """Return the table map events in untruncated packets, with their table identifiers and column layouts."""
    table_maps = packets.where(is_type(EventType.TABLE_MAP))
    return with_layouts(
        with_columns(
            table_maps, table_map="body", **event_bodies.parse_mapped_table("body")
        )
    )


def attach_table_maps(
    packets: DataFrame, table_maps: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Add the table key and ``extra_exprs`` to each row event from the latest preceding table map with its table id.

    Table ids are reused, so a later map supersedes an earlier one even if it describes a different table.
    """
    lookup = table_maps.selectExpr(
        *TABLE_MAP_KEY, *ARRIVAL_ORDER.columns, *TABLE_KEY, *extra_exprs
    )
    return as_of_join(packets.where(IS_ROW_EVENT), lookup, TABLE_MAP_KEY, ARRIVAL_ORDER)


def resolve_event_tables(packets: DataFrame, packet_history: DataFrame) -> DataFrame:
    """Return table map and change events, including compressed ones, each with its ``table_map`` and table.

    Top-level change events get their table map from ``packet_history``. Those inside a compressed transaction get it
    from that transaction.
    """
    table_maps = packet_history.where(is_type(EventType.TABLE_MAP)).selectExpr(
        *TABLE_MAP_KEY, *ARRIVAL_ORDER.columns, "body AS table_map"
    )
    events = union_all(
        as_of_join(
            packets.where(is_type(*_CHANGE_TYPES)),
            table_maps,
            TABLE_MAP_KEY,
            ARRIVAL_ORDER,
        ),
        with_columns(packets.where(is_type(EventType.TABLE_MAP)), table_map="body"),
        _extract_inner_events(packets.where(is_type(EventType.COMPRESSED_TRANSACTION))),
    )
    return with_columns(events, **event_bodies.parse_mapped_table("table_map"))


def _extract_inner_events(payloads: DataFrame) -> DataFrame:
    """Extract table map and change events from compressed transactions, plus a ``fault`` row per corrupt payload."""
    record_schema = StructType.fromDDL(RECORD_SCHEMA)
    record_type = to_arrow_type(record_schema)
    inner_columns = [
        "inner_ix",
        "binlog_timestamp",
        "type_code",
        "body",
        "table_map",
        "fault",
    ]
    outer_schema = payloads.drop(*inner_columns, "table_id").schema

    def unpack_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unpacked = enumerate(
                split_payload(body.as_py(), (EventType.TABLE_MAP, *_CHANGE_TYPES))
                for body in batch["body"]
            )
            indexed_events = (
                (row_ix, event) for row_ix, events in unpacked for event in events
            )
            for chunk in iter_chunks(
                indexed_events, lambda item: item[1][LENGTH_FIELD]
            ):
                indices, events = map(list, zip(*chunk))
                inner = pa.RecordBatch.from_struct_array(
                    pa.array(events, record_type)
                ).select(inner_columns)
                outer = batch.select(outer_schema.names).take(indices)
                yield pa.record_batch(
                    outer.columns + inner.columns, outer_schema.names + inner_columns
                )

    return payloads.mapInArrow(
        unpack_payloads,
        StructType([*outer_schema, *(record_schema[name] for name in inner_columns)]),
    )


def build_table_map_lookup(packets: DataFrame) -> DataFrame:
    """Return the table map that each row event resolves to. Unmatched events are kept."""
    resolved = attach_table_maps(
        packets,
        extract_table_maps(packets),
        "arrival AS map_arrival",
        "array_size(column_types) AS column_count",
    )
    event_type = f"{event_bodies.EVENT_TYPE} AS event_type"
    return resolved.selectExpr(
        "source_id",
        "arrival",
        event_type,
        "table_id",
        "map_arrival",
        *TABLE_KEY,
        "column_count",
    )


def find_position_breaks(packets: DataFrame) -> DataFrame:
    """Find gaps and resends: packets that do not start where the previous packet of the same file ended."""
    positioned = assign_binlog_filenames(packets).where(
        f"binlog_filename IS NOT NULL AND binlog_position <> 0 AND NOT {is_type(EventType.HEARTBEAT)}"
    )
    lagged = with_previous(
        positioned,
        ["source_id", "binlog_filename"],
        ARRIVAL_ORDER,
        "expected_position",
        "binlog_position",
    )
    candidates = with_columns(lagged, start_position="binlog_position - event_length")
    return candidates.where("start_position <> expected_position").selectExpr(
        "source_id",
        "arrival",
        "binlog_filename",
        "expected_position",
        "start_position",
        "if(start_position > expected_position, 'gap', 'resend') AS kind",
        "abs(start_position - expected_position) AS byte_count",
    )


def find_heartbeat_gaps(
    packets: DataFrame, heartbeat_seconds: int = HEARTBEAT_SECONDS
) -> DataFrame:
    """Find packets, including truncated ones, received more than two heartbeat intervals after the previous one."""
    heartbeat_micros = heartbeat_seconds * 1_000_000
    gap_micros = "unix_micros(received_at) - unix_micros(silent_from)"
    lagged = with_previous(
        packets, SOURCE_KEY, ARRIVAL_ORDER, "silent_from", "received_at"
    )
    return lagged.where(f"{gap_micros} > {2 * heartbeat_micros}").selectExpr(
        "source_id",
        "arrival",
        "silent_from",
        "received_at AS silent_until",
        f"({gap_micros}) DIV {heartbeat_micros} AS missed_heartbeats",
        f"is_whole AND {is_type(EventType.ROTATE)} AND binlog_position = 0 AS reconnected",
    )
