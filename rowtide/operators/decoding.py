"""Decode a ``log`` of raw events into the staged table schemas, so that every operator also works on archives."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rowtide.codec.batching import iter_chunks
from rowtide.codec.rows import (
    DECODED_SCHEMA,
    LAYOUT_SCHEMA,
    Decoded,
    Rendering,
    RowDecoder,
    read_layout,
)
from rowtide.frames import with_columns, with_struct_fields
from rowtide.functions import event_bodies, images
from rowtide.functions.event_bodies import null_unless_type
from rowtide.functions.layouts import REAL_TYPES
from rowtide.functions.sql import bind, is_type, comma_join
from rowtide.functions.values import wrap_cell
from rowtide.model import ARCHIVE_EVENT_KEY, EventType
from rowtide.session import limit_python_batch_size

IS_ROW_EVENT = is_type(*EventType.ROWS)
IS_DECODED = "event_row_count IS NOT NULL"
IS_CONTROL_EVENT = is_type(*EventType.OPENERS, *EventType.CLOSERS, EventType.ROTATE)
BEGINS_TRANSACTION = (
    "((sql_text = 'BEGIN' OR startswith(sql_text, 'XA START ')) IS TRUE)"
)


def decode_rows(
    log: DataFrame, rendering: Rendering = "json", where: str = "true"
) -> DataFrame:
    """Decode the row events matching ``where``, using each event's ``table_map``. No rows are dropped from ``log``.

    Decoded events get ``event_rows``, ``event_row_count`` and the masks of their logged columns, both as arrays and as
    strings (``mask``, ``mask_before``). Events that fail to decode get a ``decode_fault`` instead.
    """
    limit_python_batch_size(log.sparkSession)
    decoded_schema = StructType.fromDDL(DECODED_SCHEMA)
    decoded_type = to_arrow_type(decoded_schema)

    @arrow_udf(decoded_schema)
    def decode_row_event(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        decode = RowDecoder(rendering).decode
        for columns in batches:
            events = zip(*(column.to_pylist() for column in columns))
            results = (decode(*event) if event[0] else Decoded() for event in events)
            # Rebatch by output size: for a wide table with few logged columns, the JSON can be 100x the input size.
            for chunk in iter_chunks(
                results, lambda result: len(result.event_rows or "")
            ):
                yield pa.array(chunk, decoded_type)

    udf_args = (
        expr(f"if({IS_ROW_EVENT} AND {where}, {column}, NULL)")
        for column in ("type_code", "body", "table_map")
    )
    return with_columns(
        with_struct_fields(log, decode_row_event(*udf_args)),
        event_type=event_bodies.EVENT_TYPE,
        column_count="length(mask)",
        included="transform(split(mask, ''), flag -> flag = '1')",
        included_before="transform(split(mask_before, ''), flag -> flag = '1')",
    )


def with_layouts(log: DataFrame, where: str = "true") -> DataFrame:
    """Add the three column layout arrays parsed from ``table_map``, for rows matching ``where``."""
    layout_schema = StructType.fromDDL(LAYOUT_SCHEMA)
    layout_type = to_arrow_type(layout_schema)

    @arrow_udf(layout_schema)
    def decode_table_map(table_maps: pa.Array) -> pa.Array:
        encoded = table_maps.dictionary_encode()
        return pa.array(
            map(read_layout, encoded.dictionary.to_pylist()), layout_type
        ).take(encoded.indices)

    return with_struct_fields(
        log, decode_table_map(expr(f"if({where}, table_map, NULL)"))
    )


def wrap_values(events: DataFrame) -> DataFrame:
    """Convert the ``event_rows`` of decoded events to the wrapped format. Requires the layout columns."""
    wrapped_cells = f"transform({images.split_event_cells()}, (cell, n) -> {wrap_cell('cell', 'types[n % column_count]')})"
    keys = """transform(sequence(1, column_count), n -> concat('"COLUMN_', n, '"'))"""
    rows = bind(
        "keys",
        keys,
        images.named_event_rows(bind("types", REAL_TYPES, wrapped_cells), "keys"),
    )
    return with_columns(events, event_rows=f"if({IS_DECODED}, {rows}, NULL)")


def row_events(log: DataFrame, rendering: Rendering = "json") -> DataFrame:
    """Return the row events that decode successfully."""
    return decode_rows(log.where(IS_ROW_EVENT), rendering).where(IS_DECODED)


def table_maps(log: DataFrame) -> DataFrame:
    """Return the table map events with their column layouts."""
    return with_layouts(log.where(is_type(EventType.TABLE_MAP)))


def with_control_fields(log: DataFrame) -> DataFrame:
    """Add the staged control event columns. Each is null for event types it does not apply to."""
    return with_columns(
        log,
        **null_unless_type(EventType.GTID, {"gtid": event_bodies.GTID["gtid"]}),
        **null_unless_type(EventType.COMMIT, event_bodies.COMMIT),
        **null_unless_type(
            EventType.QUERY,
            {
                "default_schema": event_bodies.QUERY["default_schema"],
                "sql_text": event_bodies.SQL_TEXT,
            },
        ),
        **null_unless_type(EventType.ROTATE, event_bodies.ROTATE),
    )


def control_events(log: DataFrame) -> DataFrame:
    """Return transaction start events, commits, rotations, and statements other than BEGIN and XA START."""
    return with_control_fields(log.where(IS_CONTROL_EVENT)).where(
        f"NOT {BEGINS_TRANSACTION}"
    )


def with_fault(decoded_log: DataFrame) -> DataFrame:
    """Set ``fault`` to the reason an event's changes could not all be decoded: corruption or an unsupported format."""
    faults_by_type = comma_join(
        f"{code}, '{fault}'" for code, fault in EventType.UNDECODED.items()
    )
    return with_columns(
        decoded_log,
        fault=f"coalesce(fault, decode_fault, decode(type_code, {faults_by_type}))",
    )


def faults(log: DataFrame) -> DataFrame:
    """Return the rows that have a fault, with their file, offset and the raw bytes needed for a repair."""
    return log.where("fault IS NOT NULL").select(
        *ARCHIVE_EVENT_KEY, "start_position", "type_code", "fault", "body"
    )
