"""Decode one source table's changes into natively typed columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.functions.images import IS_UPDATE
from rowtide.functions.sql import struct
from rowtide.functions.values import DeclaredType, cast_cell
from rowtide.model import ARCHIVE_EVENT_KEY
from rowtide.operators import decoding
from rowtide.operators.changes import explode_cells
from rowtide.operators.documents import decode_json_text


def decode_typed_changes(
    table_log: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Return one row per row image in a table's events, given its column names and declared types in ordinal order.

    This reads the ``log`` rather than rendered images, where a hex-encoded blob is indistinguishable from text.
    """
    rows = explode_cells(decoding.row_events(table_log, "bytes"))
    before_image = struct(side="'before'", image="cells_before")
    main_image = struct(
        side="if(event_type = 'DELETE', 'before', 'after')", image="cells"
    )
    images = rows.selectExpr(
        "*",
        f"inline(if({IS_UPDATE}, array({before_image}, {main_image}), array({main_image})))",
    )

    typed_columns = []
    for index, (name, column_type) in enumerate(column_types.items()):
        declared = DeclaredType.parse(column_type)
        value = expr(cast_cell(f"get(image, {index})", declared, bytes_as_hex=True))
        typed_columns.append(
            (
                decode_json_text(value, compact=True)
                if declared.name == "json"
                else value
            ).alias(name)
        )
    return images.select(
        *ARCHIVE_EVENT_KEY, "event_row_ix", "side", "event_type", *typed_columns
    )
