"""Helpers for building capture table rows and writing them to Parquet."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.sources.catalog import build_catalog
from rowtide.sources.staged import with_derived_columns
from rowtide.sources.tables import SCHEMAS
from tests.brute_force.capture import from_epoch_seconds, format_rows_json
from tests.builders.events import BASE_TIMESTAMP

NOTES_TABLE = "shop", "notes"


def create_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def write_tables(folder, **tables):
    """Write all capture tables to Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def create_table_df(spark, table_name, rows):
    df = spark.createDataFrame(create_arrow_table(table_name, rows))
    return (
        with_derived_columns(df, table_name)
        if table_name in ("row_events", "table_maps", "control_events")
        else df
    )


def build_catalog_rows(table, columns, primary_key=("id",)):
    """Build one catalog row per column. ``columns`` maps column names to declared types."""
    return [
        {
            "event_schema_name": table[0],
            "event_table_name": table[1],
            "column_name": name,
            "column_type": declared_type,
            "is_nullable": "NO" if name in primary_key else "YES",
            "column_key": "PRI" if name in primary_key else "",
            "column_default": [None, "", " a,\\"][ordinal % 3],
            "column_extra": "",
            "ordinal_position": ordinal,
        }
        for ordinal, (name, declared_type) in enumerate(columns.items(), 1)
    ]


def build_notes_catalog(spark, *column_names):
    columns = (
        dict.fromkeys(column_names, "varchar(100)")
        if column_names
        else {"id": "bigint", "note": "varchar(100)"}
    )
    return build_catalog(
        create_table_df(
            spark, "table_columns", build_catalog_rows(NOTES_TABLE, columns)
        )
    )


def staged_event(
    position,
    file=1,
    source_id=1,
    timestamp=BASE_TIMESTAMP,
    delay=1,
    table=None,
    **fields,
):
    return {
        "source_id": source_id,
        "binlog_filename": f"db.a-bin.{file:06d}",
        "start_position": position - 10,
        "binlog_position": position,
        "binlog_timestamp": timestamp,
        "inserted_at": from_epoch_seconds(timestamp) + timedelta(seconds=delay),
        **(
            {
                "event_schema_name": table[0],
                "event_table_name": table[1],
                "table_id": position % 3,
            }
            if table
            else {}
        ),
        **fields,
    }


def staged_map(position, layout, table=NOTES_TABLE, **place):
    layout_fields = dict(
        zip(("column_types", "column_metas", "null_bits"), zip(*layout))
    )
    return staged_event(position, table=table, **layout_fields, **place)


def staged_rows(
    position,
    code,
    rows,
    included=None,
    included_before=None,
    table=NOTES_TABLE,
    **place,
):
    full_mask = [True] * len(rows[0][1])
    masks = {
        "included": included or full_mask,
        "included_before": (included_before or full_mask) if code in (24, 31) else None,
    }
    return staged_event(
        position,
        table=table,
        type_code=code,
        event_rows=format_rows_json(rows),
        **masks,
        **place,
    )
