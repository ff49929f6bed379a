"""Hand-verified test cases for exploding row events, filtering them and resolving their column names."""

import pytest

from rowtide.operators import changes, schemas
from rowtide.sources.catalog import build_catalog, from_information_schema
from tests.builders import events
from tests.builders.events import BIGINT, VARCHAR, build_binlog_file
from tests.builders.odd_capture import JSON_DOCUMENTS, TEXT_VALUES
from tests.builders.tables import create_table_df, staged_map, staged_rows
from tests.comparing import assert_rows, collect_rows


def test_explode_preserves_values_that_resemble_row_image_syntax(spark):
    images = [
        [left, right]
        for left in JSON_DOCUMENTS + TEXT_VALUES
        for right in JSON_DOCUMENTS
    ]
    inserts = [(None, cells) for cells in images]
    updates = list(zip(images, reversed(images)))
    row_events_df = create_table_df(
        spark,
        "row_events",
        [staged_rows(10, 30, inserts), staged_rows(20, 31, updates)],
    )
    assert (
        collect_rows(changes.explode_cells(row_events_df), "cells_before", "cells")
        == inserts + updates
    )
    nested_df = changes.nest_rows(
        changes.explode_rows(row_events_df), ["binlog_position"]
    )
    assert_rows(
        nested_df,
        collect_rows(row_events_df, "binlog_position", "event_row_count", "event_rows"),
    )


def test_explode_cells_handles_very_large_event_with_json_values(spark):
    rows = [
        (
            None,
            [
                str(n),
                JSON_DOCUMENTS[n % len(JSON_DOCUMENTS)],
                '"' + "\\\\" * (n == 7) * 100_000 + '"',
            ],
        )
        for n in range(30_000)
    ]
    row_events_df = create_table_df(spark, "row_events", [staged_rows(10, 30, rows)])
    assert (
        collect_rows(changes.explode_cells(row_events_df), "cells_before", "cells")
        == rows
    )


def test_nullability_change_creates_schema_version_and_files_sort_numerically(spark):
    not_null_columns = [BIGINT, (15, 400, False)]
    table_maps = [
        staged_map(10, [BIGINT, VARCHAR], file=999_999),
        staged_map(20, [BIGINT, VARCHAR], file=999_999),
    ]
    table_maps += [
        staged_map(5, not_null_columns, file=1_000_000),
        staged_map(5, [BIGINT, VARCHAR], file=1_000_001),
    ]
    versions_df = schemas.schema_versions(
        create_table_df(spark, "table_maps", table_maps)
    ).select("version_no", "schema_version")
    assert_rows(
        versions_df,
        [
            (1, "db.a-bin.999999.10"),
            (2, "db.a-bin.1000000.5"),
            (3, "db.a-bin.1000001.5"),
        ],
    )


def test_builds_catalog_from_information_schema(spark):
    field_names = """TABLE_SCHEMA TABLE_NAME COLUMN_NAME COLUMN_TYPE IS_NULLABLE COLUMN_KEY COLUMN_DEFAULT EXTRA
               ORDINAL_POSITION""".split()
    columns = [
        (
            "shop",
            "notes",
            f"c{n}",
            "int",
            "NO",
            "PRI" if n in (2, 10) else "",
            "0",
            "",
            n,
        )
        for n in range(11, 0, -1)
    ]
    catalog_df = build_catalog(
        from_information_schema(spark.createDataFrame(columns, field_names))
    )
    assert collect_rows(catalog_df, "column_names", "key_ordinals") == [
        ([f"c{n}" for n in range(1, 12)], [2, 10])
    ]
