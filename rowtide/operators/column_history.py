"""Reconstruct historical column names.

The catalog holds only the current schema, so it mislabels values in row images logged before a column was added
mid-table, dropped or renamed. Undoing the logged ALTER statements, newest first, recovers the historical names.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rowtide.frames import (
    aggregate,
    keep_first,
    union_all,
    with_columns,
    with_struct_fields,
)
from rowtide.functions.sql import (
    FRAME_THROUGH_CURRENT_ROW,
    is_type,
    comma_join,
    over,
    struct,
)
from rowtide.functions.statement_text import parse_alter_table
from rowtide.model import LAYOUT_COLUMNS, SOURCE_TABLE_KEY, TABLE_KEY, EventType
from rowtide.operators.ordered import LOG_ORDER
from rowtide.operators.schemas import VERSION_KEY
from rowtide.sinks.scratch import broadcast_if_small, materialize


def build_name_periods(
    versions: DataFrame, control_events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the ``column_names`` effective as of each schema version and ALTER statement, with their ``evidence``.

    The evidence is ``catalog`` if the names match the current catalog and ``ddl`` if they are derived from the source's
    own DDL. If that DDL is missing, or the source has a pending migration, it is ``fleet``: the most common names among
    other versions with an identical layout. Otherwise it is ``unknown`` and the names are null.
    """
    periods = materialize(
        _infer_names_from_catalog(
            _build_schema_timeline(versions, control_events), catalog
        )
    )
    resolved = periods.filter(
        "layout IS NOT NULL AND own_names IS NOT NULL"
    ).withColumnRenamed("own_names", "fleet_names")
    name_counts = aggregate(
        resolved, [*TABLE_KEY, "layout", "fleet_names"], support="count(*)"
    )
    most_common_names = keep_first(
        name_counts, [*TABLE_KEY, "layout"], ["support DESC", "fleet_names"]
    )
    periods = periods.join(
        broadcast_if_small(most_common_names, weight="size(layout)"),
        [*TABLE_KEY, "layout"],
        "left",
    )
    periods = with_columns(
        periods, column_names="coalesce(own_names, fleet_names)"
    ).drop("fleet_names")
    evidence = """CASE WHEN column_names IS NULL THEN 'unknown'
                       WHEN layout IS NOT NULL AND own_names IS NULL THEN 'fleet'
                       WHEN column_names = catalog_names THEN 'catalog' ELSE 'ddl' END"""
    return with_columns(_propagate_renames(periods), evidence=evidence).drop(
        "own_names", "support", "layout", "edits"
    )


def _propagate_renames(periods: DataFrame) -> DataFrame:
    """Add ``version_in_force`` and ``column_types`` to each period.

    As long as no statement adds, drops or moves a column, names are derived by applying renames to that version's names.
    """
    version_struct = struct(
        "schema_version", "column_names", column_types="layout.column_types"
    )
    latest_version = f"last(if(layout IS NULL, NULL, {version_struct}), true) {over(SOURCE_TABLE_KEY, LOG_ORDER.columns, FRAME_THROUGH_CURRENT_ROW)}"
    version_window = over(
        [*SOURCE_TABLE_KEY, "version.schema_version"],
        LOG_ORDER.columns,
        FRAME_THROUGH_CURRENT_ROW,
    )
    periods = with_columns(
        with_columns(periods, version=latest_version),
        edits=f"flatten(collect_list(edits) {version_window})",
    )
    positions_unchanged = (
        "forall(edits, edit -> edit.action NOT IN ('ADD', 'DROP') AND NOT edit.places)"
    )
    apply_rename = "transform(names, name -> if(lower(name) = lower(edit.column), coalesce(edit.new_name, name), name))"
    renamed_columns = (
        f"aggregate(edits, version.column_names, (names, edit) -> {apply_rename})"
    )
    return with_columns(
        periods,
        version_in_force="version.schema_version",
        column_types="version.column_types",
        column_names=f"coalesce(if({positions_unchanged}, {renamed_columns}, NULL), column_names)",
    ).drop("version")


def _build_schema_timeline(versions: DataFrame, control_events: DataFrame) -> DataFrame:
    """Union each table's schema versions (with their ``layout``) and ALTER statements (with their ``edits``)."""
    statements = control_events.filter(
        f"{is_type(EventType.QUERY)} AND sql_text ILIKE '%ALTER%'"
    ).drop(*TABLE_KEY)
    parsed_statements = with_struct_fields(
        statements, parse_alter_table("sql_text", "default_schema")
    )
    return union_all(
        versions.selectExpr(
            *VERSION_KEY,
            *LOG_ORDER.columns,
            f"arrays_zip({comma_join(LAYOUT_COLUMNS)}) AS layout",
        ),
        parsed_statements.filter("size(edits) > 0").select(
            *SOURCE_TABLE_KEY, *LOG_ORDER.columns, "edits"
        ),
    )


def _infer_names_from_catalog(timeline: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``own_names`` to each timeline step by working backward from the catalog through the source's later steps.

    A table has few steps per source, so its history can be collected into one array.
    """

    @arrow_udf("ARRAY<ARRAY<STRING>>")
    def infer_names(catalog_names: pa.Array, histories: pa.Array) -> pa.Array:
        tables = zip(catalog_names.to_pylist(), histories.to_pylist())
        name_histories = [
            list(_iter_names_backward(names or [], history))
            for names, history in tables
        ]
        return pa.array(name_histories, pa.list_(pa.list_(pa.string())))

    step = struct(*LOG_ORDER.columns, "schema_version", "layout", "edits")
    return (
        aggregate(
            timeline,
            SOURCE_TABLE_KEY,
            history=f"sort_array(collect_list({step}), false)",
        )
        .join(
            catalog.withColumnRenamed("column_names", "catalog_names"),
            list(TABLE_KEY),
            "left",
        )
        .withColumn("own_names", infer_names("catalog_names", "history"))
        .selectExpr(
            "* EXCEPT (history, own_names)", "inline(arrays_zip(history, own_names))"
        )
        .selectExpr("* EXCEPT (history)", "history.*")
    )


def build_versions_with_historical_names(periods: DataFrame) -> DataFrame:
    """Return schema versions with historical names instead of catalog names. A rename adds a row for the same version."""
    names = "transform(column_names, (name, n) -> coalesce(name, concat('COLUMN_', n + 1))) AS column_names"
    versioned = periods.filter("version_in_force IS NOT NULL")
    return versioned.selectExpr(
        *SOURCE_TABLE_KEY,
        *LOG_ORDER.columns,
        "version_in_force AS schema_version",
        names,
    )


def get_historical_names(periods: DataFrame) -> DataFrame:
    """Return one row per version and column: its historical name, its current catalog name, and whether they differ."""
    columns = periods.filter("schema_version IS NOT NULL").selectExpr(
        "*", "posexplode(column_types) AS (n, logged_type)"
    )
    return columns.selectExpr(
        *VERSION_KEY,
        "n + 1 AS ordinal_position",
        "get(column_names, n) AS column_name",
        "get(catalog_names, n) AS catalog_name",
        "if(get(column_names, n) IS NULL, NULL, NOT get(column_names, n) <=> get(catalog_names, n)) AS is_misnamed",
        "evidence",
    )


def _iter_names_backward(
    names: list[str], steps: list[dict]
) -> Iterator[list[str] | None]:
    """Yield the column names in effect just after each step, or None if unknown. ``steps`` is ordered newest first."""
    unpositioned, column_specs = [], {}
    for step in steps:
        if step["layout"] is None:
            yield None if unpositioned or not names else names
            for edit in reversed(step["edits"]):
                names, unpositioned = _undo_edit(edit, names, unpositioned)
                if edit["new_name"] in column_specs:
                    column_specs[edit["column"]] = column_specs.pop(edit["new_name"])
        elif names and (
            aligned := _align_names_to_layout(
                names, unpositioned, column_specs, step["layout"]
            )
        ):
            names = aligned
            unpositioned = []
            column_specs = dict(zip(aligned, step["layout"]))
            yield names
        else:
            yield None


def _undo_edit(
    edit: dict, names: list[str], unpositioned: list[str]
) -> tuple[list[str], list[str]]:
    """Return the columns before an edit as two lists: those in a known order and those whose position is unknown."""
    old_name = edit["column"]
    new_name = (edit["new_name"] or edit["column"]).casefold()

    def remove_column(columns: list[str]) -> list[str]:
        return [name for name in columns if name is None or name.casefold() != new_name]

    def revert_rename(columns: list[str]) -> list[str]:
        return [
            old_name if name and name.casefold() == new_name else name
            for name in columns
        ]

    if edit["action"] == "ADD":
        return remove_column(names), remove_column(unpositioned)
    if edit["action"] == "DROP":
        return names, [*unpositioned, old_name]
    if edit["places"]:
        return remove_column(names), [*remove_column(unpositioned), old_name]
    return (
        (revert_rename(names), revert_rename(unpositioned))
        if edit["new_name"]
        else (names, unpositioned)
    )


def _align_names_to_layout(
    names: list[str],
    unpositioned: list[str],
    column_specs: dict[str, dict],
    layout: list[dict],
) -> list[str] | None:
    """Align names to a layout by column spec (type, metadata, nullability), filling gaps with unpositioned columns.

    Returns None unless the column counts match and aligning from either end gives the same result. If several columns
    are unpositioned, their names are None because their order is unknown.
    """
    if len(names) + len(unpositioned) != len(layout):
        return None

    def align(ordered_names: list[str], ordered_layout: list[dict]) -> list[str]:
        remaining, result = list(ordered_names), []
        for spec in ordered_layout:
            is_match = remaining and (
                column_specs.get(remaining[0]) == spec
                or len(remaining) + len(result) == len(layout)
            )
            result.append(
                remaining.pop(0)
                if is_match
                else unpositioned[0] if len(unpositioned) == 1 else None
            )
        return result

    left_aligned = align(names, layout)
    return (
        left_aligned if left_aligned == align(names[::-1], layout[::-1])[::-1] else None
    )
