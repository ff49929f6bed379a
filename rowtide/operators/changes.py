"""Row-level and column-level transformations of row events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowtide.frames import aggregate, with_columns, with_struct_fields
from rowtide.functions import images
from rowtide.functions.images import IMAGES_PER_ROW, IS_UPDATE, positional_image
from rowtide.functions.sql import bind, is_type, struct
from rowtide.model import EVENT_KEY, SOURCE_KEY, TABLE_KEY, EventType
from rowtide.operators.ordered import LOG_ORDER, with_running_total


def explode_cells(row_events: DataFrame) -> DataFrame:
    """Explode events into one row per changed row, with ``event_row_ix``, ``cells`` and, for updates, ``cells_before``."""
    return row_events.selectExpr(
        "* EXCEPT (event_rows)", f"inline({images.split_event_rows()})"
    )


def explode_rows(row_events: DataFrame) -> DataFrame:
    """Explode events into one row per changed row, with JSON row images. Inserts and deletes have only ``event_row``."""
    row = struct(
        event_row_ix="r",
        event_row_before=f"if({IS_UPDATE}, texts[2 * r - 2], NULL)",
        event_row=f"texts[{IMAGES_PER_ROW} * r - 1]",
    )
    rows = bind(
        "texts",
        images.split_event_images(),
        f"transform(sequence(1, event_row_count), r -> {row})",
    )
    return row_events.selectExpr("* EXCEPT (event_rows)", f"inline({rows})")


def nest_rows(rows: DataFrame, event_columns: Sequence[str]) -> DataFrame:
    """Collect rows, possibly filtered or modified, into one JSON array per event. The inverse of ``explode_rows``."""
    row_json = (
        f"coalesce({images.update_pair('event_row_before', 'event_row')}, event_row)"
    )
    sorted_rows = (
        f"sort_array(collect_list({struct('event_row_ix', text=row_json)})).text"
    )
    return aggregate(
        rows,
        event_columns,
        event_row_count="CAST(count(*) AS INT)",
        event_rows=images.json_array(sorted_rows),
    )


def build_replay_rows(row_events: DataFrame) -> DataFrame:
    """Return the changed rows, numbered per source in log order by ``replay_ix``."""
    events_with_totals = with_running_total(
        row_events, SOURCE_KEY, LOG_ORDER, "rows_so_far", "event_row_count"
    )
    return explode_rows(events_with_totals).selectExpr(
        "source_id",
        "rows_so_far - event_row_count + event_row_ix AS replay_ix",
        "binlog_filename",
        "binlog_position",
        "event_row_ix",
        *TABLE_KEY,
        "event_type",
        "event_row_before",
        "event_row",
    )


def build_undo_rows(row_events: DataFrame) -> DataFrame:
    """Return the inverse of each row change, numbered newest first, with the row to match and the row to restore.

    ``is_lossless`` is false when the log doesn't contain every value that the change overwrote or deleted.
    """
    events_with_totals = with_running_total(
        row_events, SOURCE_KEY, LOG_ORDER.reversed(), "rows_so_far", "event_row_count"
    )
    old_values_logged = "array_min(transform(included, (logged, n) -> NOT logged OR get(included_before, n) IS TRUE))"
    return explode_cells(events_with_totals).selectExpr(
        "source_id",
        "rows_so_far - event_row_ix + 1 AS undo_ix",
        "binlog_filename",
        "binlog_position",
        "event_row_ix",
        *TABLE_KEY,
        "CASE event_type WHEN 'INSERT' THEN 'DELETE' WHEN 'DELETE' THEN 'INSERT' ELSE 'UPDATE' END AS undo_type",
        f"if(event_type = 'DELETE', NULL, {positional_image(images.latest_logged_values())}) AS match_row",
        f"""{positional_image("if(event_type = 'DELETE', cells, cells_before)")} AS restore_row""",
        f"""CASE event_type WHEN 'INSERT' THEN true WHEN 'DELETE' THEN array_min(included)
                            ELSE {old_values_logged} END AS is_lossless""",
    )


def drop_noop_updates(row_events: DataFrame) -> DataFrame:
    """Drop no-op update pairs and any events left empty as a result. Does not shuffle."""
    has_changes = (
        f"size({images.changed_ordinals('pair.cells_before', 'pair.cells')}) > 0"
    )
    events = with_struct_fields(
        row_events,
        struct(
            kept=f"if({IS_UPDATE}, filter({images.split_event_rows()}, pair -> {has_changes}), NULL)"
        ),
    )
    events = with_columns(
        events, dropped_rows="coalesce(event_row_count - array_size(kept), 0)"
    )
    pair_json = images.update_pair(
        positional_image("pair.cells_before"), positional_image("pair.cells")
    )
    return events.filter("dropped_rows < event_row_count").selectExpr(
        *EVENT_KEY,
        *TABLE_KEY,
        "event_type",
        "event_row_count - dropped_rows AS event_row_count",
        "dropped_rows",
        f"if(dropped_rows = 0, event_rows, {images.json_array(f'transform(kept, pair -> {pair_json})')}) AS event_rows",
    )


def _explode_column_names(catalog: DataFrame) -> DataFrame:
    names = f"transform(column_names, (name, n) -> {struct(ordinal_position='n + 1', column_name='name')})"
    return catalog.selectExpr(*TABLE_KEY, f"inline({names})")


def extract_column_changes(row_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return an audit trail of updates: one row per changed column, with its old and new values as JSON."""
    updates = row_events.filter(is_type(*EventType.UPDATES)).join(
        catalog.select(*TABLE_KEY, "key_ordinals"), list(TABLE_KEY), "left"
    )
    change = struct(
        ordinal_position="n",
        old_value="if(get(included_before, n - 1), cells_before[n - 1], NULL)",
        new_value="cells[n - 1]",
    )
    updated_rows = with_columns(
        explode_cells(updates), row_key=images.row_key("cells_before")
    )
    changes = updated_rows.selectExpr(
        "*",
        f"inline(transform({images.changed_ordinals('cells_before', 'cells')}, n -> {change}))",
    )
    return changes.join(
        _explode_column_names(catalog), [*TABLE_KEY, "ordinal_position"], "left"
    ).selectExpr(
        *EVENT_KEY,
        "event_row_ix",
        "ordinal_position",
        *TABLE_KEY,
        "row_key",
        "coalesce(column_name, concat('COLUMN_', ordinal_position)) AS column_name",
        "old_value",
        "new_value",
    )


def profile_columns(row_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Profile inserted and updated values per table and column: total, null and distinct counts, and maximum size."""
    rows = explode_cells(
        row_events.filter(is_type(*EventType.INSERTS, *EventType.UPDATES))
    )
    cells = rows.selectExpr(
        *TABLE_KEY,
        f"posexplode({images.mask_unlogged_cells('cells', 'included')}) AS (n, cell)",
    )
    value_counts = aggregate(
        cells.filter("cell IS NOT NULL"), [*TABLE_KEY, "n", "cell"], uses="count(*)"
    )
    metrics = {
        "value_count": "sum(uses)",
        "null_count": "sum(if(cell = 'null', uses, 0))",
        "distinct_count": "count_if(cell <> 'null')",
        "max_bytes": "CAST(max(octet_length(nullif(cell, 'null'))) AS BIGINT)",
    }
    column_key = [*TABLE_KEY, "ordinal_position"]
    profile = aggregate(
        with_columns(value_counts, ordinal_position="n + 1"), column_key, **metrics
    )
    return profile.join(_explode_column_names(catalog), column_key, "left").select(
        *column_key, "column_name", *metrics
    )
