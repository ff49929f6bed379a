"""Schema versions: when each table's layout changed on each source, how, and why."""

from pyspark.sql import DataFrame

from rowtide.frames import aggregate, keep_first, with_columns
from rowtide.functions import layouts
from rowtide.functions.coordinates import parse_file_number
from rowtide.functions.sql import is_type, over, struct
from rowtide.model import (
    LAYOUT_COLUMNS,
    SOURCE_KEY,
    SOURCE_TABLE_KEY,
    TABLE_KEY,
    EventType,
)
from rowtide.operators.ordered import (
    LOG_ORDER,
    Ordering,
    as_of_join,
    flag_block_boundaries,
)
from rowtide.sinks.scratch import broadcast_if_small, materialize

VERSION_KEY = (*SOURCE_TABLE_KEY, "schema_version")

_TABLE_HISTORY_WINDOW = over(SOURCE_TABLE_KEY, LOG_ORDER.columns)


def schema_versions(table_maps: DataFrame, ordering: Ordering = LOG_ORDER) -> DataFrame:
    """Return the table maps that start a schema version: a table's first on a source, and each that changes its layout.

    The ``schema_version`` label is that map's ``<file>.<position>``. Reverting to an earlier layout starts a new
    version; a new table id alone does not. ``id`` numbers versions per source and ``version_no`` per table.
    ``previous_map`` is the position of the last map with the old layout. Duplicate maps keep their first delivery.

    Maps with an unchanged layout are first dropped within each file, so windows over a whole table or source process
    at most two maps per file and one per schema change.
    """
    maps = keep_first(
        _prune_redundant_maps(table_maps, ordering),
        [*SOURCE_KEY, *ordering.columns],
        ["inserted_at"],
    )
    layout = struct(*LAYOUT_COLUMNS)
    file_window = ordering.in_block(SOURCE_TABLE_KEY)
    table_window = over(SOURCE_TABLE_KEY, ordering.columns)
    flagged = flag_block_boundaries(
        maps,
        SOURCE_TABLE_KEY,
        ordering,
        previous_map=f"lag({ordering.place}) {file_window}",
        is_repeat=f"lag({layout}) {file_window} = {layout}",
    )
    candidates = with_columns(
        flagged.filter("opens_block OR closes_block OR NOT is_repeat"),
        previous_map=f"coalesce(previous_map, lag({ordering.place}) {table_window})",
        is_repeat=f"coalesce(is_repeat, lag({layout}) {table_window} <=> {layout})",
    )
    versions = with_columns(
        candidates.filter("NOT is_repeat").drop(
            "opens_block", "closes_block", "is_repeat"
        ),
        schema_version="concat(binlog_filename, '.', binlog_position)",
        version_no=f"row_number() {table_window}",
    )
    return with_columns(
        versions,
        id=f"CAST(row_number() {over(SOURCE_KEY, ordering.columns)} AS BIGINT)",
    )


def _prune_redundant_maps(table_maps: DataFrame, ordering: Ordering) -> DataFrame:
    """Keep only the maps at each layout's first and last position, so that most maps are never sorted.

    A table whose layouts interleave keeps all its maps.
    """
    position = ordering.rough_place
    ranges = aggregate(
        table_maps,
        [*SOURCE_TABLE_KEY, *LAYOUT_COLUMNS],
        begins=f"min({position})",
        ends=f"max({position})",
    )
    table_bounds = aggregate(
        ranges,
        SOURCE_TABLE_KEY,
        begins="sort_array(collect_list(begins))",
        ends="sort_array(collect_list(ends))",
    )
    table_bounds = table_bounds.selectExpr(
        *SOURCE_TABLE_KEY,
        "concat(begins, ends) AS turning_points",
        "size(filter(ends, (ending, n) -> ending >= get(begins, n + 1))) > 0 AS alternates",
    )
    return (
        table_maps.join(
            broadcast_if_small(table_bounds, weight="size(turning_points)"),
            list(SOURCE_TABLE_KEY),
        )
        .filter(f"alternates OR array_contains(turning_points, {position})")
        .drop("turning_points", "alternates")
    )


def with_catalog(
    versions: DataFrame, catalog: DataFrame | None, how: str = "left"
) -> DataFrame:
    """Join each version to its catalog entry. The catalog may also be keyed by source.

    Pass ``None`` if the versions already include their catalog entries.
    """
    if catalog is None:
        return versions
    return versions.join(
        catalog, [column for column in VERSION_KEY if column in catalog.columns], how
    )


def attach_versions(
    events: DataFrame, versions: DataFrame, *value_exprs: str
) -> DataFrame:
    """Add the ``schema_version`` and any ``value_exprs`` of the table's latest earlier version to each event."""
    version_lookup = versions.selectExpr(*VERSION_KEY, *LOG_ORDER.columns, *value_exprs)
    return as_of_join(events, version_lookup, SOURCE_TABLE_KEY, LOG_ORDER)


def build_schema_history(
    versions: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Format the versions for export, with the layout and catalog entry as JSON strings."""
    return with_catalog(versions, catalog).selectExpr(
        "source_id",
        "id",
        *TABLE_KEY,
        "schema_version",
        "binlog_timestamp",
        "to_json(column_types) AS column_types",
        "to_json(column_metas) AS column_meta",
        "to_json(null_bits) AS null_bits",
        "table_info",
        "inserted_at AS created_at",
    )


def get_initial_table_maps(history: DataFrame) -> DataFrame:
    """Reconstruct the table map that started each version from the output of ``build_schema_history``.

    A version label doesn't record the map's position within a compressed transaction, so the maps are ordered before
    all inner events.
    """
    filename, position = (
        f"regexp_extract(schema_version, '(.*)[.]([0-9]+)$', {group})"
        for group in (1, 2)
    )
    return history.selectExpr(
        *SOURCE_TABLE_KEY,
        f"{filename} AS binlog_filename",
        f"{parse_file_number(filename)} AS file_seq",
        f"CAST({position} AS BIGINT) AS binlog_position",
        f"CAST(id - {2**31} AS INT) AS inner_ix",
        "binlog_timestamp",
        "created_at AS inserted_at",
        "from_json(column_types, 'ARRAY<INT>') AS column_types",
        "from_json(column_meta, 'ARRAY<INT>') AS column_metas",
        "from_json(null_bits, 'ARRAY<BOOLEAN>') AS null_bits",
        "table_info",
    )


def format_catalog_entries(catalog: DataFrame) -> DataFrame:
    """Return each catalog table's column count, with its primary key and columns as JSON strings."""
    return catalog.selectExpr(
        *TABLE_KEY,
        "size(column_names) AS column_count",
        "to_json(key_names) AS primary_key",
        "table_info",
    )


def build_column_maps(versions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a JSON mapping from positional keys to column names for each version of a table in the catalog."""
    positional_keys = "transform(column_names, (_, n) -> concat('COLUMN_', n + 1))"
    return with_catalog(versions, catalog, "inner").selectExpr(
        *VERSION_KEY,
        "size(column_names) AS column_count",
        f"to_json(map_from_arrays({positional_keys}, column_names)) AS column_name_map",
    )


def explode_column_layouts(versions: DataFrame) -> DataFrame:
    """Return one row per version and column, with its real type, size and nullability."""
    columns = versions.selectExpr(
        *VERSION_KEY,
        f"posexplode(arrays_zip({', '.join(LAYOUT_COLUMNS)})) AS (n, logged)",
    )
    type_code = "logged.column_types"
    meta = "logged.column_metas"
    return columns.selectExpr(
        *VERSION_KEY,
        "n + 1 AS ordinal_position",
        f"{type_code} AS logged_type",
        f"{layouts.real_type(type_code, meta)} AS real_type",
        f"{layouts.byte_length(type_code, meta)} AS byte_length",
        f"{layouts.precision(type_code, meta)} AS type_precision",
        f"{layouts.scale(type_code, meta)} AS type_scale",
        "logged.null_bits AS is_nullable",
    )


def diff_schema_versions(versions: DataFrame) -> DataFrame:
    """Return the column positions at which each version differs from the table's previous version."""
    layout = f"arrays_zip({', '.join(LAYOUT_COLUMNS)})"
    pairs = versions.selectExpr(
        *VERSION_KEY,
        f"lag(schema_version) {_TABLE_HISTORY_WINDOW} AS previous_version",
        f"lag({layout}) {_TABLE_HISTORY_WINDOW} AS old",
        f"{layout} AS new",
    ).filter("previous_version IS NOT NULL")
    columns = pairs.selectExpr(
        *VERSION_KEY,
        "previous_version",
        "posexplode(arrays_zip(old, new)) AS (n, side)",
    )
    attributes = zip(("type", "meta", "nullable"), LAYOUT_COLUMNS)
    return columns.filter("NOT side.old <=> side.new").selectExpr(
        *VERSION_KEY,
        "previous_version",
        "n + 1 AS ordinal_position",
        "if(side.old IS NULL, 'added', if(side.new IS NULL, 'dropped', 'changed')) AS change_kind",
        *(
            f"side.{side}.{field} AS {side}_{attribute}"
            for attribute, field in attributes
            for side in ("old", "new")
        ),
    )


def with_change_counts(versions: DataFrame, row_events: DataFrame) -> DataFrame:
    """Add the ``event_count`` and ``row_count`` of the changes made under each version."""
    change_counts = aggregate(
        attach_versions(row_events, versions),
        VERSION_KEY,
        event_count="count(*)",
        row_count="sum(event_row_count)",
    )
    return versions.join(change_counts, list(VERSION_KEY), "left").fillna(
        0, ["event_count", "row_count"]
    )


def compute_version_ranges(versions: DataFrame, row_events: DataFrame) -> DataFrame:
    """Return the log range in which each version is valid, with its event and row counts."""
    return with_change_counts(versions, row_events).selectExpr(
        *VERSION_KEY,
        "version_no",
        "binlog_filename AS from_filename",
        "binlog_position AS from_position",
        f"lead(binlog_filename) {_TABLE_HISTORY_WINDOW} AS to_filename",
        f"lead(binlog_position) {_TABLE_HISTORY_WINDOW} AS to_position",
        "event_count",
        "row_count",
    )


def detect_catalog_drift(
    versions: DataFrame, row_events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Report how each version differs from the current catalog, and how many events may get wrong column names."""
    mismatches = "filter(zip_with(null_bits, declared_nullable, (logged, declared) -> logged <> declared), differs -> differs)"
    compared = with_catalog(
        with_change_counts(versions, row_events), catalog
    ).selectExpr(
        *VERSION_KEY,
        "size(column_types) AS logged_columns",
        "coalesce(array_size(column_names), 0) AS catalog_columns",
        f"coalesce(array_size({mismatches}), 0) AS nullability_mismatches",
        "event_count",
    )
    status = """CASE WHEN catalog_columns = 0 THEN 'no_catalog'
                     WHEN catalog_columns > logged_columns THEN 'catalog_wider'
                     WHEN catalog_columns < logged_columns THEN 'catalog_narrower'
                     WHEN nullability_mismatches > 0 THEN 'nullability' ELSE 'ok' END"""
    return compared.selectExpr(
        "* EXCEPT (event_count)", f"{status} AS status", "event_count"
    )


def detect_fleet_layout_drift(table_maps: DataFrame) -> DataFrame:
    """Report whether each source's current table layout is the most common one. The input may contain duplicates."""
    current = keep_first(
        table_maps,
        SOURCE_TABLE_KEY,
        [*(f"{column} DESC" for column in LOG_ORDER.columns), "inserted_at"],
    )
    current = materialize(
        current.selectExpr(*SOURCE_TABLE_KEY, f"{struct(*LAYOUT_COLUMNS)} AS layout")
    )
    variants = with_columns(
        aggregate(
            current,
            [*TABLE_KEY, "layout"],
            sources_alike="count(*)",
            first_source="min(source_id)",
        ),
        source_count=f"sum(sources_alike) {over(TABLE_KEY)}",
        is_prevailing=f"row_number() {over(TABLE_KEY, ['sources_alike DESC', 'first_source'])} = 1",
    )
    with_counts = current.join(
        broadcast_if_small(variants, weight="size(layout.column_types)"),
        [*TABLE_KEY, "layout"],
    )
    return with_counts.selectExpr(
        *SOURCE_TABLE_KEY,
        "size(layout.column_types) AS column_count",
        "source_count",
        "sources_alike",
        "is_prevailing",
    )


def match_alter_statements(versions: DataFrame, control_events: DataFrame) -> DataFrame:
    """Match each layout change to the last ALTER TABLE that references the table between its old and new table maps."""
    alter_events = control_events.filter(
        f"{is_type(EventType.QUERY)} AND sql_text ILIKE '%ALTER TABLE%'"
    )
    # Use backtick-quoted names as a join key, so a statement isn't compared with every table in its source.
    tokens = with_columns(
        alter_events, quoted="explode(array_distinct(split(sql_text, '`')))"
    )
    changed_tables = versions.filter("version_no = 2").selectExpr(
        *SOURCE_TABLE_KEY, "substring_index(event_table_name, '`', 1) AS quoted"
    )
    names_match = """contains(sql_text, concat('`', event_schema_name, '`.`', event_table_name, '`'))
                     OR default_schema = event_schema_name AND contains(sql_text, concat('`', event_table_name, '`'))"""
    matches = tokens.join(changed_tables, ["source_id", "quoted"]).filter(names_match)
    ddl = struct(
        ddl_filename="binlog_filename",
        ddl_position="binlog_position",
        sql_text="sql_text",
    )
    ddl_lookup = matches.selectExpr(
        *SOURCE_TABLE_KEY,
        *LOG_ORDER.columns,
        f"{ddl} AS ddl",
        f"{LOG_ORDER.place} AS ddl_place",
    )
    changes = as_of_join(
        versions.filter("version_no > 1"), ddl_lookup, SOURCE_TABLE_KEY, LOG_ORDER
    )
    return with_columns(changes, ddl="if(ddl_place > previous_map, ddl, NULL)").select(
        *VERSION_KEY, "ddl.*"
    )
