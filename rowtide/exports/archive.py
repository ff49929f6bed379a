"""Export archived binlog files."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.exports.options import ExportOptions
from rowtide.exports.outputs import (
    FOLDER_COORDINATE,
    MANIFEST,
    SCHEMA_CHANGES,
    STATS,
    ExportRoot,
    ExportRun,
)
from rowtide.exports.selection import (
    BEFORE_STOP,
    IN_RANGE,
    flag_executed,
    is_wanted,
    offers,
    skips_transactions,
    starting_after,
    with_range,
)
from rowtide.exports.writing import Progress, Selection, write_export
from rowtide.frames import aggregate, union_all, with_columns
from rowtide.functions import coordinates
from rowtide.functions.sql import is_type, comma_join
from rowtide.model import FILE_KEY, LAYOUT_COLUMNS, SOURCE_KEY, TABLE_KEY, EventType
from rowtide.operators import decoding, schemas
from rowtide.operators.reports import log_heads
from rowtide.sinks.scratch import materialize, spilled
from rowtide.sources.archive import IS_EVENT, list_log_files, scan_files

_CHANGE_EVENT_TYPES = (EventType.TABLE_MAP, *EventType.ROWS, *EventType.UNDECODED)
_EVENT_END_COORDINATE = coordinates.coordinate("file_seq", "binlog_position")
# Predicates for the record kinds an export needs. Storage is partitioned by kind, so readers can prune the others.
_KIND_FILTERS = {
    "rows": decoding.IS_DECODED,
    "maps": f"""{is_type(EventType.TABLE_MAP)} AND column_types IS NOT NULL
                AND NOT is_executed AND (in_range OR NOT from_now)""",
    "heads": "may_be_head",
    "faults": "fault IS NOT NULL",
}


def export_archive(
    spark: SparkSession,
    log_folder: str,
    catalog: DataFrame,
    output_folder: str,
    options: ExportOptions = ExportOptions(),
    file_registry: DataFrame | None = None,
    resume: bool = False,
    ranges: DataFrame | None = None,
) -> ExportRoot:
    """Export the log files under ``<log_folder>/<source_id>/``, one folder per source, named after its end position.

    Corrupt files, undecodable events and partial JSON updates are quarantined with a warning; any other error is
    raised. Rerunning an export overwrites its output. With ``resume``, each source instead continues from its last
    export in the output folder, including its ids and schema versions. Use ``ranges.resolve_source_ranges`` to build
    per-source start and stop positions. ``file_registry`` is passed to ``list_log_files``.
    """
    root = ExportRoot(spark, output_folder)
    previous_progress = None
    if resume:
        ranges = get_resume_ranges(root, ranges)
        previous_progress = _load_progress(root)
    export_files(
        list_log_files(spark, log_folder, file_registry),
        catalog,
        root.next_run(),
        options,
        ranges,
        previous_progress,
    )
    return root


def export_files(
    files_df: DataFrame,
    catalog: DataFrame,
    run: ExportRun,
    options: ExportOptions = ExportOptions(),
    ranges: DataFrame | None = None,
    previous_progress: Progress | None = None,
    known_faults: DataFrame | None = None,
) -> Progress:
    """Export the given log files, optionally within per-source ``ranges`` or resuming from ``previous_progress``.

    ``known_faults`` are quarantined together with the faults found in the files.
    """
    with spilled(
        _decode(_scan_range(files_df, options, ranges), options, ranges), "kind"
    ) as log_df:
        rows_df, table_maps_df, heads_df, faults_df = (
            log_df.filter(f"kind = '{kind}'") for kind in _KIND_FILTERS
        )
        faults_df = (
            faults_df if known_faults is None else union_all(faults_df, known_faults)
        )
        return write_export(
            Selection(rows_df, table_maps_df, log_heads(heads_df), faults_df),
            catalog,
            run,
            earlier=previous_progress,
        )


def get_resume_ranges(
    root: ExportRoot, base_ranges: DataFrame | None = None
) -> DataFrame:
    """Return each source's ``range_start``: the end position of its existing exports, parsed from the folder names."""
    return starting_after(
        aggregate(root.read(STATS), SOURCE_KEY, ended=f"max({FOLDER_COORDINATE})"),
        base_ranges,
    )


def _load_progress(root: ExportRoot) -> Progress:
    last_ids_df = aggregate(root.read(MANIFEST), SOURCE_KEY, last_id="max(last_seq_id)")
    return Progress(
        last_ids_df,
        materialize(
            schemas.schema_versions(
                schemas.get_initial_table_maps(root.read(SCHEMA_CHANGES))
            )
        ),
    )


def _scan_range(
    files_df: DataFrame, options: ExportOptions, ranges: DataFrame | None
) -> DataFrame:
    """Scan from the beginning of the range's first file to its stop position. Files outside the range aren't opened.

    Reading the file from the beginning resolves an event's schema version even if the range starts between the event
    and its table map.
    """
    files_df = with_columns(
        with_range(files_df, options, ranges),
        file_seq=coordinates.parse_file_number("binlog_filename"),
    )
    files_df = files_df.filter(
        "(file_seq < range_start.file_seq OR file_seq > range_stop.file_seq) IS NOT TRUE"
    )
    needs_all_event_types = (
        options.stop
        or offers(ranges, "range_stop")
        or skips_transactions(options, ranges)
    )
    return scan_files(
        files_df, None if needs_all_event_types else _CHANGE_EVENT_TYPES
    ).filter(BEFORE_STOP)


def _decode(
    log_df: DataFrame, options: ExportOptions, ranges: DataFrame | None
) -> DataFrame:
    """Decode all records the export needs in a single pass and tag them by ``kind``.

    A GTID applies until the next GTID, regardless of the statements in between.
    """
    log_df = with_columns(
        flag_executed(
            decoding.with_control_fields(log_df),
            options,
            ranges,
            deciding=is_type(*EventType.OPENERS),
        ),
        is_wanted=is_wanted(options),
        in_range=IN_RANGE,
        may_be_head=f"{IS_EVENT} AND inner_ix = 0 AND {IN_RANGE} AND (is_last OR {_EVENT_END_COORDINATE} >= range_stop) IS TRUE",
    )
    is_selected = "is_wanted AND in_range AND NOT is_executed"
    log_df = decoding.with_fault(decoding.decode_rows(log_df, where=is_selected))
    log_df = with_columns(
        log_df,
        fault=f"if(in_range AND (fault <> 'partial_update' OR {is_selected}), fault, NULL)",
    )
    if options.wrapped_values:
        log_df = decoding.wrap_values(decoding.with_layouts(log_df, where="is_wanted"))
    else:
        log_df = decoding.with_layouts(
            log_df, where=f"is_wanted AND {is_type(EventType.TABLE_MAP)}"
        )
    kind_exprs = comma_join(
        f"if({predicate}, '{kind}', NULL)" for kind, predicate in _KIND_FILTERS.items()
    )
    return log_df.selectExpr(
        f"explode(array_compact(array({kind_exprs}))) AS kind",
        *FILE_KEY,
        "start_position",
        "binlog_position",
        "inner_ix",
        "binlog_timestamp",
        "inserted_at",
        "type_code",
        *TABLE_KEY,
        "event_type",
        "column_count",
        "event_row_count",
        "event_rows",
        *LAYOUT_COLUMNS,
        "next_filename",
        "next_position",
        "fault",
        "if(fault IS NULL, NULL, body) AS body",
    )
