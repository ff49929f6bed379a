"""Validate export run settings in bulk and find the events that each run selects."""

from pyspark.sql import DataFrame

from rowtide.frames import aggregate, with_columns, with_struct_fields
from rowtide.functions import coordinates, gtid
from rowtide.functions.event_bodies import TYPE_NAME
from rowtide.functions.sql import (
    FRAME_THROUGH_CURRENT_ROW,
    comma_join,
    string_literal,
    over,
    struct,
)
from rowtide.model import EVENT_KEY, EVENT_TYPE_NAMES, SOURCE_KEY
from rowtide.operators.filters import is_denied, list_items
from rowtide.operators.ordered import LOG_ORDER, Ordering, as_of_join, with_row_number
from rowtide.operators.replicas import has_executed
from rowtide.sinks.scratch import broadcast_if_small, materialize

_MAX_FILE_SEQ = 2**63 - 1
# The range join between runs and events bins each file into pages of 2^14 bytes.
_PAGE_BITS = 14
_PAGE_EXPR = f"shiftright(start_position, {_PAGE_BITS})"
_RANGE_COLUMNS = ("run_id", "source_id", "range_start", "range_stop")


def validate_runs(runs: DataFrame) -> DataFrame:
    """Parse each run's settings. ``status`` is the first that applies of bad_range, bad_types, bad_gtid_set and ok."""
    settings = struct(
        range_start=coordinates.bound("from_file", "greatest(from_position, 0)"),
        range_stop=coordinates.parse_bound("stop_at"),
        denied_databases=list_items("excluded_dbs"),
        denied_objects=list_items("excluded_objects"),
        allowed_types=list_items("lower(include_event_types)"),
        resumes_by_gtid="coalesce(gtid_set, '') <> ''",
        executed=gtid.parse_set("coalesce(gtid_set, '')"),
    )
    known_types = f"array({comma_join(string_literal(name.lower()) for name in EVENT_TYPE_NAMES.values())})"
    status = f"""CASE WHEN NOT {coordinates.is_unset_or_matches("from_file", coordinates.FILE_PATTERN)}
                        OR NOT {coordinates.is_unset_or_matches("stop_at", coordinates.COORDINATE_PATTERN)}
                          THEN 'bad_range'
                      WHEN size(array_except(allowed_types, {known_types})) > 0 THEN 'bad_types'
                      WHEN executed IS NULL THEN 'bad_gtid_set' ELSE 'ok' END"""
    return with_columns(with_struct_fields(runs, settings), status=status)


def join_events_in_range(
    runs: DataFrame, events: DataFrame, run_pages: DataFrame | None = None
) -> DataFrame:
    """Join each validated run to the events from its source that fall within its range.

    Runs are matched to files first, and then to the events on the pages that they overlap. This way no join key covers
    a whole source, and a short run isn't compared with every event in a large file.

    To reuse ``run_pages`` across several tables, call ``find_candidate_pages`` with these runs and all their events.
    """
    run_pages = find_candidate_pages(runs, events) if run_pages is None else run_pages
    # The pages are much smaller than the events, so a shuffle hash join lets the events stream without a sort.
    return (
        with_columns(events, page=_PAGE_EXPR)
        .join(run_pages.hint("shuffle_hash"), ["source_id", "file_seq", "page"])
        .filter(coordinates.starts_between("range_start", "range_stop"))
        .drop("page")
    )


def find_candidate_pages(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per validated run and file ``page`` that may contain events in the run's range.

    To find its files, each run joins to at most two aligned buckets of files, each wide enough for its file range.
    """
    file_key = ["source_id", "file_seq"]
    paged_events = with_columns(events, page=_PAGE_EXPR)
    extents = materialize(
        aggregate(
            paged_events,
            file_key,
            low="min(page)",
            high="max(page)",
            pages="collect_set(page)",
        )
    )
    ranges = with_columns(
        runs,
        first_file="coalesce(range_start.file_seq, 0)",
        last_file=f"coalesce(range_stop.file_seq, {_MAX_FILE_SEQ})",
    )
    ranges = with_columns(
        ranges.filter("first_file <= last_file"),
        bits="length(bin(last_file - first_file))",
    )
    run_buckets = with_columns(
        ranges,
        file_group="explode(sequence(shiftright(first_file, bits), shiftright(last_file, bits)))",
    )
    files = with_columns(extents.select(*file_key), bits="explode(sequence(1, 63))")
    run_files = with_columns(files, file_group="shiftright(file_seq, bits)").join(
        run_buckets, ["source_id", "bits", "file_group"]
    )
    run_files = run_files.filter("file_seq BETWEEN first_file AND last_file").select(
        *runs.columns, "file_seq"
    )
    start, stop = (
        f"if({bound}.file_seq = file_seq, shiftright({bound}.position, {_PAGE_BITS}), NULL)"
        for bound in ("range_start", "range_stop")
    )
    overlaps = with_columns(
        run_files.join(extents, file_key),
        low=f"greatest(low, {start})",
        high=f"least(high, {stop})",
    )
    # When events are sparse, there are fewer non-empty pages than pages in range.
    pages = "explode(if(high - low < size(pages), sequence(low, high), pages))"
    return with_columns(overlaps.filter("low <= high"), page=pages).select(
        *runs.columns, "file_seq", "page"
    )


def extract_run_ranges(runs: DataFrame, row_events: DataFrame) -> DataFrame:
    """Return the events in each run with a valid range, numbered from 1. Filter lists and GTID sets are ignored."""
    selected = join_events_in_range(
        runs.filter("status <> 'bad_range'").select(*_RANGE_COLUMNS), row_events
    )
    return with_row_number(selected, ["source_id", "run_id"], LOG_ORDER, "id").select(
        "run_id", "id", *EVENT_KEY
    )


def select_run_events(runs: DataFrame, transaction_events: DataFrame) -> DataFrame:
    """Return the row events that each valid run selects. Events need a ``gtid``. A GTID set overrides the start."""
    valid_runs = with_columns(
        runs.filter("status = 'ok'"),
        range_start="if(resumes_by_gtid, NULL, range_start)",
    )
    filter_columns = ("allowed_types", "denied_databases", "denied_objects", "executed")
    weight = " + ".join(f"size({name})" for name in filter_columns)
    filters = broadcast_if_small(
        valid_runs.select("run_id", "resumes_by_gtid", *filter_columns), weight=weight
    )
    return (
        join_events_in_range(valid_runs.select(*_RANGE_COLUMNS), transaction_events)
        .join(filters, "run_id")
        .filter(
            f"""(size(allowed_types) = 0 OR array_contains(allowed_types, lower({TYPE_NAME})))
            AND NOT ({is_denied("denied_databases", "denied_objects")})
            AND NOT (resumes_by_gtid AND {has_executed("executed")})"""
        )
    )


def summarize_runs(runs: DataFrame, selected_events: DataFrame) -> DataFrame:
    """Return each run's status, event and row counts, and last coordinate. Counts are null for invalid runs."""
    last = f"max({struct(*LOG_ORDER.columns, 'binlog_filename')})"
    totals = aggregate(
        selected_events,
        ["run_id"],
        events="count(*)",
        changed_rows="sum(event_row_count)",
        last_event=last,
    )
    return runs.join(totals, "run_id", "left").selectExpr(
        "run_id",
        "status",
        "if(status = 'ok', coalesce(events, 0), NULL) AS event_count",
        "if(status = 'ok', coalesce(changed_rows, 0), NULL) AS row_count",
        "last_event.binlog_filename AS last_filename",
        "last_event.binlog_position AS last_position",
    )


def compute_run_coverage(runs: DataFrame, row_events: DataFrame) -> DataFrame:
    """Return the maximal ranges of each source's row events covered by the same number of coordinate-bounded runs.

    Run boundaries split the log into segments, and events are only aggregated per segment. Windows partitioned by
    source therefore process just one row per boundary.
    """
    start_order = Ordering("file_seq", ("start_position",))
    bounded_runs = runs.filter("status <> 'bad_range' AND NOT resumes_by_gtid")
    bounded_runs = with_columns(
        bounded_runs,
        range_start=f"coalesce(range_start, {coordinates.coordinate('0', '0')})",
    )
    deltas = f"array({struct(bound='range_start', step='1')}, {struct(bound='range_stop', step='-1')})"
    bounds = bounded_runs.filter("(range_stop <= range_start) IS NOT TRUE").selectExpr(
        "source_id", f"inline({deltas})"
    )
    # A boundary applies to an event that starts exactly on it, so shift it one byte earlier for the as-of join.
    run_counts = aggregate(
        bounds.filter("bound IS NOT NULL"), ["source_id", "bound"], step="sum(step)"
    ).selectExpr(
        "source_id",
        "bound.file_seq",
        "bound.position - 1 AS start_position",
        "bound",
        f"sum(step) {over(SOURCE_KEY, ['bound'], FRAME_THROUGH_CURRENT_ROW)} AS run_count",
    )
    position = struct(*LOG_ORDER.columns, "binlog_filename")
    covered = with_columns(
        as_of_join(row_events, run_counts, SOURCE_KEY, start_order),
        run_count="coalesce(run_count, 0)",
    )
    segments = aggregate(
        covered,
        ["source_id", "bound", "run_count"],
        head=f"min({position})",
        tail=f"max({position})",
        events="count(*)",
    )

    segments = with_columns(
        segments,
        is_change=f"NOT run_count <=> lag(run_count) {over(SOURCE_KEY, ['bound'])}",
    )
    segments = with_columns(
        segments,
        stretch=f"count_if(is_change) {over(SOURCE_KEY, ['bound'], FRAME_THROUGH_CURRENT_ROW)}",
    )
    merged_ranges = aggregate(
        segments,
        ["source_id", "stretch", "run_count"],
        head="min(head)",
        tail="max(tail)",
        event_count="sum(events)",
    )
    return merged_ranges.selectExpr(
        "source_id",
        "head.binlog_filename AS first_filename",
        "head.binlog_position AS first_position",
        "tail.binlog_filename AS last_filename",
        "tail.binlog_position AS last_position",
        "run_count",
        "event_count",
    )
