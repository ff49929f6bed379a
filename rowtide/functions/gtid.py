"""Expressions for GTID sets stored in a single row as arrays of ``(uuid, gno_start, gno_end)`` with inclusive bounds.

A set is *merged* when its intervals are sorted, non-overlapping and non-adjacent. All operations are O(n log n) in the
number of intervals, regardless of how many transactions they span. To avoid overflow, no expression adds 1 to an end
bound that may be 2^63 - 1.
"""

from rowtide.functions.sql import bind, string_literal, struct

UUID_PATTERN = "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
ENTRY_PATTERN = UUID_PATTERN + "(?::[0-9]++(?:-[0-9]++)?)++"
GTID_PATTERN = UUID_PATTERN + ":[0-9]++"

EMPTY_SET = (
    "CAST(array() AS ARRAY<STRUCT<uuid: STRING, gno_start: BIGINT, gno_end: BIGINT>>)"
)


def extract_uuid(text: str) -> str:
    """Extract the lowercase server UUID from a GTID or a GTID set entry."""
    return f"lower(substring_index({text}, ':', 1))"


def extract_gno(gtid: str) -> str:
    return f"try_cast(substring_index({gtid}, ':', -1) AS BIGINT)"


def interval(uuid: str, start: str, end: str) -> str:
    return struct(uuid=uuid, gno_start=start, gno_end=end)


def parse_entry(entry: str, pattern: str = ENTRY_PATTERN) -> str:
    """Parse one ``uuid:a-b:c`` entry into unmerged intervals, or null if it is malformed."""
    start, end = (
        f"try_cast(substring_index(span, '-', {side}) AS BIGINT)" for side in (1, -1)
    )
    intervals = f"transform(split(substring({entry}, 38), ':'), span -> {interval(extract_uuid(entry), start, end)})"
    validated = bind(
        "spans",
        intervals,
        "if(forall(spans, span -> span.gno_start <= span.gno_end), spans, NULL)",
    )
    anchored_pattern = string_literal(rf"\A{pattern}\z")
    return f"if({entry} RLIKE {anchored_pattern}, {validated}, NULL)"


def parse_entries(text: str) -> str:
    """Parse a GTID set string into one interval array per entry, or null if it is null or any entry is malformed."""
    entries = rf"array_remove(split(replace({text}, '\n'), ','), '')"
    parsed = f"transform({entries}, entry -> {parse_entry('entry')})"
    return bind(
        "entries",
        parsed,
        "if(forall(entries, entry -> entry IS NOT NULL), entries, NULL)",
    )


def parse_set(text: str) -> str:
    """Parse a GTID set string into a merged set, or null if the string is null or malformed."""
    return merge_intervals(f"flatten({parse_entries(text)})")


def _interval_endpoints(intervals: str, endpoint: str) -> str:
    return f"transform({intervals}, span -> {struct(uuid='span.uuid', gno=f'span.{endpoint}')})"


def merge_intervals(intervals: str) -> str:
    """Combine arbitrary intervals into a merged set.

    With starts and ends sorted separately, there is a gap wherever the next start is more than 1 past the n-th end.
    """

    def has_gap(end: str, start: str) -> str:
        return (
            f"({end}.uuid = {start}.uuid AND {end}.gno >= {start}.gno - 1) IS NOT TRUE"
        )

    endpoints = struct(
        starts=f"sort_array({_interval_endpoints('given', 'gno_start')})",
        ends=f"sort_array({_interval_endpoints('given', 'gno_end')})",
    )
    merged_starts = (
        f"filter(edges.starts, (s, i) -> {has_gap('get(edges.ends, i - 1)', 's')})"
    )
    merged_ends = (
        f"filter(edges.ends, (e, i) -> {has_gap('e', 'get(edges.starts, i + 1)')})"
    )
    merged = f"zip_with({merged_starts}, {merged_ends}, (s, e) -> {interval('s.uuid', 's.gno', 'e.gno')})"
    return bind("given", intervals, bind("edges", endpoints, merged))


def union(left: str, right: str) -> str:
    return merge_intervals(f"concat({left}, {right})")


def difference(intervals: str, removed: str) -> str:
    """Subtract the merged set ``removed`` from ``intervals`` and return a merged set.

    Within the union of both, a remaining interval starts where the union starts or a removed interval ends, and it
    ends where the union ends or a removed interval starts.
    """
    lower_bounds = f"sort_array(concat({_interval_endpoints('whole', 'gno_start - 1')}, {_interval_endpoints(removed, 'gno_end')}))"
    upper_bounds = f"sort_array(concat({_interval_endpoints('whole', 'gno_end')}, {_interval_endpoints(removed, 'gno_start - 1')}))"
    interval_or_null = f"if(low.gno < high.gno, {interval('low.uuid', 'low.gno + 1', 'high.gno')}, NULL)"
    remaining = f"filter(zip_with({lower_bounds}, {upper_bounds}, (low, high) -> {interval_or_null}), span -> span IS NOT NULL)"
    return bind("whole", union(intervals, removed), remaining)


def is_subset(subset: str, superset: str) -> str:
    """Check whether the merged set ``superset`` contains every GTID in ``subset``."""
    return f"forall({subset}, span -> {contains(superset, 'span.uuid', 'span.gno_start', 'span.gno_end')})"


def contains(merged_set: str, uuid: str, gno: str, gno_end: str | None = None) -> str:
    """Binary-search a merged set for a GTID, or for the whole range from ``gno`` to ``gno_end``. False for nulls."""
    next_position = "passed + shiftleft(1, step)"
    probe = f"get({merged_set}, {next_position} - 1)"
    starts_at_or_before = (
        f"{probe}.uuid < {uuid} OR {probe}.uuid = {uuid} AND {probe}.gno_start <= {gno}"
    )
    steps = f"sequence(CAST(log2(greatest(size({merged_set}), 1) + 0.5D) AS INT), 0)"
    candidate = f"get({merged_set}, passed - 1)"
    return f"""aggregate({steps}, 0, (passed, step) -> if({starts_at_or_before}, {next_position}, passed),
                         passed -> ({candidate}.uuid = {uuid} AND {candidate}.gno_end >= {gno_end or gno}) IS TRUE)"""


def transaction_count(merged_set: str) -> str:
    running_total = "CAST(total + (span.gno_end - span.gno_start) + 1 AS DECIMAL(38,0))"
    return f"aggregate({merged_set}, CAST(0 AS DECIMAL(38,0)), (total, span) -> {running_total})"


def format_interval(span: str) -> str:
    return f"concat(':', {span}.gno_start, '-', {span}.gno_end)"


def format_set(merged_set: str) -> str:
    """Format a merged set in the canonical form ``uuid:1-5:7-7,uuid2:...``. The empty set gives an empty string."""
    prefix = """CASE WHEN i = 0 THEN span.uuid
                   WHEN span.uuid <> printed[i - 1].uuid THEN concat(',', span.uuid) ELSE '' END"""
    formatted_intervals = (
        f"transform(printed, (span, i) -> concat({prefix}, {format_interval('span')}))"
    )
    return bind("printed", merged_set, f"array_join({formatted_intervals}, '')")
