"""Bulk operations on GTID sets represented as tables of ``(uuid, gno_start, gno_end)`` intervals.

``rowtide.functions.gtid`` handles the text of a single set within one row. The operators here handle sets that span
many rows, such as the transactions of a log or a stream of edits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowtide.frames import aggregate, union_all, with_columns, with_struct_fields
from rowtide.functions import gtid
from rowtide.functions.sql import is_type, struct
from rowtide.model import EventType
from rowtide.operators.ordered import (
    LOG_ORDER,
    Ordering,
    join_by_block,
    with_previous,
    with_running_total,
)

INTERVAL_COLUMNS = ("uuid", "gno_start", "gno_end")

_GNO_ORDER = Ordering("gno_block", ("gno",))


def _gno_block_expr(column: str) -> str:
    """Return a SQL expression that buckets ``column`` into blocks of 16,384 consecutive values."""
    return f"shiftright({column}, 14)"


def parse_reports(reports: DataFrame) -> DataFrame:
    """Parse each report's ``gtid_set`` into merged ``intervals``, or null if the set is null or malformed."""
    return with_struct_fields(reports, struct(intervals=gtid.parse_set("gtid_set")))


def parse_valid_reports(reports: DataFrame) -> DataFrame:
    return parse_reports(reports).filter("intervals IS NOT NULL").drop("gtid_set")


def malformed_reports(reports: DataFrame) -> DataFrame:
    return reports.filter(
        f"gtid_set IS NOT NULL AND {gtid.parse_entries('gtid_set')} IS NULL"
    )


def explode_raw_intervals(reports: DataFrame) -> DataFrame:
    """Return one row per interval as written in each valid report, without merging, sorting or deduplicating."""
    indexed_interval = struct(
        entry_ix="e + 1",
        interval_ix="i + 1",
        **{field: f"span.{field}" for field in INTERVAL_COLUMNS},
    )
    intervals = f"transform({gtid.parse_entries('gtid_set')}, (entry, e) -> transform(entry, (span, i) -> {indexed_interval}))"
    return reports.selectExpr("set_id", f"inline(flatten({intervals}))")


def canonicalize_sets(reports: DataFrame) -> DataFrame:
    """Return each report's set as canonical text, with its server, interval and transaction counts."""
    return parse_reports(reports).selectExpr(
        "set_id",
        "CASE WHEN gtid_set IS NULL THEN 'null' WHEN intervals IS NULL THEN 'malformed' ELSE 'valid' END AS status",
        f"{gtid.format_set('intervals')} AS canonical_set",
        "array_size(array_distinct(intervals.uuid)) AS uuid_count",
        "CAST(array_size(intervals) AS BIGINT) AS interval_count",
        f"{gtid.transaction_count('intervals')} AS transaction_count",
    )


def explode_intervals(sets: DataFrame) -> DataFrame:
    """Return one row per merged interval of each parsed set."""
    return sets.selectExpr("set_id", "inline(intervals)")


def compute_coverage(
    intervals: DataFrame, keys: Sequence[str], up_to: int
) -> DataFrame:
    """Return the maximal ranges covered by a constant number of intervals (``holders``, capped at ``up_to``).

    Uses a sweep line: each interval contributes +1 just before its start and -1 at its end. Deltas at the same GNO are
    summed before the shuffle, which reduces a run of consecutive transactions to its two endpoints.
    """
    server_keys = [*keys, "uuid"]
    start_delta = struct(gno="gno_start - 1", step="1")
    end_delta = struct(gno="gno_end", step="-1")
    deltas = aggregate(
        intervals.selectExpr(
            *server_keys, f"inline(array({start_delta}, {end_delta}))"
        ),
        [*server_keys, "gno"],
        step="sum(step)",
    )
    deltas = with_columns(deltas.filter("step <> 0"), gno_block=_gno_block_expr("gno"))
    depths = with_running_total(deltas, server_keys, _GNO_ORDER, "depth", "step")
    boundaries = depths.filter(f"least(depth, {up_to}) <> least(depth - step, {up_to})")
    ranges = with_previous(
        boundaries, server_keys, _GNO_ORDER.reversed(), "gno_end", "gno"
    ).filter("depth > 0")
    return ranges.selectExpr(
        *server_keys,
        "try_add(gno, 1) AS gno_start",
        "gno_end",
        f"least(depth, {up_to}) AS holders",
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent intervals for each key."""
    return compute_coverage(intervals, keys, up_to=1).drop("holders")


def collect_sets(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's merged ``intervals`` into one row. The array has no more intervals than the set's text."""
    return aggregate(
        merge_intervals(intervals, keys),
        keys,
        intervals=f"sort_array(collect_list({struct(*INTERVAL_COLUMNS)}))",
    )


def extract_gtid_events(control_events: DataFrame) -> DataFrame:
    """Return the events that start a transaction with a GTID, adding the parsed ``uuid`` and ``gno``."""
    gtid_events = control_events.filter(is_type(EventType.GTID))
    return with_columns(
        gtid_events, uuid=gtid.extract_uuid("gtid"), gno=gtid.extract_gno("gtid")
    ).filter("gno IS NOT NULL")


def extract_gtid_intervals(control_events: DataFrame) -> DataFrame:
    """Return each GTID event as an interval containing a single GNO."""
    return with_columns(
        extract_gtid_events(control_events), gno_start="gno", gno_end="gno"
    )


def find_capture_gaps(control_events: DataFrame) -> DataFrame:
    """Find the gaps in each server's GNO sequence, with the binlog coordinate from which to recapture each one."""
    server_keys = ["source_id", "uuid"]
    resume_point = struct(
        resume_filename="binlog_filename", resume_position="start_position"
    )
    captured = aggregate(
        extract_gtid_events(control_events),
        [*server_keys, "gno"],
        resume=f"min_by({resume_point}, {LOG_ORDER.place})",
    )
    captured = with_previous(
        with_columns(captured, gno_block=_gno_block_expr("gno")),
        server_keys,
        _GNO_ORDER.reversed(),
        "next_gno",
        "gno",
    )
    return captured.filter("next_gno - 1 > gno").selectExpr(
        *server_keys,
        "gno + 1 AS gno_start",
        "next_gno - 1 AS gno_end",
        "next_gno - 1 - gno AS missing_count",
        "resume.*",
    )


def parse_edits(updates: DataFrame) -> DataFrame:
    """Parse each edit into ``spans``: a single GTID for an add, a single entry for a put, or null if malformed."""
    spans = f"""CASE update_kind WHEN 'add' THEN {gtid.parse_entry("gtid_text", gtid.GTID_PATTERN)}
                                 WHEN 'put' THEN {gtid.parse_entry("gtid_text")} END"""
    return with_struct_fields(updates, struct(spans=spans))


def validate_edits(updates: DataFrame, sets: DataFrame) -> DataFrame:
    """Parse edits and validate them against their target sets.

    ``rejection`` is malformed, no_set or null. ``is_reported`` is true if the set already contains an add's GTID.
    """
    bucketed = with_columns(updates, edit_block=_gno_block_expr("update_id"))
    edits = parse_edits(
        join_by_block(
            bucketed,
            sets.select("set_id", "intervals"),
            ["set_id"],
            "edit_block",
            "left",
        )
    )
    return with_columns(
        with_columns(edits, uuid="spans[0].uuid", gno="spans[0].gno_start"),
        rejection="CASE WHEN spans IS NULL THEN 'malformed' WHEN intervals IS NULL THEN 'no_set' END",
        is_reported=gtid.contains("intervals", "uuid", "gno"),
    ).drop("intervals")


def flag_additions(validated_edits: DataFrame) -> DataFrame:
    """Flag each accepted add as new, or as known if its GTID is already in the set or in an earlier add."""
    adds = validated_edits.filter("update_kind = 'add'")
    first_adds = aggregate(
        adds.filter("rejection IS NULL AND NOT is_reported"),
        ["set_id", "uuid", "gno"],
        update_id="min(update_id)",
    )
    flagged = adds.join(
        first_adds.selectExpr("update_id", "'new' AS novelty"), "update_id", "left"
    )
    return flagged.selectExpr(
        "update_id",
        "set_id",
        "coalesce(rejection, novelty, 'known') AS status",
        "uuid",
        "gno",
    )


def apply_edits(intervals: DataFrame, validated_edits: DataFrame) -> DataFrame:
    """Apply the accepted edits to a table of merged intervals, in ``update_id`` order.

    An add inserts one GTID. A put replaces all of a set's intervals for one server, so only each server's last put
    and the edits after it take effect. Servers without edits pass through unchanged. The operation is idempotent.
    """
    server_keys = ["set_id", "uuid"]
    edits = validated_edits.filter("rejection IS NULL")
    edit_stats = aggregate(
        edits,
        server_keys,
        edit_count="count(*)",
        last_put="max(if(update_kind = 'put', update_id, NULL))",
    )
    effective_edits = join_by_block(
        edits, edit_stats, server_keys, "edit_block"
    ).filter("last_put IS NULL OR update_id >= last_put")
    existing = intervals.join(edit_stats, server_keys, "left")
    unmerged = union_all(
        existing.filter("edit_count > 0 AND last_put IS NULL"),
        effective_edits.selectExpr("set_id", "inline(spans)"),
    )
    return (
        existing.filter("edit_count IS NULL")
        .select("set_id", *INTERVAL_COLUMNS)
        .unionByName(merge_intervals(unmerged, ["set_id"]))
    )
