"""Per-source start and stop bounds for a fleet. Each server has its own binlog coordinates and transactions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rowtide.frames import aggregate, with_columns
from rowtide.functions import coordinates, gtid
from rowtide.functions.sql import over
from rowtide.model import SOURCE_KEY
from rowtide.operators import feed
from rowtide.operators.archive_audit import GTID_TYPES, get_archive_heads
from rowtide.sinks.scratch import broadcast_if_small, materialize
from rowtide.sources.archive import scan_files

RANGE_SETTINGS = ("start", "stop", "gtid_set")


def resolve_source_ranges(
    settings_df: DataFrame,
    files_df: DataFrame | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Validate per-source settings and resolve them into an export's ``ranges``.

    ``settings_df`` has one row per source, with ``source_id`` and any of the ``RANGE_SETTINGS`` columns. Values are
    interpreted as in ``ExportOptions``, except that ``start`` may also be ``now``. Such a source starts at the end of
    its files in ``files_df`` archived by ``now``: after their transactions if they have GTIDs, otherwise after their
    last event.

    The result has ``range_start``, ``range_stop``, ``from_now`` and, if any source has one, the ``executed`` GTID set.
    """
    normalized_df = with_columns(
        settings_df,
        **{
            name: f"coalesce({name}, '')" if name in settings_df.columns else "''"
            for name in RANGE_SETTINGS
        },
    )
    ranges_df = normalized_df.selectExpr(
        "CAST(source_id AS BIGINT) AS source_id",
        "if(start = 'now' OR gtid_set <> '', '', start) AS start",
        "stop",
        "start = 'now' AND gtid_set = '' AS from_now",
        f"{gtid.parse_set('gtid_set')} AS executed",
    )
    ranges_df = materialize(ranges_df)
    _validate_ranges(ranges_df)
    bounds = {
        f"range_{name}": coordinates.parse_bound(name) for name in ("start", "stop")
    }
    ranges_df = with_columns(ranges_df, **bounds).drop("start", "stop")
    if not ranges_df.filter("from_now").isEmpty():
        if files_df is None:
            raise ValueError("only an archive can start from now")
        ranges_df = materialize(
            _resolve_head_starts(
                ranges_df,
                files_df.filter(col("archived_at") <= (now or datetime.now(UTC))),
            )
        )
    return (
        ranges_df.drop("executed")
        if ranges_df.filter("size(executed) > 0").isEmpty()
        else ranges_df
    )


def get_archive_midpoints(files_df: DataFrame) -> DataFrame:
    """Return ranges that stop at each source's archive midpoint: halfway through the ``content`` of its middle file."""
    return _compute_midpoints(
        files_df.selectExpr(
            "source_id", "binlog_filename", "length(content) AS file_end"
        )
    )


def get_feed_midpoints(packets_df: DataFrame) -> DataFrame:
    """Return midpoint ranges for a feed's complete packets, using the highest position in each file the feed names."""
    positions_df = feed.assign_binlog_filenames(packets_df).selectExpr(
        "source_id",
        f"{feed.FILE_REACHED} AS binlog_filename",
        f"{feed.POSITION_REACHED} AS position",
    )
    with_filename_df = positions_df.filter("binlog_filename IS NOT NULL")
    return _compute_midpoints(
        aggregate(
            with_filename_df, ["source_id", "binlog_filename"], file_end="max(position)"
        )
    )


def _compute_midpoints(files_df: DataFrame) -> DataFrame:
    midpoint = coordinates.coordinate(
        coordinates.parse_file_number("binlog_filename"), "file_end DIV 2"
    )
    stops_df = files_df.selectExpr("source_id", f"{midpoint} AS range_stop")
    is_middle = f"row_number() {over(SOURCE_KEY, ['range_stop'])} = (count(*) {over(SOURCE_KEY)} + 1) DIV 2"
    return materialize(
        with_columns(stops_df, is_middle=is_middle)
        .filter("is_middle")
        .drop("is_middle")
    )


def _validate_ranges(ranges_df: DataFrame) -> None:
    bound_checks = (
        coordinates.is_unset_or_matches(name, coordinates.COORDINATE_PATTERN)
        for name in ("start", "stop")
    )
    is_valid = f"count(source_id) = 1 AND bool_and(executed IS NOT NULL AND {' AND '.join(bound_checks)})"
    if (
        invalid_row := aggregate(ranges_df, SOURCE_KEY, is_sound=is_valid)
        .filter("NOT is_sound")
        .first()
    ):
        raise ValueError(
            f"the settings of source {invalid_row.source_id} are malformed or given twice"
        )


def _resolve_head_starts(ranges_df: DataFrame, files_df: DataFrame) -> DataFrame:
    from_now_files_df = files_df.join(
        broadcast_if_small(ranges_df.filter("from_now").select("source_id")),
        "source_id",
    )
    heads_df = get_archive_heads(
        scan_files(from_now_files_df, GTID_TYPES).filter("inner_ix = 0")
    )
    head_coordinate = coordinates.coordinate(
        "last_read.file_seq", "last_read.binlog_position"
    )
    return with_columns(
        ranges_df.join(heads_df, "source_id", "left"),
        range_start=f"if(last_read IS NULL OR size(intervals) > 0, range_start, {head_coordinate})",
        executed="coalesce(intervals, executed)",
    ).select(*ranges_df.columns)
