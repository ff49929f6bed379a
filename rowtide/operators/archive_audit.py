"""Integrity, completeness and storage usage reports over an archive's ``log``."""

from pyspark.sql import DataFrame

from rowtide.frames import aggregate, union_all, with_columns
from rowtide.functions import event_bodies, gtid
from rowtide.functions.coordinates import next_file
from rowtide.functions.event_bodies import null_unless_type
from rowtide.functions.sql import is_type, over, struct
from rowtide.functions.times import utc_day
from rowtide.model import FILE_KEY, SOURCE_KEY, TABLE_KEY, EventType
from rowtide.operators.decoding import IS_ROW_EVENT, decode_rows, with_fault
from rowtide.operators.gtid_sets import collect_sets, extract_gtid_intervals
from rowtide.operators.ordered import LOG_ORDER
from rowtide.operators.reports import log_heads
from rowtide.sinks.scratch import broadcast_if_small, materialize
from rowtide.sources.archive import IS_EVENT

GTID_TYPES = (EventType.GTID, EventType.PREVIOUS_GTIDS)
TABLE_TYPES = (EventType.TABLE_MAP, *EventType.ROWS)


def check_file_integrity(log: DataFrame) -> DataFrame:
    """Return one row per file with its read status, fault offset and counts of events that an export would miss."""
    files = aggregate(
        decode_rows(log, "count"),
        ["source_id", "binlog_filename"],
        damage=f"max(if(NOT {IS_EVENT} AND fault IS NOT NULL, {struct('fault', 'start_position')}, NULL))",
        event_count=f"count_if({IS_EVENT} AND inner_ix = 0)",
        checksum_failures="count_if(bad_checksum)",
        broken_payloads="count_if(fault = 'broken_payload')",
        undecodable_events="count(decode_fault)",
        partial_updates=f"count_if({is_type(EventType.PARTIAL_UPDATE)})",
    )
    return files.selectExpr(
        "source_id",
        "binlog_filename",
        "coalesce(damage.fault, 'ok') AS status",
        "damage.start_position AS fault_offset",
        "* EXCEPT (source_id, binlog_filename, damage)",
    )


def sum_bytes_by_table(log: DataFrame) -> DataFrame:
    """Sum uncompressed table map and row event bytes per table and UTC day, with each table's share of the daily total."""
    events = log.filter(f"{is_type(*TABLE_TYPES)} AND table_map IS NOT NULL")
    daily_totals = aggregate(
        with_columns(events, log_day=utc_day("binlog_timestamp")),
        [*TABLE_KEY, "log_day"],
        event_count=f"count_if({IS_ROW_EVENT})",
        map_bytes=f"sum(if({IS_ROW_EVENT}, 0, event_length))",
        row_bytes=f"sum(if({IS_ROW_EVENT}, event_length, 0))",
    )
    return with_columns(
        daily_totals,
        day_share=f"(map_bytes + row_bytes) / sum(map_bytes + row_bytes) {over(['log_day'])}",
    )


def _collect_boundary_events(log: DataFrame) -> DataFrame:
    """Materialize each file's GTID events, last event and end-of-file row so that the files are scanned only once."""
    previous_gtids = f"flatten({event_bodies.parse_previous_gtids()}.intervals)"
    fields = {
        **null_unless_type(EventType.GTID, {"gtid": event_bodies.GTID["gtid"]}),
        **null_unless_type(EventType.ROTATE, event_bodies.ROTATE),
        **null_unless_type(
            EventType.PREVIOUS_GTIDS,
            {
                "earlier": f"filter({previous_gtids}, span -> span.gno_start <= span.gno_end)"
            },
        ),
    }
    events = with_columns(
        log.filter(f"{is_type(*GTID_TYPES)} OR is_last OR NOT {IS_EVENT}"), **fields
    )
    return materialize(
        events.select(
            *FILE_KEY,
            "binlog_position",
            "inner_ix",
            "type_code",
            "is_last",
            "inserted_at",
            *fields,
        )
    )


def check_continuity(log: DataFrame) -> DataFrame:
    """Compare each file with the previous archived file to report missing files, the rotation link and GTID gaps."""
    events = _collect_boundary_events(log)
    logged_gtids = collect_sets(
        extract_gtid_intervals(events), FILE_KEY
    ).withColumnRenamed("intervals", "logged")
    files = aggregate(
        events,
        FILE_KEY,
        earlier="min_by(earlier, if(earlier IS NULL, NULL, binlog_position))",
        last_code="max(if(is_last, type_code, NULL))",
        next_filename="max(if(is_last, next_filename, NULL))",
    ).join(logged_gtids, list(FILE_KEY), "left")

    end_state = struct(
        "file_seq",
        "binlog_filename",
        "last_code",
        "next_filename",
        executed=gtid.union("earlier", f"coalesce(logged, {gtid.EMPTY_SET})"),
    )
    files = with_columns(
        with_columns(files, ending=end_state),
        previous=f"lag(ending) {LOG_ORDER.over_blocks(SOURCE_KEY)}",
    )
    return files.filter("previous IS NOT NULL").selectExpr(
        "source_id",
        "binlog_filename",
        "previous.binlog_filename AS previous_filename",
        "file_seq - previous.file_seq - 1 AS missing_files",
        f"""CASE previous.last_code
                WHEN {EventType.ROTATE} THEN if(previous.next_filename = binlog_filename, 'rotate', 'other_file')
                WHEN {EventType.STOP} THEN 'stop' ELSE 'open' END AS link""",
        f"{gtid.transaction_count(gtid.difference('earlier', 'previous.executed'))} AS missing_transactions",
    )


def faults(log: DataFrame) -> DataFrame:
    """Return every position where an export would miss changes. File gaps are reported under the first missing file."""
    faults_and_eofs = with_fault(decode_rows(log, "count")).filter(
        f"fault IS NOT NULL OR NOT {IS_EVENT}"
    )
    positions = materialize(
        faults_and_eofs.select(
            *FILE_KEY, "start_position", "inner_ix", "type_code", "fault", *TABLE_KEY
        )
    )
    previous_file = f"lag({struct('file_seq', 'binlog_filename')}) {LOG_ORDER.over_blocks(SOURCE_KEY)}"
    files = with_columns(positions.filter(f"NOT {IS_EVENT}"), previous=previous_file)
    gaps = files.filter("file_seq > previous.file_seq + 1").selectExpr(
        "source_id",
        f"{next_file('previous.binlog_filename')} AS binlog_filename",
        "0L AS start_position",
        "0 AS inner_ix",
        "'missing_file' AS fault",
        "file_seq - previous.file_seq - 1 AS missing_files",
    )
    return union_all(
        positions.filter("fault IS NOT NULL").drop("file_seq", "type_code"), gaps
    )


def get_archive_heads(log: DataFrame) -> DataFrame:
    """Return each source's ``log_heads`` with the GTID ``intervals`` executed up to that position, if any."""
    events = _collect_boundary_events(log)
    baselines = aggregate(
        events.filter("earlier IS NOT NULL"),
        SOURCE_KEY,
        base_place=f"max({LOG_ORDER.place})",
    )
    with_baseline = events.join(broadcast_if_small(baselines), "source_id", "left")
    since_baseline = with_baseline.filter(
        f"({LOG_ORDER.place} < base_place) IS NOT TRUE"
    )
    intervals = union_all(
        since_baseline.selectExpr("source_id", "inline(earlier)"),
        extract_gtid_intervals(since_baseline),
    )
    return log_heads(events.filter("is_last")).join(
        collect_sets(intervals, SOURCE_KEY), "source_id", "left"
    )


def get_resume_points(log: DataFrame) -> DataFrame:
    """Return the end of each source's archive as a binlog coordinate and an executed GTID set."""
    gtid_set = f"coalesce({gtid.format_set('intervals')}, '') AS gtid_set"
    return get_archive_heads(log).selectExpr(
        "source_id", "head_filename", "head_position", gtid_set
    )
