"""Row counts and digests for the SQL statements in an archive's ``log``."""

from pyspark.sql import DataFrame

from rowtide.frames import aggregate, with_columns
from rowtide.functions import event_bodies
from rowtide.functions.sql import FRAME_THROUGH_CURRENT_ROW, is_type, struct
from rowtide.functions.statement_text import normalize_statement
from rowtide.model import ARCHIVE_EVENT_KEY, FILE_KEY, SOURCE_KEY, EventType
from rowtide.operators.decoding import IS_ROW_EVENT, decode_rows
from rowtide.operators.ordered import LOG_ORDER
from rowtide.sinks.scratch import materialize
from rowtide.sources.archive import IS_EVENT

_ROW_COUNT_AGGREGATES = {
    name: f"coalesce(sum(event_row_count) FILTER (WHERE {is_type(*codes)}), 0)"
    for name, codes in (
        ("rows_inserted", EventType.INSERTS),
        ("rows_updated", EventType.UPDATES),
        ("rows_deleted", EventType.DELETES),
    )
}
_RANKED_MEASURES = {
    "count_rank": "statement_count",
    "time_rank": "exec_seconds",
    "rows_rank": "rows_changed",
}


def _aggregate_effects(log: DataFrame, *statement_types: int) -> DataFrame:
    """Return one row per statement of the given types, aggregating the row events that directly follow it."""
    is_statement = is_type(*statement_types)
    events = decode_rows(
        log.filter(f"{IS_EVENT} AND NOT {is_type(EventType.TABLE_MAP)}"), "count"
    ).selectExpr(
        *ARCHIVE_EVENT_KEY,
        "file_seq",
        "type_code",
        "event_row_count",
        f"if({is_statement}, binlog_timestamp, NULL) AS issued_at",
        f"if({is_statement}, {event_bodies.SQL_TEXT}, NULL) AS sql_text",
        f"if({is_type(EventType.QUERY)}, {event_bodies.QUERY['exec_time']}, NULL) AS exec_time",
    )
    group_start = f"if({IS_ROW_EVENT}, NULL, {struct('binlog_position', 'inner_ix', is_statement=is_statement)})"
    filled = with_columns(
        events,
        leader=f"last({group_start}, true) {LOG_ORDER.in_block(SOURCE_KEY, FRAME_THROUGH_CURRENT_ROW)}",
    )
    return aggregate(
        filled.filter("leader.is_statement"),
        [*FILE_KEY, "leader.binlog_position", "leader.inner_ix"],
        sql_text="max(sql_text)",
        event_count=f"count_if({IS_ROW_EVENT})",
        undecodable_events=f"count_if({IS_ROW_EVENT} AND event_row_count IS NULL)",
        **_ROW_COUNT_AGGREGATES,
        issued_at="max(issued_at)",
        exec_time="max(exec_time)",
    ).drop("file_seq")


def compute_statement_effects(log: DataFrame) -> DataFrame:
    """Count the rows that each logged DML statement inserted, updated and deleted."""
    return _aggregate_effects(log, EventType.ROWS_QUERY).drop("issued_at", "exec_time")


def statement_digests(log: DataFrame) -> DataFrame:
    """Return one row per normalized statement, ranked by execution count, execution time and rows changed.

    Ties share a rank. The log records execution time only for query events, such as DDL, so row-logged DML has 0
    ``exec_seconds``. If a server doesn't log the original DML text, its row changes are attributed to BEGIN.
    """
    effects = _aggregate_effects(
        log, EventType.QUERY, EventType.ROWS_QUERY, EventType.ANNOTATE_ROWS
    )
    digests = aggregate(
        with_columns(effects, shape=normalize_statement("sql_text")),
        ["shape"],
        digest="md5(shape)",
        statement_count="count(*)",
        source_count="count(DISTINCT source_id)",
        exec_seconds="coalesce(sum(exec_time), 0)",
        max_exec_seconds="max(exec_time)",
        **{name: f"sum({name})" for name in _ROW_COUNT_AGGREGATES},
        rows_changed=f"sum({' + '.join(_ROW_COUNT_AGGREGATES)})",
        first_seen="timestamp_seconds(min(issued_at))",
        last_seen="timestamp_seconds(max(issued_at))",
    )
    ranked = digests = materialize(digests)
    for rank_column, measure in _RANKED_MEASURES.items():
        # The single-partition window sorts only distinct values. Non-negative integers that sum to n have at most
        # sqrt(2n) + 1 distinct values.
        value_counts = aggregate(digests, [measure], shapes="count(*)")
        higher_count = f"sum(shapes) OVER (ORDER BY {measure} DESC {FRAME_THROUGH_CURRENT_ROW}) - shapes"
        ranked = ranked.join(
            value_counts.selectExpr(measure, f"{higher_count} + 1 AS {rank_column}"),
            measure,
        )
    return ranked.select(*digests.columns, *_RANKED_MEASURES)
