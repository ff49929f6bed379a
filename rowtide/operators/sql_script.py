"""Render committed changes as MySQL statements that replay the whole log on another server."""

from pyspark.sql import DataFrame

from rowtide.frames import union_all, with_columns
from rowtide.functions import images
from rowtide.functions.images import IMAGES_PER_ROW, IS_UPDATE
from rowtide.functions.sql import bind, is_type, string_literal, over, struct
from rowtide.functions.values import mysql_identifier, mysql_literal
from rowtide.model import EVENT_KEY, SOURCE_KEY, SOURCE_TABLE_KEY, TABLE_KEY, EventType
from rowtide.operators.ordered import LOG_ORDER, as_of_join, with_running_total
from rowtide.operators.transactions import TRANSACTION, committed_events

# Row images store timestamps in UTC and may contain zero dates and zero ids, which a strict session would reject or
# replace.
SESSION_SETTINGS = (
    "SET NAMES utf8mb4, time_zone = '+00:00', sql_mode = 'NO_AUTO_VALUE_ON_ZERO';"
)

# Changes to non-transactional tables end with a COMMIT statement instead of a commit event.
_IS_COMMIT = f"{is_type(EventType.COMMIT)} OR sql_text RLIKE {string_literal(r'(?i)^\s*COMMIT\b')}"
_TARGET_TABLE_EXPR = f"concat({mysql_identifier('event_schema_name')}, '.', {mysql_identifier('event_table_name')})"


def build_replay_script(changes: DataFrame, control_events: DataFrame) -> DataFrame:
    """Convert the output of ``prepare_replay_changes`` to one row per statement, with a per-source ``statement_no``.

    Each committed transaction becomes BEGIN, a statement per changed row, and COMMIT; other transactions are omitted.
    Logged DDL is replayed in log order, and rows use the column names in effect when they were written. A withheld row
    becomes a SKIPPED comment with its log coordinate.
    """
    columns = [
        "source_id",
        *LOG_ORDER.columns,
        "binlog_filename",
        "gtid",
        "statement_count",
        "statements",
    ]
    batches = union_all(
        _build_dml_statements(changes).select(*columns),
        _build_ddl_statements(control_events).select(*columns),
        _build_session_statements(control_events),
    )
    numbered = with_running_total(
        batches, SOURCE_KEY, LOG_ORDER, "statements_so_far", "statement_count"
    )
    return numbered.selectExpr(
        "*", "posexplode_outer(statements) AS (n, written)"
    ).selectExpr(
        "source_id",
        "statements_so_far - statement_count + n + 1 AS statement_no",
        "binlog_filename",
        "binlog_position",
        "gtid",
        "written.*",
    )


def prepare_replay_changes(
    row_events: DataFrame,
    control_events: DataFrame,
    name_periods: DataFrame,
    allow_partial: bool = False,
) -> DataFrame:
    """Return the row events of committed transactions, with ``columns`` metadata and an ``is_withheld`` flag.

    An event with unknown column names cannot be rendered as SQL. Its whole transaction is then withheld to preserve
    atomicity, unless ``allow_partial`` is set, in which case only that event is withheld.
    """
    column_info = struct(
        name=mysql_identifier("name"),
        logged_type="get(column_types, n)",
        declared_type="get(declared_types, CAST(array_position(catalog_names, name) AS INT) - 1)",
        is_key="array_contains(key_names, name)",
    )
    has_all_names = "size(column_names) = size(column_types) AND forall(column_names, name -> name IS NOT NULL)"
    lookup = name_periods.selectExpr(
        *SOURCE_TABLE_KEY,
        *LOG_ORDER.columns,
        f"if({has_all_names}, transform(column_names, (name, n) -> {column_info}), NULL) AS columns",
        "size(key_names) AS key_width",
    )
    committed = committed_events(union_all(row_events, control_events), _IS_COMMIT)
    # Partition by file here so that the later transaction and file windows need no extra shuffle.
    enriched = as_of_join(
        committed,
        lookup,
        SOURCE_TABLE_KEY,
        LOG_ORDER,
        row_events,
        lambda df: df.repartition(*SOURCE_KEY, LOG_ORDER.block),
    )
    lacks_names = f"""(size(columns) = column_count AND array_max(included)
                       AND (NOT {IS_UPDATE} OR array_max(included_before))) IS NOT TRUE"""
    skip_transaction = f"{'bool_and' if allow_partial else 'bool_or'}({lacks_names}) {over(TRANSACTION)}"
    return with_columns(
        with_columns(enriched, is_lost=skip_transaction),
        is_withheld=f"is_lost OR {lacks_names}",
    )


def get_withheld_events(changes: DataFrame) -> DataFrame:
    """Return the events that ``prepare_replay_changes`` withheld, with the data needed to apply them separately."""
    images_and_masks = "event_rows", "included", "included_before"
    withheld = changes.filter("is_withheld")
    return withheld.select(
        *EVENT_KEY,
        "transaction_position",
        "gtid",
        *TABLE_KEY,
        "event_type",
        *images_and_masks,
    )


def _build_dml_statements(changes: DataFrame) -> DataFrame:
    """Build each event's DML, adding BEGIN and COMMIT around each transaction that isn't entirely withheld."""
    begin_count = "int(event_no = 1 AND NOT is_lost)"
    commit_count = "int(event_no = event_total AND NOT is_lost)"
    begin, commit = (
        _statement_struct(string_literal(kind), string_literal(f"{kind};"))
        for kind in ("BEGIN", "COMMIT")
    )
    return with_columns(
        changes,
        statement_count=f"{begin_count} + event_row_count + {commit_count}",
        statements=f"concat(array_repeat({begin}, {begin_count}), {_row_statements_expr()}, array_repeat({commit}, {commit_count}))",
    )


def _build_ddl_statements(control_events: DataFrame) -> DataFrame:
    """Return the logged statements other than transaction control, prefixed with USE for their default database."""
    control_pattern = string_literal(r"(?i)^\s*(BEGIN|COMMIT|ROLLBACK|SAVEPOINT|XA)\b")
    ddl_events = control_events.filter(
        f"{is_type(EventType.QUERY)} AND NOT sql_text RLIKE {control_pattern}"
    )
    use_prefix = f"if(default_schema <> '', concat('USE ', {mysql_identifier('default_schema')}, '; '), '')"
    # Put the terminator on its own line if the statement may end in a comment.
    statement = _statement_struct(
        "'DDL'",
        f"concat({use_prefix}, sql_text, if(sql_text RLIKE '--|#', chr(10), ''), ';')",
    )
    return with_columns(
        ddl_events, statement_count="1", statements=f"array({statement})"
    )


def _build_session_statements(control_events: DataFrame) -> DataFrame:
    """Build each source's session setup statement, ordered before all log files."""
    statement = _statement_struct("'SET'", string_literal(SESSION_SETTINGS))
    sources = control_events.select("source_id").distinct()
    return with_columns(
        sources, file_seq="-1", statement_count="1", statements=f"array({statement})"
    )


def _statement_struct(kind: str, text: str) -> str:
    return struct(statement_kind=kind, statement=text)


def _row_statements_expr() -> str:
    """Return an expression that builds one statement per changed row of an event with ``columns`` metadata.

    Rows are matched on the primary key if all its columns are logged, and otherwise on every logged column.
    """
    new = _logged_fields_expr(image=f"{IMAGES_PER_ROW} * r - 1", mask="included")
    old = _logged_fields_expr(
        image=f"{IMAGES_PER_ROW} * (r - 1)",
        mask=f"if({IS_UPDATE}, included_before, included)",
    )
    key_fields = "filter(old, field -> field.is_key)"
    match_fields = bind(
        "old",
        old,
        f"if(key_width > 0 AND size({key_fields}) = key_width, {key_fields}, old)",
    )
    where = f"concat(' WHERE ', {_join_fields_expr(match_fields, '<=>', ' AND ')}, ' LIMIT 1;')"
    values = "concat(' (', array_join(new.name, ', '), ') VALUES (', array_join(new.value, ', '), ');')"
    text = f"""CASE event_type
                   WHEN 'INSERT' THEN concat('INSERT INTO ', {_TARGET_TABLE_EXPR}, {bind("new", new, values)})
                   WHEN 'UPDATE' THEN concat('UPDATE ', {_TARGET_TABLE_EXPR}, ' SET ', {_join_fields_expr(new, "=", ", ")}, {where})
                   ELSE concat('DELETE FROM ', {_TARGET_TABLE_EXPR}, {where}) END"""
    comment = f"""concat('-- skipped: ', event_type, ' of row ', r, ' at ', binlog_filename, ':', binlog_position,
                         ' in ', translate({_TARGET_TABLE_EXPR}, concat(chr(10), chr(13)), '  '))"""
    statement = f"if(is_withheld, {_statement_struct(string_literal('SKIPPED'), comment)}, {_statement_struct('event_type', text)})"
    return bind(
        "flat",
        images.split_event_cells(),
        f"transform(sequence(1, event_row_count), r -> {statement})",
    )


def _logged_fields_expr(image: str, mask: str) -> str:
    """Return an expression for the name and literal of each logged column in the row image at 0-based ``image``."""
    cell = f"flat[({image}) * column_count + n]"
    value = bind(
        "cell", cell, mysql_literal("cell", "c.logged_type", "c.declared_type")
    )
    field = f"if(get({mask}, n), {struct(name='c.name', is_key='c.is_key', value=value)}, NULL)"
    return f"array_compact(transform(columns, (c, n) -> {field}))"


def _join_fields_expr(fields: str, operator: str, separator: str) -> str:
    return f"array_join(transform({fields}, field -> concat(field.name, ' {operator} ', field.value)), '{separator}')"
