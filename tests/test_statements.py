"""Tests for normalizing logged SQL and inferring column names from DDL. All statements are synthetic."""

from rowtide.functions.statement_text import normalize_statement, parse_alter_table
from rowtide.operators import column_history, schemas
from tests.brute_force.capture import changed_rows
from tests.builders.tables import (
    create_table_df,
    build_notes_catalog,
    staged_event,
    staged_map,
)
from tests.comparing import assert_rows, collect_rows

COLUMN_LAYOUTS = {
    "id": (8, 0, False),
    "a": (3, 0, True),
    "b": (15, 40, True),
    "c": (10, 0, True),
    "d": (5, 8, True),
}


def test_normalize_statement(spark):
    cases = {
        "update `T 1`\n set a=-1.5e3, b = 'it''s \\' 7' -- note\n where c<>0x1F;": (
            "UPDATE `T 1` SET A = ?, B = ? WHERE C <> ?"
        ),
        "/* job 12 */ INSERT INTO db.t2 VALUES (1,'x'), (NULL, _binary\"y\")": "INSERT INTO DB.T2 VALUES (...)",
        "delete from `a'b, 9` where id in (1, -2,3)": "DELETE FROM `a'b, 9` WHERE ID IN (...)",
        "XA COMMIT X'6162',X'',1": "XA COMMIT ?, ?, ?",
        "SELECT '" + "\\'" * 50_000 + "'": "SELECT ?",
    }
    statements_df = spark.createDataFrame(
        [(text,) for text in cases], "sql_text STRING"
    )
    assert collect_rows(statements_df, normalize_statement("sql_text")) == [
        (normalized,) for normalized in cases.values()
    ]


def test_parse_alter_table(spark):
    cases = {
        "/* DROP x */ alter table `d`.`t``1` add column `a, b` decimal(5,2) default ',drop y' after id,"
        " ADD KEY k (a,b)": (
            "d",
            "t`1",
            [("ADD", "a, b", None, True)],
        ),
        "ALTER TABLE t DROP PRIMARY KEY, DROP keyed, CHANGE `a` total int, RENAME COLUMN b TO c, MODIFY d int FIRST;": (
            "shop",
            "t",
            [
                ("DROP", "keyed", None, False),
                ("CHANGE", "a", "total", False),
                ("RENAME", "b", "c", False),
                ("MODIFY", "d", None, True),
            ],
        ),
        "ALTER TABLE t COMMENT = 'add x', RENAME TO u": ("shop", "t", []),
    }
    statements_df = spark.createDataFrame(
        [(text,) for text in [*cases, "ANALYZE TABLE t"]], "sql_text STRING"
    )
    actual = [
        row[0]
        for row in statements_df.selectExpr(
            parse_alter_table("sql_text", "'shop'")
        ).collect()
    ]
    assert actual == [*cases.values(), None]


def compute_column_name_periods(spark, current_names, histories):
    """Return schema versions and name periods from per-source lists of ALTER clauses and table maps (name lists)."""
    table_maps, statements = [], []
    for source_id, history in enumerate(histories):
        for n, step in enumerate(history, 1):
            if isinstance(step, str):
                statement = {
                    "type_code": 2,
                    "default_schema": "shop",
                    "sql_text": f"ALTER TABLE notes {step}",
                }
                statements.append(
                    staged_event(100 * n, source_id=source_id, **statement)
                )
            else:
                table_maps.append(
                    staged_map(
                        100 * n,
                        [COLUMN_LAYOUTS[name] for name in step],
                        source_id=source_id,
                    )
                )
    versions_df = schemas.schema_versions(
        create_table_df(spark, "table_maps", table_maps)
    )
    catalog = build_notes_catalog(spark, *current_names)
    return versions_df, column_history.build_name_periods(
        versions_df, create_table_df(spark, "control_events", statements), catalog
    )


def test_infers_column_names_from_ddl_history_or_other_sources(spark):
    migrated = [
        ["id", "a", "b", "c"],
        "DROP a",
        ["id", "b", "c"],
        "ADD d double AFTER id, MODIFY c date FIRST",
        ["c", "id", "d", "b"],
        "RENAME COLUMN b TO title",
    ]
    lagging = [["id", "b", "c"]]
    unmatched = [["id", "a"]]
    renamed = [["c", "id", "d", "b"]]
    _, periods_df = compute_column_name_periods(
        spark, ["c", "id", "d", "title"], [migrated, lagging, unmatched, renamed]
    )
    actual_df = periods_df.filter("schema_version IS NOT NULL").selectExpr(
        "source_id", "array_join(column_names, ' ')", "evidence"
    )
    expected = [(0, "id a b c", "ddl"), (0, "id b c", "ddl"), (0, "c id d b", "ddl")]
    assert_rows(
        actual_df,
        [
            *expected,
            (1, "id b c", "fleet"),
            (2, None, "unknown"),
            (3, "c id d title", "catalog"),
        ],
    )


def test_column_names_are_unknown_when_dropped_column_position_is_ambiguous(spark):
    _, periods_df = compute_column_name_periods(
        spark, ["id", "a"], [[["id", "a", "a"], "DROP twin", ["id", "a"]]]
    )
    assert collect_rows(
        periods_df.filter("binlog_position = 100"), "column_names", "evidence"
    ) == [(None, "unknown")]
