import json
import re
import sqlite3

from rowtide.functions.values import mysql_literal
from tests.builders.events import VARCHAR
from tests.comparing import collect_rows


def translate_to_sqlite(statement):
    """Translate MySQL string escapes, null-safe equality and single-row changes (LIMIT 1) to SQLite syntax."""
    escapes = {"n": "\n", "r": "\r", "'": "''", "\\": "\\"}
    statement = (
        re.sub(r"\\(.)", lambda match: escapes[match[1]], statement)
        .replace("<=>", "IS")
        .removeprefix("USE `shop`; ")
    )
    return re.sub(
        r"(?s) WHERE (.*) LIMIT 1;",
        r" WHERE rowid = (SELECT min(rowid) FROM notes WHERE \1);",
        statement,
    )


def test_mysql_literal_formats_values_by_column_type(spark):
    cases = {
        ("null", 3, "int"): "NULL",
        ("-1", 8, "bigint unsigned"): str(2**64 - 1),
        ("-1.5", 5, "double unsigned"): "-1.5",
        ("0.1", 4, "float"): "CAST(0.1 AS FLOAT)",
        ('"-0.10"', 246, "decimal(3,2)"): "-0.10",
        ("true", 16, "bit(1)"): "TRUE",
        ('"FF00"', 252, "blob"): "X'FF00'",
        ('"4142"', 252, "blob"): "'4142'",
        ('"CAFE"', 15, "varchar(4)"): "'CAFE'",
        ('"a\\u0000"', 15, None): "'a\\0'",
        ('{"k":"\'\\n"}', 245, "json"): 'CAST(\'{"k":"\\\'\\\\n"}\' AS JSON)',
    }
    values_df = spark.createDataFrame(
        list(cases), "cell STRING, code INT, declared STRING"
    )
    assert collect_rows(values_df, mysql_literal("cell", "code", "declared")) == [
        (literal,) for literal in cases.values()
    ]
