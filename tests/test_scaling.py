"""Tests for the query plan properties that determine whether a job scales on a large cluster."""

import os
import re
import struct
from functools import cache

import pytest

from rowtide.model import FILE_KEY, TABLE_KEY, EventType
from rowtide.operators import decoding
from rowtide.operators.levels import replay_levels
from rowtide.plans import archive, changes
from rowtide.sinks.scratch import materialize
from rowtide.sources import staged
from rowtide.sources.archive import list_log_files, read_log
from tests.builders.events import (
    BIGINT,
    serialize_event,
    build_insert_transaction,
    build_binlog_file,
    rows_event,
    table_map,
)
from tests.builders.tables import NOTES_TABLE, create_table_df
from tests.comparing import assert_rows, collect_rows
from tests.skew import NUM_TASKS, measure_max_shuffle_rows_per_task

NUM_EVENTS = 60_000


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [changes.transaction_summary])
def test_counting_rows_or_keys_does_not_shuffle_row_images(spark, fleet, capsys, job):
    plan = get_query_plan(job(spark, fleet.folder), capsys)
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not any(
        "event_rows" in columns for columns in shuffle_inputs
    )


def test_row_events_are_decoded_once_and_never_shuffled(spark, fleet, capsys):
    plan = get_query_plan(archive.wrapped_json(spark, fleet.folder), capsys)
    assert plan.count("decode_row_event(") == 1
    assert not re.search(r"\) Exchange\nInput .*body", plan)


def test_streams_file_larger_than_2_gib(spark, tmp_path):
    """Use a sparse file, padded with events of an ignored type whose bodies are never written."""
    (tmp_path / "1").mkdir()
    with open(tmp_path / "1" / "bin.1", "wb") as file:
        file.write(build_binlog_file([], checksummed=False))
        while file.tell() < 2**31:
            file.write(struct.pack("<IBIIIH", 0, 28, 1, 1 << 23, 0, 0))
            file.seek((1 << 23) - 19, os.SEEK_CUR)
        file.write(
            b"".join(
                serialize_event(event, checksummed=False)
                for event in build_insert_transaction(1)[2:4]
            )
        )
        file_size = file.tell()
    events_df = decoding.row_events(
        read_log(list_log_files(spark, str(tmp_path)), EventType.ROWS)
    )
    assert collect_rows(events_df, "binlog_position", "event_row_count") == [
        (file_size, 1)
    ]


def test_decodes_row_images_that_expand_100x_without_truncation(spark):
    column_types = [BIGINT] * 1000
    key_only_mask = [True] + [False] * 999
    delete_event = rows_event(
        32, 1, column_types, [(None, ["1"] * 1000)] * 200, key_only_mask
    )
    content = build_binlog_file(
        [table_map(1, ("shop", "wide"), column_types), *[delete_event] * 25]
    )
    files_df = create_table_df(
        spark,
        "binlog_files",
        [{"source_id": 1, "binlog_filename": "bin.1", "content": content}],
    )
    ((row_count, text_bytes),) = collect_rows(
        decoding.row_events(read_log(files_df)),
        "sum(json_array_length(event_rows))",
        "sum(octet_length(event_rows))",
    )
    assert row_count == 25 * 200 and text_bytes > 100 * len(content)


@pytest.fixture
def skewed_deliveries(spark):
    """Row events for one source and table. A third are duplicates of one event, and a third update the same row."""
    image_expr = """concat('{"COLUMN_1":', if(n % 3 = 1, 1, n), '}')"""
    events_df = spark.range(0, NUM_EVENTS, 1, NUM_TASKS).selectExpr(
        "if(id % 3 = 0, 0, id) AS n"
    )
    events_df = events_df.selectExpr(
        "1L + n DIV 1000000 AS source_id",
        "concat('bin.', n DIV 200) AS binlog_filename",
        "n % 200 * 10 AS binlog_position",
        "n AS binlog_timestamp",
        "timestamp_seconds(n) AS inserted_at",
        "31 AS type_code",
        "'shop' AS event_schema_name",
        "'notes' AS event_table_name",
        "array(true) AS included",
        "array(true) AS included_before",
        f"""concat('[{{"before":', {image_expr}, ',"after":', {image_expr}, '}}]') AS event_rows""",
    )
    return staged.with_derived_columns(events_df, "row_events")


def test_replay_levels_for_single_source_are_exact_and_avoid_skew(
    spark, like_a_cluster
):
    """A third of the transactions write one hot row, and another third each write two rows of one of many customers."""
    num_transactions = NUM_EVENTS // 2
    writes = []
    last_level_by_key = {}
    expected = []
    for n in range(num_transactions):
        keys = [
            ["hot", f"new {n}"],
            [f"{n % 500} {n % 7}", f"{n % 500} {7 + n % 11}"],
            [f"cold {n % 4000}"],
        ][n % 3]
        keys += ["hot"] * (n % 6000 == 1)
        level = 1 + max(last_level_by_key.get(key, 0) for key in keys)
        last_level_by_key.update(dict.fromkeys(keys, level))
        writes += [
            (1, n // 200, f"bin.{n // 200}", *NOTES_TABLE, n, key) for key in keys
        ]
        expected.append((n, level))
    writes_df = materialize(
        spark.createDataFrame(
            writes, [*FILE_KEY, *TABLE_KEY, "binlog_position", "row_key"]
        )
    )
    get_levels_df = cache(lambda: materialize(replay_levels(writes_df)))
    assert (
        0
        < measure_max_shuffle_rows_per_task(spark, get_levels_df, "levels")
        < 3 * len(writes) / NUM_TASKS
    )
    assert_rows(get_levels_df().select("binlog_position", "replay_level"), expected)
