"""Tests for multi-run exports: executors handle the folders, and each run joins only to events near its range."""

import re

import pytest
from rowtide.exports.many_folders import read_folders
from rowtide.functions import coordinates
from rowtide.operators import runs
from rowtide.sinks import folders
from tests.builders.tables import NOTES_TABLE, create_table_df, staged_event
from tests.comparing import assert_rows

BINLOG_FILENAME = "db.a-bin.000001"


def create_inserts_df(spark, positions):
    fields = {
        "table": NOTES_TABLE,
        "type_code": 30,
        "included": [True],
        "event_rows": '[{"COLUMN_1":1}]',
    }
    return create_table_df(
        spark,
        "row_events",
        [staged_event(position, **fields) for position in positions],
    )


def create_capture_runs_df(spark, ranges):
    rows = [
        {
            "run_id": n,
            "source_id": 1,
            "from_file": BINLOG_FILENAME,
            "from_position": start,
            "stop_at": f"{BINLOG_FILENAME}:{stop}",
        }
        for n, (start, stop) in enumerate(ranges)
    ]
    return create_table_df(spark, "capture_runs", rows)


def test_range_join_prunes_candidate_events_for_short_runs(spark, monkeypatch):
    events_df = create_inserts_df(spark, [*range(1000, 2_001_000, 1000), 2**60])
    ranges = [*((20_000 * n, 20_000 * (n + 1)) for n in range(100)), (1_999_000, 2**61)]
    runs_df = runs.validate_runs(create_capture_runs_df(spark, ranges)).select(
        "run_id", "source_id", "range_start", "range_stop"
    )
    counts_df = runs.join_events_in_range(runs_df, events_df).groupBy("run_id").count()
    assert_rows(counts_df, [*((n, 20) for n in range(100)), (100, 2)])
    monkeypatch.setattr(coordinates, "starts_between", lambda *bounds: "true")
    assert runs.join_events_in_range(runs_df, events_df).count() < 4 * 2000


def test_range_join_does_not_sort_events(spark, like_a_cluster, capsys):
    runs_df = runs.validate_runs(create_capture_runs_df(spark, [(0, 200)])).select(
        "run_id", "source_id", "range_start", "range_stop"
    )
    joined_df = runs.join_events_in_range(
        runs_df, create_inserts_df(spark, [50, 150, 950])
    )
    joined_df.explain()
    assert not re.search(r"Sort \[.*\bpage#", capsys.readouterr().out)
    assert_rows(joined_df.select("binlog_position"), [(50,), (150,)])
