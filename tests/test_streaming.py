"""Tests for stream shutdown, restarts and batch replay. End-to-end stream results are tested with the other jobs."""

import os
import re
import time
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from rowtide.frames import union_all
from rowtide.sinks.event_tables import EventLedger
from rowtide.sources.archive import stream_log_files
from rowtide.streaming import staged
from rowtide.streaming.archive import ArchiveChangesJob
from rowtide.streaming.feed import FeedExport
from rowtide.streaming.runner import CATCH_UP, RunLimits, run_batches
from tests.brute_force.capture import from_epoch_seconds
from tests.builders.events import (
    BIGINT,
    BASE_TIMESTAMP,
    VARCHAR,
    compressed_payload_event,
    format_description_event,
    serialize_event,
    build_insert_transaction,
    build_binlog_file,
    rotate,
)
from tests.builders.tables import (
    create_table_df,
    build_notes_catalog,
    staged_event,
    staged_map,
    staged_rows,
)
from tests.comparing import assert_rows, collect_rows
from tests.passes import track_rows_read

NARROW, WIDE = [BIGINT], [BIGINT, VARCHAR]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox" / "1").mkdir(parents=True)
    return tmp_path / "inbox"


def test_time_limit_finishes_in_flight_batch_without_data_loss(spark, inbox):
    for file_number in range(3):
        (inbox / "1" / f"bin.{file_number}").write_bytes(build_binlog_file([]))
    processed_files = []

    def run_stream(seconds_per_batch, limits):
        def process_batch(batch_df, _):
            time.sleep(seconds_per_batch)
            processed_files.extend(collect_rows(batch_df, "binlog_filename"))

        run_batches(
            stream_log_files(spark, str(inbox), bytes_per_batch=1),
            process_batch,
            str(inbox.parent / "checkpoint"),
            limits,
        )

    run_stream(4, RunLimits(max_seconds=3, follow=True))
    assert len(processed_files) <= 1 and not spark.streams.active
    run_stream(0, CATCH_UP)
    assert set(processed_files) == {("bin.0",), ("bin.1",), ("bin.2",)}


def test_corrupt_file_does_not_stop_change_stream(spark, inbox):
    # These files are intentionally corrupt.
    (inbox / "1" / "bin.1").write_bytes(b"junk")
    (inbox / "1" / "bin.2").write_bytes(
        build_binlog_file(build_insert_transaction(1))[:-1]
    )
    job = ArchiveChangesJob(spark, str(inbox.parent / "job"))
    job.run(str(inbox))
    assert collect_rows(job.changes(), "event_rows") == [
        ('[{"COLUMN_1":1,"COLUMN_2":"note"}]',)
    ]
    assert_rows(
        job.quarantine().select("binlog_filename", "fault"),
        [("bin.1", "bad_magic"), ("bin.2", "truncated")],
    )


def test_reads_late_arriving_file_regardless_of_age(spark, inbox):
    job = ArchiveChangesJob(spark, str(inbox.parent / "job"))
    for file_number, age_seconds in ((2, 0), (1, 10**8)):
        path = inbox / "1" / f"bin.{file_number}"
        path.write_bytes(build_binlog_file(build_insert_transaction(file_number)))
        os.utime(path, (0, time.time() - age_seconds))
        job.run(str(inbox))
    assert_rows(job.changes().select("binlog_filename"), [("bin.1",), ("bin.2",)])


def create_packets_df(spark, packets, source_ids=(1,)):
    """Create a feed_packets DataFrame with the same packets, keyed by arrival number, for each source."""
    rows = [
        {
            "arrival": arrival,
            "received_at": from_epoch_seconds(BASE_TIMESTAMP),
            "packet": packet,
        }
        for arrival, packet in packets.items()
    ]
    return create_table_df(
        spark,
        "feed_packets",
        [{"source_id": source_id, **row} for source_id in source_ids for row in rows],
    )


def test_feed_decompresses_transactions_and_honors_declared_checksum_setting(
    spark, tmp_path
):
    # One payload is intentionally corrupt, and another is missing its table map.
    change_events = [
        build_insert_transaction(1)[2],
        compressed_payload_event(build_insert_transaction(10)[1:]),
        compressed_payload_event(build_insert_transaction(11)[3:]),
        (40, b"\0junk"),
    ]
    change_events += [(39, bytes(12)), build_insert_transaction(12)[3]]
    job = FeedExport(
        spark, str(tmp_path), build_notes_catalog(spark), always_checksummed=False
    )
    for batch_id, checksummed in enumerate((True, False)):
        binlog_events = [format_description_event(checksummed), *change_events]
        packets = [
            serialize_event(rotate(f"bin.{batch_id}"), checksummed=not checksummed)
        ]
        packets += [
            serialize_event(event, 1000 * n, checksummed=checksummed)
            for n, event in enumerate(binlog_events, 1)
        ]
        job.export_batch(
            create_packets_df(spark, dict(enumerate(packets, 100 * batch_id))), batch_id
        )
    expected_outcomes = [
        (3, "exported", '[{"id":10,"note":"note"}]'),
        (0, "exported", '[{"id":12,"note":"note"}]'),
    ]
    expected_outcomes += [
        (1, "undecodable", None),
        (0, "broken_payload", None),
        (0, "partial_update", None),
    ]
    outcomes_df = job.outcomes().select(
        "binlog_filename", "inner_ix", "status", "event_rows"
    )
    assert_rows(
        outcomes_df,
        [
            (name, *outcome)
            for name in ("bin.0", "bin.1")
            for outcome in expected_outcomes
        ],
    )


def test_late_event_reads_only_state_for_its_binlog_file(spark, tmp_path):
    ledger = EventLedger(spark, str(tmp_path))
    for batch_id, file_number in enumerate((1, 1, 2, 3)):
        events_df = create_table_df(
            spark,
            "control_events",
            [staged_event(10 + batch_id, file_number, type_code=34)],
        )
        ledger.record(events_df, ledger.of_files(events_df, before=batch_id), batch_id)
    state_df = ledger.of_files(
        create_table_df(spark, "control_events", [staged_event(99, 1, type_code=34)]),
        before=4,
    )
    assert_rows(state_df.select("binlog_position"), [(10,), (11,)])
    assert {Path(path).parents[1].name for path in state_df.inputFiles()} == {"batch=1"}


def process_each_batch_twice(job, *batches):
    for batch_id, batch_df in enumerate(batches):
        job.take_batch(batch_df, batch_id)
        job.take_batch(batch_df, batch_id)
    return job.result()


def test_duplicate_table_maps_in_later_batch_create_no_schema_version(spark, tmp_path):
    table_maps = [
        staged_map(10 * n, layout)
        for n, layout in enumerate([NARROW, NARROW, WIDE, WIDE, NARROW], 1)
    ]
    batches = create_table_df(spark, "table_maps", table_maps[:3]), create_table_df(
        spark, "table_maps", table_maps
    )
    versions_df = process_each_batch_twice(
        staged.SchemaVersionJob(spark, str(tmp_path)), *batches
    )
    assert_rows(
        versions_df.selectExpr("version_no", "right(schema_version, 2)"),
        [(1, "10"), (2, "30"), (3, "50")],
    )
    with pytest.raises(SparkRuntimeException, match="out of log order"):
        staged.SchemaVersionJob(spark, str(tmp_path)).take_batch(
            create_table_df(spark, "table_maps", [staged_map(15, WIDE)]), 2
        )


def test_buffers_transaction_across_batches_until_commit(spark, tmp_path):
    def create_batch_df(row_events, control_events):
        return union_all(
            create_table_df(spark, "row_events", row_events),
            create_table_df(spark, "control_events", control_events),
        )

    begin = staged_event(10, type_code=34)
    commit = staged_event(40, type_code=16, xid=9)
    first, second = (
        staged_rows(position, 30, [(None, ["1"])]) for position in (20, 30)
    )
    job = staged.CommittedChangesJob(spark, str(tmp_path))
    assert process_each_batch_twice(
        job, create_batch_df([first], [begin]), create_batch_df([first, second], [])
    ).isEmpty()
    job.take_batch(create_batch_df([], [commit]), 2)
    job.take_batch(create_batch_df([first, second], [begin, commit]), 3)
    assert_rows(
        job.result().select("binlog_position", "xid", "event_no", "event_total"),
        [(20, 9, 1, 2), (30, 9, 2, 2)],
    )


def test_row_event_arriving_after_its_commit_raises(spark, tmp_path):
    control_df = create_table_df(
        spark,
        "control_events",
        [staged_event(10, type_code=34), staged_event(40, type_code=16, xid=9)],
    )
    events_df = union_all(
        create_table_df(spark, "row_events", [staged_rows(20, 30, [(None, ["1"])])]),
        control_df,
    )
    job = staged.CommittedChangesJob(spark, str(tmp_path))
    job.take_batch(events_df.filter("type_code <> 30"), 0)
    with pytest.raises(
        ValueError, match="out of log order: source 1, db.a-bin.000001:20"
    ):
        job.take_batch(events_df.filter("type_code = 30"), 1)


def create_mixed_events_df(spark, row_events, control_events):
    return union_all(
        create_table_df(spark, "row_events", row_events),
        create_table_df(spark, "control_events", control_events),
    )


def test_committed_changes_scans_duplicate_free_batch_at_most_four_times(
    spark, tmp_path
):
    job = staged.CommittedChangesJob(spark, str(tmp_path))
    for batch_id, start_position in enumerate((100, 200)):
        control_events = [
            staged_event(start_position, type_code=16, xid=batch_id),
            staged_event(start_position + 10, type_code=34),
        ]
        batch_df, rows_read = track_rows_read(
            create_mixed_events_df(
                spark,
                [staged_rows(start_position + 20, 30, [(None, ["1"])])],
                control_events,
            )
        )
        job.take_batch(batch_df, batch_id)
        assert rows_read.value <= 4 * 3
    assert_rows(job.result().select("binlog_position", "xid"), [(120, 1)])


def test_committed_changes_prunes_unused_stream_columns(spark, tmp_path):
    control_events = [
        staged_event(10, type_code=34),
        staged_event(30, type_code=16, xid=9),
    ]
    events_df = create_mixed_events_df(
        spark, [staged_rows(20, 30, [(None, ["1"])])], control_events
    )
    events_df.write.parquet(str(tmp_path / "inbox"))
    stream_df = spark.readStream.schema(events_df.schema).parquet(
        str(tmp_path / "inbox")
    )
    job = staged.CommittedChangesJob(spark, str(tmp_path / "job"))
    job.run(stream_df.selectExpr("*", "string(raise_error(binlog_filename)) AS unused"))
    assert_rows(job.result().select("xid", "event_rows"), [(9, '[{"COLUMN_1":1}]')])


def test_buffers_open_transaction_despite_duplicates_and_null_keys(spark, tmp_path):
    begin = staged_event(10, type_code=34)
    commit = staged_event(40, type_code=16, xid=9)
    first, second = (
        staged_rows(position, 30, [(None, ["1"])]) for position in (20, 30)
    )
    null_key_events = [
        {**first, key: None}
        for key in ("source_id", "binlog_filename", "binlog_position", "type_code")
    ]
    batches = [
        ([first, first, *null_key_events], [begin, begin]),
        ([], []),
        ([first, {**second, "event_rows": None}], [begin]),
        ([], [commit, commit]),
    ]
    job = staged.CommittedChangesJob(spark, str(tmp_path))
    for batch_id, batch in enumerate(batches):
        job.take_batch(create_mixed_events_df(spark, *batch), batch_id)
    committed_df = job.result().select(
        "binlog_position", "event_no", "event_total", "event_rows"
    )
    assert_rows(committed_df, [(20, 1, 2, '[{"COLUMN_1":1}]'), (30, 2, 2, None)])


def test_late_write_does_not_restore_deleted_row(spark, tmp_path):
    insert, delete = (
        staged_rows(position, type_code, [(None, ["1", "null"])])
        for position, type_code in ((10, 30), (20, 32))
    )
    job = staged.LatestWritesJob(spark, str(tmp_path), build_notes_catalog(spark))
    latest_df = process_each_batch_twice(
        job,
        create_table_df(spark, "row_events", [delete]),
        create_table_df(spark, "row_events", [insert]),
    )
    assert collect_rows(latest_df, "row_key", "is_deleted", "row_image") == [
        ("[1]", True, None)
    ]


def test_lag_monitor_updates_period_for_late_event_and_ignores_duplicate(
    spark, tmp_path
):
    on_time, duplicate, late = (
        staged_rows(position, 30, [(None, ["1"])], delay=delay)
        for position, delay in ((10, 1), (10, 9000), (20, 5000))
    )
    batches = create_table_df(spark, "row_events", [on_time]), create_table_df(
        spark, "row_events", [duplicate, late]
    )
    periods_df = process_each_batch_twice(
        staged.LagMonitorJob(spark, str(tmp_path)), *batches
    )
    assert collect_rows(periods_df, "event_count", "min_lag", "max_lag") == [
        (2, 10**6, 5000 * 10**6)
    ]
