"""Tests for the side outputs of the prebuilt jobs: quarantine tables, reports and persisted tables."""

from rowtide.plans import archive, changes, feed, gtids
from tests.brute_force import gtids as by_hand
from tests.builders.events import build_binlog_file
from tests.builders.tables import write_tables
from tests.comparing import assert_rows, collect_rows


def test_reports_missing_files_incidents_and_old_row_events_as_faults(spark, tmp_path):
    events_by_file = {
        "bin.0098": [(26, bytes(3))],
        "bin.0101": [(20, bytes(9))],
        "bin.0102": [],
    }
    files = [
        {"source_id": 1, "binlog_filename": name, "content": build_binlog_file(events)}
        for name, events in events_by_file.items()
    ]
    faults_df = archive.faults(spark, write_tables(tmp_path, binlog_files=files))
    assert_rows(
        faults_df.select("binlog_filename", "fault", "missing_files"),
        [
            ("bin.0098", "incident", None),
            ("bin.0099", "missing_file", 2),
            ("bin.0101", "old_row_event", None),
        ],
    )


def test_quarantines_truncated_packets(spark, odd, tmp_path):
    attributed_keys = collect_rows(
        feed.file_attribution(spark, odd.folder, f"{tmp_path}/out"),
        "source_id",
        "arrival",
    )
    received_keys = {(row.source_id, row.arrival) for row in odd.table("feed_packets")}
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").select("source_id", "arrival"),
        received_keys - set(attributed_keys),
    )


def test_reports_malformed_ranges(spark, odd, tmp_path):
    changes.run_ranges(spark, odd.folder, f"{tmp_path}/out")
    assert_rows(
        spark.read.json(f"{tmp_path}/out").select("run_id"),
        [(run.run_id,) for run in odd.runs if not run.well_formed],
    )


def test_quarantines_malformed_gtid_reports_and_invalid_updates(spark, odd, tmp_path):
    gtid_text_by_id = {
        report.set_id: report.gtid_set for report in odd.table("gtid_reports")
    }
    gtids.reported_intervals(spark, odd.folder, f"{tmp_path}/reports")
    malformed = [
        (set_id, text)
        for set_id, text in gtid_text_by_id.items()
        if text and by_hand.parse_set(text) is None
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/reports").select("set_id", "gtid_set"),
        malformed,
    )

    gtids.apply_updates(spark, odd.folder, f"{tmp_path}/edits")
    rejected = [
        (update.update_id, "no_set" if intervals else "malformed")
        for update, intervals in by_hand.parse_gtid_updates(odd)
        if not intervals
        or by_hand.parse_set(gtid_text_by_id.get(update.set_id)) is None
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/edits/quarantine").select(
            "update_id", "rejection"
        ),
        rejected,
    )


def test_writes_gtid_sets_with_added_transactions(spark, odd, tmp_path):
    gtids.add_transactions(spark, odd.folder, f"{tmp_path}/out")
    gtid_sets = {
        report.set_id: by_hand.parse_set(report.gtid_set)
        for report in odd.table("gtid_reports")
    }
    for update, intervals in by_hand.parse_gtid_updates(odd):
        if (
            update.update_kind == "add"
            and intervals
            and gtid_sets.get(update.set_id) is not None
        ):
            gtid_sets[update.set_id] += intervals
    expected = [
        (set_id, *interval)
        for set_id, intervals in gtid_sets.items()
        for interval in by_hand.merge(intervals or [])
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
