"""Reference implementations of the GTID set jobs. A GTID set is a list of (uuid, start, end) intervals."""

import re
from itertools import pairwise, permutations

from tests.brute_force.capture import group_by, to_epoch_micros

_GTID_ENTRY_PATTERN = re.compile(
    r"([0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})((?::[0-9]+(?:-[0-9]+)?)+)"
)


def parse_entry(text):
    if not (match := _GTID_ENTRY_PATTERN.fullmatch(text or "")):
        return None
    intervals = [
        (match[1].lower(), int(interval.split("-")[0]), int(interval.split("-")[-1]))
        for interval in match[2][1:].split(":")
    ]
    return (
        intervals if all(start <= end < 2**63 for _, start, end in intervals) else None
    )


def parse_entries(text):
    entries = [
        parse_entry(entry)
        for entry in (text or "").replace("\n", "").split(",")
        if entry
    ]
    return None if text is None or None in entries else entries


def parse_set(text):
    entries = parse_entries(text)
    return (
        None
        if entries is None
        else merge(interval for entry in entries for interval in entry)
    )


def merge(intervals):
    merged = []
    for uuid, start, end in sorted(intervals):
        if merged and merged[-1][0] == uuid and start <= merged[-1][2] + 1:
            merged[-1] = uuid, merged[-1][1], max(end, merged[-1][2])
        else:
            merged.append((uuid, start, end))
    return merged


def subtract_intervals(intervals, removed):
    for removed_uuid, low, high in removed:
        remaining = []
        for uuid, start, end in intervals:
            candidates = (
                [(start, min(end, low - 1)), (max(start, high + 1), end)]
                if uuid == removed_uuid
                else [(start, end)]
            )
            remaining += [
                (uuid, *bounds) for bounds in candidates if bounds[0] <= bounds[1]
            ]
        intervals = remaining
    return merge(intervals)


def size(intervals):
    return sum(end - start + 1 for _, start, end in intervals)


def holds(intervals, gtid):
    if gtid is None:
        return False
    server_uuid, transaction_id = gtid.lower().split(":")
    return any(
        uuid == server_uuid and start <= int(transaction_id) <= end
        for uuid, start, end in intervals
    )


def format_gtid_set(intervals):
    intervals_by_uuid = group_by(merge(intervals), lambda interval: interval[0])
    return ",".join(
        uuid + "".join(f":{start}-{end}" for _, start, end in group)
        for uuid, group in intervals_by_uuid.items()
    )


def _get_valid_reports(capture):
    reports = capture.table("gtid_reports")
    for report in reports:
        report.spans = parse_set(report.gtid_set)
    valid_reports = (report for report in reports if report.spans is not None)
    return sorted(valid_reports, key=lambda report: (report.polled_at, report.set_id))


def parse_gtid_updates(capture):
    for update in sorted(
        capture.table("gtid_updates"), key=lambda update: update.update_id
    ):
        intervals = parse_entry(update.gtid_text)
        is_single_gtid = intervals and re.fullmatch(r"[^:]*:[0-9]+", update.gtid_text)
        yield update, (
            intervals if update.update_kind == "put" or is_single_gtid else None
        )


def _group_reports_by_poll(capture):
    return group_by(
        _get_valid_reports(capture), lambda report: (report.source_id, report.polled_at)
    )


def _group_reports_by_replica(capture):
    return group_by(
        _get_valid_reports(capture),
        lambda report: (report.source_id, report.replica_id),
    )


def _group_gtid_events_by_source(capture):
    return group_by(
        (event for event in capture.controls if event.type_code == 33),
        lambda event: event.source_id,
    )


def reported_intervals(capture):
    for report in _get_valid_reports(capture):
        for entry_ix, entry in enumerate(parse_entries(report.gtid_set), 1):
            for interval_ix, interval in enumerate(entry, 1):
                yield report.set_id, entry_ix, interval_ix, *interval


def canonical_sets(capture):
    for report in capture.table("gtid_reports"):
        if (intervals := parse_set(report.gtid_set)) is None:
            yield report.set_id, (
                "null" if report.gtid_set is None else "malformed"
            ), None, None, None, None
        else:
            yield report.set_id, "valid", format_gtid_set(intervals), len(
                {interval[0] for interval in intervals}
            ), len(intervals), size(intervals)


def add_transactions(capture):
    gtid_sets = {report.set_id: report.spans for report in _get_valid_reports(capture)}
    for update, intervals in parse_gtid_updates(capture):
        if update.update_kind != "add":
            continue
        if intervals is None:
            status = "malformed"
        elif update.set_id not in gtid_sets:
            status = "no_set"
        else:
            status = (
                "known" if holds(gtid_sets[update.set_id], update.gtid_text) else "new"
            )
            gtid_sets[update.set_id] += intervals
        yield update.update_id, update.set_id, status, *(
            intervals[0][:2] if intervals else (None, None)
        )


def apply_updates(capture):
    gtid_sets = {report.set_id: report.spans for report in _get_valid_reports(capture)}
    for update, intervals in parse_gtid_updates(capture):
        if intervals and update.set_id in gtid_sets:
            replaced_uuid = intervals[0][0] if update.update_kind == "put" else None
            gtid_sets[update.set_id] = [
                interval
                for interval in gtid_sets[update.set_id]
                if interval[0] != replaced_uuid
            ] + intervals
    return [
        (set_id, *interval)
        for set_id, intervals in gtid_sets.items()
        for interval in merge(intervals)
    ]


def containment(capture):
    for poll_key, reports in _group_reports_by_poll(capture).items():
        for left, right in permutations(reports, 2):
            yield left.set_id, right.set_id, *poll_key, not subtract_intervals(
                left.spans, right.spans
            ), left.spans == right.spans


def replica_progress(capture):
    progress_statuses = {
        (False, False): "equal",
        (True, False): "advanced",
        (False, True): "regressed",
        (True, True): "diverged",
    }
    for replica_key, reports in _group_reports_by_replica(capture).items():
        yield reports[0].set_id, *replica_key, None, None, None, "first"
        for old, new in pairwise(reports):
            added = size(subtract_intervals(new.spans, old.spans))
            removed = size(subtract_intervals(old.spans, new.spans))
            yield new.set_id, *replica_key, old.set_id, added, removed, progress_statuses[
                added > 0, removed > 0
            ]


def failover_check(capture):
    for reports in _group_reports_by_poll(capture).values():
        for report in reports:
            peer_intervals = [
                interval
                for peer in reports
                if peer is not report
                for interval in peer.spans
            ]
            missing = subtract_intervals(peer_intervals, report.spans)
            exclusive = subtract_intervals(report.spans, peer_intervals)
            replica_key = report.source_id, report.replica_id
            yield report.set_id, *replica_key, format_gtid_set(
                missing
            ), format_gtid_set(exclusive), size(missing), not missing


def capture_gaps(capture):
    for source_id, gtid_events in _group_gtid_events_by_source(capture).items():
        first_event_by_gtid = {
            parse_entry(event.gtid)[0][:2]: event
            for event in reversed(gtid_events)
            if event.gtid
        }
        for (uuid, low), (next_uuid, high) in pairwise(sorted(first_event_by_gtid)):
            if uuid == next_uuid and high > low + 1:
                resume_event = first_event_by_gtid[uuid, low]
                yield source_id, uuid, low + 1, high - 1, high - low - 1, resume_event.binlog_filename, resume_event.start_position


def replica_delay(capture):
    gtid_events = _group_gtid_events_by_source(capture)
    for report in _get_valid_reports(capture):
        event = next(
            (
                event
                for event in gtid_events[report.source_id]
                if not holds(report.spans, event.gtid)
            ),
            None,
        )
        resume_fields = (None, None, None, 0)
        if event:
            delay_seconds = max(
                0, to_epoch_micros(report.polled_at) // 10**6 - event.binlog_timestamp
            )
            resume_fields = (
                event.gtid,
                event.binlog_filename,
                event.start_position,
                delay_seconds,
            )
        yield report.set_id, report.source_id, report.replica_id, *resume_fields


def pending_changes(capture):
    events = group_by(capture.events, lambda event: event.source_id)
    for (source_id, replica_id), (*_, latest_report) in _group_reports_by_replica(
        capture
    ).items():
        for event in events[source_id]:
            if not holds(latest_report.spans, gtid := capture.gtid_of.get(event.at)):
                yield replica_id, *event.at, latest_report.set_id, gtid, event.event_type
