"""Expected final output of the streaming jobs, independent of micro-batch boundaries."""

from tests.brute_force import gtids
from tests.brute_force.capture import (
    parse_file_number,
    group_by,
    image,
    from_epoch_seconds,
    to_epoch_micros,
    numbered,
)
from tests.brute_force.exports import get_staged_head_position
from tests.brute_force.rows import group_by_key


def schema_versions(capture):
    for version in capture.versions:
        lineage = (
            version.label,
            version.number,
            version.previous and version.previous.label,
        )
        yield version.source_id, *version.table, *lineage, version.binlog_timestamp, len(
            version.layout
        )


def row_upserts(capture):
    for key, (*_, last_write) in group_by_key(capture.writes).items():
        yield *key, *last_write.event.at[
            1:
        ], last_write.row_ix, last_write.kind == "DELETE", image(last_write.values)


def committed_changes(capture):
    for transaction in capture.transactions:
        if (end_event := transaction.closer) and end_event.type_code == 16:
            commit_fields = (
                transaction.opener.gtid,
                end_event.xid,
                end_event.binlog_position,
                end_event.binlog_timestamp,
            )
            for seq, event in enumerate(transaction.events, 1):
                yield *event.at, *event.table, event.event_type, *commit_fields, seq, len(
                    transaction.events
                )


def gtid_checkpoint(capture):
    for source_id, events in group_by(
        capture.controls, lambda event: event.source_id
    ).items():
        captured_gtids = gtids.parse_set(
            ",".join(event.gtid or "" for event in events if event.type_code == 33)
        )
        yield source_id, gtids.format_gtid_set(captured_gtids), gtids.size(
            captured_gtids
        ), *get_staged_head_position(events[-1])


def lag_monitor(capture):
    windows = group_by(
        capture.events,
        lambda event: (
            event.source_id,
            from_epoch_seconds(event.binlog_timestamp // 600 * 600),
        ),
    )
    for window_key, events in windows.items():
        lags = [
            to_epoch_micros(event.inserted_at) - event.binlog_timestamp * 10**6
            for event in events
        ]
        yield *window_key, len(events), sum(len(event.rows) for event in events), min(
            lags
        ), max(lags)
