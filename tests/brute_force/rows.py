"""Reference implementations of the jobs that reconstruct or validate rows of tables with a primary key."""

import json
import re
from datetime import UTC, datetime
from decimal import Decimal
from itertools import pairwise

from tests.brute_force.capture import (
    parse_file_number,
    group_by,
    image,
    from_epoch_seconds,
    members,
)


def apply_write(row, write):
    if write.kind != "UPDATE":
        return write.values
    previous_values = dict(enumerate(row or []))
    return [cell or previous_values.get(n) for n, cell in enumerate(write.values)]


def replay_writes(writes, row=None):
    for write in writes:
        row = apply_write(row, write)
    return row


def group_by_key(writes):
    return group_by(writes, lambda write: write.key)


def _find_mismatched_columns(left, right):
    return [
        n
        for n, pair in enumerate(zip(left, right), 1)
        if None not in pair and pair[0] != pair[1]
    ]


def _index_snapshot_rows(capture):
    snapshots = capture.table("row_snapshots")
    for snapshot in snapshots:
        snapshot.place = (
            parse_file_number(snapshot.binlog_filename),
            snapshot.binlog_position,
        )
    return {
        (
            snapshot.source_id,
            snapshot.event_schema_name,
            snapshot.event_table_name,
            snapshot.row_key,
        ): snapshot
        for snapshot in snapshots
    }


def current_rows(capture):
    for key, writes in group_by_key(capture.writes).items():
        if row := replay_writes(writes):
            yield *key, image(row), *writes[-1].event.at[1:], len(writes)


def rows_as_of(capture):
    cutoffs = {}
    for event in capture.controls:
        if event.type_code in (33, 34) and from_epoch_seconds(
            event.binlog_timestamp
        ) >= datetime(2025, 3, 12, 12, tzinfo=UTC):
            cutoffs.setdefault(event.source_id, event.place)
    writes_before_cutoff = (
        write
        for write in capture.writes
        if write.event.place < cutoffs.get(write.key[0], (float("inf"),))
    )
    for key, writes in group_by_key(writes_before_cutoff).items():
        if row := replay_writes(writes):
            yield *key, image(row), *writes[-1].event.at[1:]


def typed_mirror(capture):
    enum_labels = dict(
        enumerate(
            re.findall(r"'(\w+)'", capture.catalog["shop", "baskets"][2].column_type), 1
        )
    )

    def parse_datetime(text):
        return None if text.startswith("0000") else datetime.fromisoformat(text)

    converters = (
        int,
        int,
        enum_labels.get,
        Decimal,
        str,
        str,
        parse_datetime,
        lambda text: parse_datetime(text).replace(tzinfo=UTC),
        str,
    )
    for key, writes in group_by_key(capture.writes).items():
        if key[1:3] == ("shop", "baskets") and (row := replay_writes(writes)):
            values = [json.loads(cell or "null") for cell in row] + [None] * len(
                converters
            )
            yield key[0], *(
                None if value is None else convert(value)
                for convert, value in zip(converters, values)
            )


def row_history(capture):
    for key, writes in group_by_key(capture.writes).items():
        row, version_no = None, 0
        for write, next_write in pairwise([*writes, None]):
            if row := apply_write(row, write):
                version_no += 1
                end_fields = (
                    (
                        from_epoch_seconds(next_write.event.binlog_timestamp),
                        next_write.kind,
                    )
                    if next_write
                    else (None, None)
                )
                yield *key, version_no, image(row), from_epoch_seconds(
                    write.event.binlog_timestamp
                ), *end_fields, next_write is None


def net_changes_per_file(capture):
    net_types = {
        (False, True): "INSERT",
        (True, False): "DELETE",
        (True, True): "UPDATE",
    }
    for key, writes in group_by(
        capture.writes, lambda write: (*write.key, write.event.binlog_filename)
    ).items():
        if net_type := net_types.get(
            (writes[0].kind != "INSERT", writes[-1].kind != "DELETE")
        ):
            yield *key, net_type, image(replay_writes(writes)), len(writes)


def chain_breaks(capture):
    for key, writes in group_by_key(capture.writes).items():
        for previous, write in pairwise(writes):
            if write.kind == "INSERT":
                violation = previous.kind != "DELETE" and "insert_on_live"
            elif previous.kind == "DELETE":
                violation = "write_on_deleted"
            else:
                violation = (
                    len(write.old) == len(previous.values)
                    and _find_mismatched_columns(write.old, previous.values)
                    and "before_mismatch"
                )
            if violation:
                yield *key, *write.event.at[
                    1:
                ], write.row_ix, violation, *previous.event.at[1:]


def key_lineage(capture):
    lineages = {}
    for write in capture.writes:
        if write.kind == "DELETE" and write.other_key:
            original_key, change_count = lineages.pop(write.key, (write.key[3], 0))
            lineages[(*write.key[:3], write.other_key)] = original_key, change_count + 1
            yield *write.event.at, write.row_ix, *write.key[
                1:
            ], write.other_key, original_key, change_count + 1
        elif write.kind != "UPDATE" and not write.other_key:
            lineages.pop(write.key, None)


def snapshot_reconciliation(capture):
    writes = group_by_key(capture.writes)
    for key, snapshot in _index_snapshot_rows(capture).items():
        prior_writes = [
            write for write in writes[key] if write.event.place <= snapshot.place
        ]
        if not prior_writes or prior_writes[-1].kind == "DELETE":
            yield *key, "deleted" if prior_writes else "unseen", None
        else:
            mismatched_columns = ",".join(
                map(
                    str,
                    _find_mismatched_columns(
                        prior_writes[-1].values, members(snapshot.row_image)
                    ),
                )
            )
            yield *key, (
                "differs" if mismatched_columns else "match"
            ), mismatched_columns or None


def merge_into_snapshot(capture):
    snapshots = _index_snapshot_rows(capture)
    snapshot_tables = {key[:3] for key in snapshots}
    writes = group_by_key(
        write for write in capture.writes if write.key[:3] in snapshot_tables
    )
    for key in {*snapshots, *writes}:
        snapshot = snapshots.get(key)
        newer_writes = [
            write
            for write in writes[key]
            if not snapshot or write.event.place > snapshot.place
        ]
        if row := replay_writes(newer_writes, snapshot and members(snapshot.row_image)):
            yield *key, image(row), "log" if newer_writes else "snapshot", len(
                newer_writes
            )
