"""Reference implementations of the jobs that filter changes and report them by row and by transaction."""

from collections import Counter
from itertools import groupby

from tests.brute_force.capture import (
    group_by,
    image,
    from_epoch_seconds,
    is_denied,
    apply_column_mask,
    numbered,
    coalesce_row_images,
    format_rows_json,
    attach_schema_versions,
)


def run_covers_event(run, event):
    return (
        run.source_id == event.source_id
        and run.start <= (event.place[0], event.start_position) < run.stop
    )


def _explode_event_rows(capture):
    return [
        (event, row_ix, *row)
        for event in capture.events
        for row_ix, row in enumerate(event.rows, 1)
    ]


def _get_changed_columns(event, before, cells):
    pairs = zip(
        apply_column_mask(before, event.included_before),
        apply_column_mask(cells, event.included),
    )
    return [
        (n, old, new)
        for n, (old, new) in enumerate(pairs, 1)
        if new is not None and old != new
    ]


def without_denied_tables(capture):
    denylists = (
        "dba, sre ,tmp,temp",
        "*.QRTZ_LOCKS, crm.payments,shop.*,shop.daily.totals",
    )
    for event in capture.events + capture.maps + capture.controls:
        if not (event.table and is_denied(event.table, *denylists)):
            yield *event.at, event.type_code, *(event.table or (None, None))


def run_ranges(capture):
    for run in capture.runs:
        selected = (
            event
            for event in capture.events
            if run.well_formed and run_covers_event(run, event)
        )
        yield from (
            (run.run_id, seq, *event.at) for seq, event in enumerate(selected, 1)
        )


def run_coverage(capture):
    runs = group_by(
        (run for run in capture.runs if run.well_formed and not run.gtid_set),
        lambda run: run.source_id,
    )

    def get_coverage_key(event):
        return event.source_id, sum(
            run_covers_event(run, event) for run in runs[event.source_id]
        )

    for (_, run_count), segment in groupby(capture.events, get_coverage_key):
        events = list(segment)
        yield *events[0].at, *events[-1].at[1:], run_count, len(events)


def changed_rows(capture):
    for seq, (event, row_ix, before, cells) in numbered(
        _explode_event_rows(capture), lambda row: row[0].source_id
    ):
        yield (
            event.source_id,
            seq,
            *event.at[1:],
            row_ix,
            *event.table,
            event.event_type,
            image(before),
            image(cells),
        )


def named_rows(capture):
    for event, version in attach_schema_versions(capture.events, capture.versions):
        if version and (column_names := capture.names(event.table)):
            for row_ix, (before, cells) in enumerate(event.rows, 1):
                yield (
                    *event.at,
                    row_ix,
                    *event.table,
                    version.label,
                    event.event_type,
                    image(before, column_names),
                    image(cells, column_names),
                )


def effective_events(capture):
    for event in capture.events:
        if effective_rows := [
            (before, cells)
            for before, cells in event.rows
            if not before or _get_changed_columns(event, before, cells)
        ]:
            yield *event.at, *event.table, event.event_type, len(effective_rows), len(
                event.rows
            ) - len(effective_rows), format_rows_json(effective_rows)


def column_changes(capture):
    for event, row_ix, before, cells in _explode_event_rows(capture):
        column_names = dict(enumerate(capture.names(event.table), 1))
        for n, old, new in _get_changed_columns(event, before, cells) if before else ():
            yield (
                *event.at,
                row_ix,
                n,
                *event.table,
                capture.row_key(event.table, before),
                column_names.get(n, f"COLUMN_{n}"),
                old,
                new,
            )


def undo_changes(capture):
    for seq, (event, row_ix, before, cells) in numbered(
        reversed(_explode_event_rows(capture)), lambda row: row[0].source_id
    ):
        if event.event_type == "INSERT":
            undo = "DELETE", image(cells), None, True
        elif event.event_type == "DELETE":
            undo = "INSERT", None, image(cells), all(event.included)
        else:
            lossless = all(
                old is not None
                for _, old, _ in _get_changed_columns(event, before, cells)
            )
            undo = (
                "UPDATE",
                image(coalesce_row_images(event, before, cells)),
                image(before),
                lossless,
            )
        yield event.source_id, seq, *event.at[1:], row_ix, *event.table, *undo


def column_profile(capture):
    written_cells = (
        (event.table, n, cell)
        for event, _, _, cells in _explode_event_rows(capture)
        for n, cell in enumerate(apply_column_mask(cells, event.included), 1)
        if event.event_type != "DELETE" and cell is not None
    )
    for (table, n), cells in group_by(written_cells, lambda cell: cell[:2]).items():
        values = [cell for *_, cell in cells if cell != "null"]
        column_name = dict(enumerate(capture.names(table), 1)).get(n)
        max_bytes = max((len(value.encode()) for value in values), default=None)
        yield *table, n, column_name, len(cells), len(cells) - len(values), len(
            set(values)
        ), max_bytes


def transaction_summary(capture):
    for transaction in capture.transactions:
        begin_event, row_events, end_event = (
            transaction.opener,
            transaction.events,
            transaction.closer,
        )
        all_events = [begin_event, *row_events, end_event or begin_event]
        timestamps = [event.binlog_timestamp for event in all_events]
        yield (
            *begin_event.at,
            begin_event.gtid,
            (
                {16: "committed", 2: "statement"}[end_event.type_code]
                if end_event
                else "open"
            ),
            end_event and end_event.xid,
            len(row_events),
            sum(len(event.rows) for event in row_events),
            len({event.table for event in row_events}),
            max(event.binlog_position for event in all_events)
            - begin_event.start_position,
            max(timestamps) - min(timestamps),
        )


def largest_transactions(capture):
    write_transactions = (
        transaction for transaction in capture.transactions if transaction.events
    )
    for day, transactions in group_by(
        write_transactions,
        lambda txn: from_epoch_seconds(txn.opener.binlog_timestamp).date(),
    ).items():
        transaction_sizes = [
            (
                Counter(event.table for event in txn.events for _ in event.rows),
                txn.opener,
            )
            for txn in transactions
        ]
        for rank, (row_counts, begin_event) in enumerate(
            sorted(transaction_sizes, key=lambda pair: -pair[0].total())[:10], 1
        ):
            yield day, rank, *begin_event.at, begin_event.gtid, row_counts.total(), *max(
                row_counts, key=row_counts.get
            )
