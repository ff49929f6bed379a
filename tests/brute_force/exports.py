"""Reference implementations of the export jobs."""

from types import SimpleNamespace

from rowtide.model import EVENT_TYPE_NAMES
from tests.brute_force import gtids
from tests.brute_force.capture import (
    compact,
    find_schema_versions,
    group_by,
    from_epoch_seconds,
    is_denied,
    parse_comma_list,
    to_epoch_micros,
    numbered,
    format_rows_json,
    attach_schema_versions,
)
from tests.brute_force.changes import run_covers_event

_MAINTENANCE_DATABASES = {
    "dba",
    "sre",
    "tmp",
    "temp",
    "mysql",
    "sys",
    "performance_schema",
    "information_schema",
}
_SCHEDULER_TABLES = "SCHEDULER_STATE LOCKS TRIGGERS JOB_DETAILS CALENDARS SIMPLE_TRIGGERS CRON_TRIGGERS BLOB_TRIGGERS FIRED_TRIGGERS"
_MAINTENANCE_TABLES = {
    "DATABASECHANGELOG",
    "DATABASECHANGELOGLOCK",
    *(f"QRTZ_{name}" for name in _SCHEDULER_TABLES.split()),
}


def _filter_business_events(events):
    return [
        event
        for event in events
        if event.table[0] not in _MAINTENANCE_DATABASES
        and event.table[1] not in _MAINTENANCE_TABLES
    ]


def _group_by_source(events):
    return group_by(events, lambda event: event.source_id)


def _count_rows(events):
    return sum(len(event.rows) for event in events)


def exported(capture, events, table_maps):
    """Yield an export record per event, with column names resolved. Archived events also include ``inner_ix``."""
    for seq, (event, version) in numbered(
        attach_schema_versions(events, find_schema_versions(table_maps)),
        lambda pair: pair[0].source_id,
    ):
        yield (
            event.source_id,
            seq,
            event.binlog_filename,
            event.binlog_position,
            *([event.inner_ix] if hasattr(event, "inner_ix") else []),
            event.binlog_timestamp,
            from_epoch_seconds(event.binlog_timestamp),
            *event.table,
            event.event_type,
            version and version.label,
            len(event.rows),
            event.inserted_at,
            format_rows_json(event.rows, version and capture.names(event.table)),
        )


def get_staged_head_position(event):
    rotate_target = (
        (event.next_filename, event.next_position) if event.type_code == 4 else (None,)
    )
    return event.at[1:] if None in rotate_target else rotate_target


def named_events(capture):
    return exported(capture, capture.events, capture.maps)


def manifest(capture):
    for key, entries in group_by(
        numbered(capture.events), lambda entry: (*entry[1].at[:2], *entry[1].table)
    ).items():
        metrics = [
            (
                seq,
                event.binlog_position,
                event.binlog_timestamp,
                from_epoch_seconds(event.binlog_timestamp),
                event.inserted_at,
                len(event.rows),
            )
            for seq, event in entries
        ]
        yield (
            *key,
            *(
                aggregate(values)
                for values in zip(*metrics)
                for aggregate in (min, max)
            ),
            _count_rows(event for _, event in entries),
        )


def schema_changes(capture):
    for version in capture.versions:
        layout_arrays = map(
            compact, (version.column_types, version.column_metas, version.null_bits)
        )
        catalog_fields = capture.table_info(version.table), version.inserted_at
        yield version.source_id, version.id, *version.table, version.label, version.binlog_timestamp, *layout_arrays, *catalog_fields


def lag_stats(capture):
    for source_id, events in _group_by_source(capture.events).items():
        event_times = [from_epoch_seconds(event.binlog_timestamp) for event in events]
        ingest_times = [event.inserted_at for event in events]
        time_ranges = (
            (max(event_times), min(event_times)),
            (max(ingest_times), min(ingest_times)),
            (max(ingest_times), max(event_times)),
            (min(ingest_times), min(event_times)),
        )
        counts = len({event.binlog_filename for event in events}), len(
            {".".join(event.table) for event in events}
        )
        yield (
            source_id,
            min(event_times),
            max(event_times),
            *(
                to_epoch_micros(end) - to_epoch_micros(start)
                for end, start in time_ranges
            ),
            *counts,
            _count_rows(events),
        )


def staged_changes(capture):
    business_events = _group_by_source(_filter_business_events(capture.events))
    versions = _group_by_source(_filter_business_events(capture.versions))
    for source_id, all_events in _group_by_source(
        capture.events + capture.maps + capture.controls
    ).items():
        events, last_event = business_events[source_id], max(
            all_events, key=lambda event: event.place
        )
        unnamed_count = sum(
            not (version and capture.names(event.table))
            for event, version in attach_schema_versions(events, versions[source_id])
        )
        manifest_keys = {(event.binlog_filename, event.table) for event in events}
        yield (
            source_id,
            "{}_{}".format(*get_staged_head_position(last_event)),
            len(events),
            _count_rows(events),
            unnamed_count,
            len(versions[source_id]),
            len(manifest_keys),
        )


def configured_runs(capture):
    events = _group_by_source(capture.events)
    for run in capture.runs:
        included_types = parse_comma_list((run.include_event_types or "").lower())
        executed_gtids = gtids.parse_set(run.gtid_set or "")
        validation_errors = {
            "bad_range": not run.well_formed,
            "bad_types": included_types
            - {name.lower() for name in EVENT_TYPE_NAMES.values()},
            "bad_gtid_set": executed_gtids is None,
        }
        if status := next(
            (status for status, applies in validation_errors.items() if applies), None
        ):
            yield run.run_id, status, None, None, None, None
            continue
        scan_range = SimpleNamespace(
            source_id=run.source_id,
            start=(0, 0) if run.gtid_set else run.start,
            stop=run.stop,
        )
        selected = [
            event
            for event in events[run.source_id]
            if run_covers_event(scan_range, event)
            and not gtids.holds(executed_gtids, capture.gtid_of.get(event.at))
            if not included_types
            or EVENT_TYPE_NAMES[event.type_code].lower() in included_types
            if not is_denied(event.table, run.excluded_dbs, run.excluded_objects)
        ]
        yield run.run_id, "ok", len(selected), _count_rows(selected), *(
            selected[-1].at[1:] if selected else (None, None)
        )


def incremental_merge(capture):
    for source_id, deliveries in _group_by_source(
        capture.deliveries("row_events")
    ).items():
        target = {}
        for day, batch in sorted(
            group_by(deliveries, lambda event: event.inserted_at.date()).items()
        ):
            new_events = {
                event.place: event for event in batch if event.place not in target
            }
            high_watermark = max(target, default=())
            target.update(new_events)
            yield (
                source_id,
                day,
                len(batch),
                len(new_events),
                sum(position < high_watermark for position in new_events),
                len(target),
                *target[max(target)].at[1:],
            )


def _change(event, version):
    return *event.table, event.event_type, version and version.label, len(event.rows)


def loaded_runs(capture):
    runs = _group_by_source(
        run for run in capture.runs if run.well_formed and not run.gtid_set
    )

    def get_covering_run_ids(event):
        return [
            run.run_id for run in runs[event.source_id] if run_covers_event(run, event)
        ]

    versioned_events = attach_schema_versions(
        filter(get_covering_run_ids, capture.events),
        find_schema_versions(filter(get_covering_run_ids, capture.maps)),
    )
    for seq, (event, version) in numbered(
        versioned_events, lambda pair: pair[0].source_id
    ):
        yield event.source_id, seq, *event.at[1:], *_change(event, version), min(
            get_covering_run_ids(event)
        ), len(get_covering_run_ids(event))
