"""In-memory model of a folder of capture tables."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

EVENT_TYPES = {
    23: "INSERT",
    30: "INSERT",
    24: "UPDATE",
    31: "UPDATE",
    25: "DELETE",
    32: "DELETE",
}
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def parse_file_number(filename):
    return int(filename.rsplit(".", 1)[1])


def from_epoch_seconds(seconds):
    return EPOCH + timedelta(seconds=seconds)


def to_epoch_micros(timestamp):
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def compact(value):
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def members(text):
    """Return the raw JSON text of each element of a compact JSON array, or of each value of an object."""
    decode = json.JSONDecoder().raw_decode
    raw_values = []
    offset = 1
    while offset < len(text) - 1:
        if text[0] == "{":
            offset = decode(text, offset)[1] + 1
        end = decode(text, offset)[1]
        raw_values.append(text[offset:end])
        offset = end + 1
    return raw_values


def changed_rows(event):
    """Return an event's rows as (before, cells) pairs. Only updates have a before image."""
    if event.event_type == "UPDATE":
        return [
            tuple(map(members, members(pair))) for pair in members(event.event_rows)
        ]
    return [(None, members(row_image)) for row_image in members(event.event_rows)]


def image(cells, names=None):
    if cells is None:
        return None
    names = names or [f"COLUMN_{i + 1}" for i in range(len(cells))]
    padded = [*cells, *[None] * len(names)]
    return (
        "{"
        + ",".join(
            f"{compact(name)}:{cell or 'null'}" for name, cell in zip(names, padded)
        )
        + "}"
    )


def format_rows_json(rows, names=None):
    json_rows = (
        (
            f'{{"before":{image(before, names)},"after":{image(cells, names)}}}'
            if before
            else image(cells, names)
        )
        for before, cells in rows
    )
    return f"[{','.join(json_rows)}]"


def apply_column_mask(cells, mask):
    return [cell if mask and mask[i] else None for i, cell in enumerate(cells)]


def coalesce_row_images(event, before, cells):
    old_cells = apply_column_mask(before or cells, event.included_before)
    return [
        new or old
        for new, old in zip(apply_column_mask(cells, event.included), old_cells)
    ]


def find_schema_versions(table_maps):
    """Return the table maps that start a new schema version. The input must already be sorted."""
    last_map = {}
    last_version = {}
    counts = defaultdict(int)
    versions = []
    for table_map in table_maps:
        table_key = table_map.source_id, table_map.table
        prev_map = last_map.get(table_key)
        prev_version = last_version.get(table_key)
        if prev_map is None or prev_map.layout != table_map.layout:
            counts[table_map.source_id] += 1
            last_version[table_key] = SimpleNamespace(
                **vars(table_map),
                label=f"{table_map.binlog_filename}.{table_map.binlog_position}",
                id=counts[table_map.source_id],
                number=prev_version.number + 1 if prev_version else 1,
                previous=prev_version,
                previous_map=prev_map,
            )
            versions.append(last_version[table_key])
        last_map[table_key] = table_map
    return versions


def attach_schema_versions(events, versions):
    by_table = group_by(versions, lambda version: (version.source_id, version.table))
    for event in events:
        prior_versions = [
            version
            for version in by_table[event.source_id, event.table]
            if version.place < event.place
        ]
        yield event, prior_versions[-1] if prior_versions else None


def numbered(items, key=lambda item: item.source_id):
    counts = defaultdict(int)
    for item in items:
        counts[key(item)] += 1
        yield counts[key(item)], item


def parse_comma_list(text):
    return {item.strip(" ") for item in (text or "").split(",")} - {""}


def is_denied(table, databases, objects):
    return table[0] in parse_comma_list(databases) or bool(
        {".".join(table), f"*.{table[1]}"} & parse_comma_list(objects)
    )


class Capture:
    def __init__(self, folder):
        self.folder = folder

    def table(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    def deliveries(self, name):
        events = self.table(name)
        for event in events:
            event.place = (
                parse_file_number(event.binlog_filename),
                event.binlog_position,
            )
            event.at = event.source_id, event.binlog_filename, event.binlog_position
            event.table = (
                (event.event_schema_name, event.event_table_name)
                if name != "control_events"
                else None
            )
            if name == "row_events":
                event.event_type = EVENT_TYPES[event.type_code]
                event.rows = changed_rows(event)
            if name == "table_maps":
                event.type_code = 19
                event.layout = tuple(
                    zip(event.column_types, event.column_metas, event.null_bits)
                )
        return sorted(
            events, key=lambda event: (event.source_id, event.place, event.inserted_at)
        )

    def first_deliveries(self, name):
        return [
            copies[0]
            for copies in group_by(
                self.deliveries(name), lambda event: event.at
            ).values()
        ]

    @cached_property
    def events(self):
        return self.first_deliveries("row_events")

    @cached_property
    def maps(self):
        return self.first_deliveries("table_maps")

    @cached_property
    def controls(self):
        return self.first_deliveries("control_events")

    @cached_property
    def versions(self):
        return find_schema_versions(self.maps)

    @cached_property
    def catalog(self):
        columns = sorted(
            self.table("table_columns"), key=lambda column: column.ordinal_position
        )
        return dict(
            group_by(
                columns,
                lambda column: (column.event_schema_name, column.event_table_name),
            )
        )

    def names(self, table):
        return [column.column_name for column in self.catalog.get(table, [])]

    def table_info(self, table):
        fields = "column_name column_type is_nullable column_key column_default column_extra ordinal_position".split()
        entries = [
            {field: getattr(column, field) for field in fields}
            for column in self.catalog.get(table, [])
        ]
        return compact(entries) if entries else None

    def row_key(self, table, cells):
        pk_indexes = [
            i
            for i, column in enumerate(self.catalog.get(table, []))
            if column.column_key == "PRI"
        ]
        return (
            f"[{','.join(i < len(cells) and cells[i] or 'null' for i in pk_indexes)}]"
            if pk_indexes
            else None
        )

    @cached_property
    def writes(self):
        row_writes = []
        for event in self.events:
            for row_ix, (before, cells) in enumerate(event.rows, 1):
                merged_cells = coalesce_row_images(event, before, cells)
                old_cells = before and apply_column_mask(before, event.included_before)
                key = self.row_key(event.table, merged_cells)
                old_key = self.row_key(event.table, before or cells)
                if event.event_type == "DELETE":
                    operations = [("DELETE", key, None, merged_cells, None)]
                elif key == old_key:
                    operations = [
                        (event.event_type, key, merged_cells, old_cells, None)
                    ]
                else:
                    operations = [
                        ("DELETE", old_key, None, old_cells, key),
                        ("INSERT", key, merged_cells, None, old_key),
                    ]
                row_writes += [
                    SimpleNamespace(
                        event=event,
                        row_ix=row_ix,
                        kind=kind,
                        key=(event.source_id, *event.table, row_key),
                        values=values,
                        old=old_values,
                        other_key=other_key,
                    )
                    for kind, row_key, values, old_values, other_key in operations
                    if row_key
                ]
        return row_writes

    @cached_property
    def transactions(self):
        transactions, current = [], None
        for event in sorted(
            self.events + self.controls,
            key=lambda event: (event.source_id, event.place),
        ):
            if current and current.opener.at[:2] != event.at[:2]:
                current = None
            if event.type_code in (33, 34):
                current = SimpleNamespace(opener=event, events=[], closer=None)
                transactions.append(current)
            elif current and event.table:
                current.events.append(event)
            elif current:
                current.closer, current = (
                    event if event.type_code in (2, 16) else None
                ), None
        return transactions

    @cached_property
    def gtid_of(self):
        return {
            event.at: transaction.opener.gtid
            for transaction in self.transactions
            for event in transaction.events
        }

    @cached_property
    def runs(self):
        runs = self.table("capture_runs")
        for run in runs:
            start = re.fullmatch(r"[^:]*\.([0-9]+)", run.from_file or "")
            stop = re.fullmatch(r"[^:]*\.([0-9]+)(?::([0-9]+))?", run.stop_at or "")
            run.well_formed = bool(
                (start or not run.from_file) and (stop or not run.stop_at)
            )
            run.start = (int(start[1]), run.from_position or 0) if start else (0, 0)
            run.stop = (int(stop[1]), int(stop[2] or 0)) if stop else (float("inf"), 0)
        return runs
