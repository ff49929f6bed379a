"""Reference implementations of the catalog and schema version jobs."""

from collections import Counter
from itertools import zip_longest

from tests.brute_force.capture import compact, group_by, attach_schema_versions


def _get_version_key(version):
    return version.source_id, *version.table, version.label


def _group_events_by_version(capture):
    versioned_events = (
        pair
        for pair in attach_schema_versions(capture.events, capture.versions)
        if pair[1]
    )
    return group_by(versioned_events, lambda pair: _get_version_key(pair[1]))


def unpack_column_type(code, meta):
    """Return a column's real type code and byte length from its logged type code and metadata."""
    high, low = divmod(meta, 256)
    if code != 254 or not high:
        return code, meta if code in (15, 253, 254) else None
    if high & 48 != 48:
        return high | 48, low + 16 * ((high & 48) ^ 48)
    return high if high in (247, 248) else 254, low


def catalog_entries(capture):
    for table, columns in capture.catalog.items():
        primary_key = [
            column.column_name for column in columns if column.column_key == "PRI"
        ]
        yield *table, len(columns), compact(primary_key), capture.table_info(table)


def column_maps(capture):
    for version in capture.versions:
        if column_names := capture.names(version.table):
            yield *_get_version_key(version), len(column_names), compact(
                {f"COLUMN_{n}": name for n, name in enumerate(column_names, 1)}
            )


def version_ranges(capture):
    events_by_version = _group_events_by_version(capture)
    end_positions = {
        _get_version_key(version.previous): version.at[1:]
        for version in capture.versions
        if version.previous
    }
    for version in capture.versions:
        events, end_position = events_by_version[
            _get_version_key(version)
        ], end_positions.get(_get_version_key(version), (None, None))
        yield (
            *_get_version_key(version),
            version.number,
            *version.at[1:],
            *end_position,
            len(events),
            sum(len(event.rows) for event, _ in events),
        )


def column_layouts(capture):
    for version in capture.versions:
        for n, (code, meta, nullable) in enumerate(version.layout, 1):
            high, low = divmod(meta, 256)
            precision = {
                246: low,
                16: high * 8 + low,
                17: meta,
                18: meta,
                19: meta,
            }.get(code)
            yield (
                *_get_version_key(version),
                n,
                code,
                *unpack_column_type(code, meta),
                precision,
                high if code == 246 else None,
                nullable,
            )


def schema_diffs(capture):
    for version in capture.versions:
        column_pairs = (
            zip_longest(version.previous.layout, version.layout)
            if version.previous
            else ()
        )
        for n, (old, new) in enumerate(column_pairs, 1):
            if old != new:
                change_type = (
                    "changed" if old and new else "added" if new else "dropped"
                )
                old_new_values = (
                    value
                    for pair in zip(old or [None] * 3, new or [None] * 3)
                    for value in pair
                )
                yield *_get_version_key(
                    version
                ), version.previous.label, n, change_type, *old_new_values


def change_statements(capture):
    alter_events = [
        event
        for event in capture.controls
        if event.type_code == 2 and "ALTER TABLE" in (event.sql_text or "").upper()
    ]
    for version in capture.versions:
        if version.previous:
            schema, table = version.table
            candidates = [
                (*event.at[1:], event.sql_text)
                for event in alter_events
                if event.source_id == version.source_id
                and version.previous_map.place < event.place < version.place
                if f"`{schema}`.`{table}`" in event.sql_text
                or (f"`{table}`" in event.sql_text and event.default_schema == schema)
            ]
            yield *_get_version_key(version), *(
                candidates[-1] if candidates else [None] * 3
            )


def catalog_drift(capture):
    events_by_version = _group_events_by_version(capture)
    for version in capture.versions:
        columns, logged_column_count = capture.catalog.get(version.table, []), len(
            version.layout
        )
        mismatches = sum(
            nullable != (column.is_nullable == "YES")
            for nullable, column in zip(version.null_bits, columns)
        )
        checks = {
            "no_catalog": not columns,
            "catalog_wider": len(columns) > logged_column_count,
            "catalog_narrower": len(columns) < logged_column_count,
            "nullability": mismatches,
            "ok": True,
        }
        status = next(status for status, applies in checks.items() if applies)
        yield *_get_version_key(version), logged_column_count, len(
            columns
        ), mismatches, status, len(events_by_version[_get_version_key(version)])


def fleet_layout_drift(capture):
    for table, table_maps in group_by(
        capture.maps, lambda table_map: table_map.table
    ).items():
        latest_layouts = {
            table_map.source_id: table_map.layout for table_map in table_maps
        }
        counts = Counter(latest_layouts.values())
        for source_id, layout in latest_layouts.items():
            yield source_id, *table, len(layout), len(latest_layouts), counts[
                layout
            ], layout == max(counts, key=counts.get)
