"""Reference implementations of the workload profiling jobs that have exact, deterministic results."""

from collections import Counter

from tests.brute_force.capture import group_by, from_epoch_seconds


def hourly_table_activity(capture):
    hourly_events = dict(
        group_by(
            capture.events, lambda event: (event.table, event.binlog_timestamp // 3600)
        )
    )
    for (table, hour), events in hourly_events.items():
        row_counts = Counter(event.event_type for event in events for _ in event.rows)
        prior_24h_rows = sum(
            len(event.rows)
            for prior_hour in range(hour - 24, hour)
            for event in hourly_events.get((table, prior_hour), ())
        )
        sources = {event.source_id for event in events}
        yield *table, from_epoch_seconds(hour * 3600), row_counts["INSERT"], row_counts[
            "UPDATE"
        ], row_counts["DELETE"], len(sources), prior_24h_rows
