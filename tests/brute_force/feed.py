"""Reference implementations of the replica feed jobs."""

from functools import cache
from itertools import pairwise
from tests.brute_force.capture import group_by, to_epoch_micros


def _is_complete_packet(packet):
    return len(packet) >= 23 and len(packet) == int.from_bytes(packet[9:13], "little")


@cache
def _sources(capture):
    deduplicated = {
        (row.source_id, row.arrival): row for row in capture.table("feed_packets")
    }
    return group_by(
        (deduplicated[key] for key in sorted(deduplicated)), lambda row: row.source_id
    ).values()


def silences(capture):
    for rows in _sources(capture):
        for previous, row in pairwise(rows):
            if (
                gap_micros := to_epoch_micros(row.received_at)
                - to_epoch_micros(previous.received_at)
            ) > 10_000_000:
                reconnected = (
                    _is_complete_packet(row.packet)
                    and row.packet[4] == 4
                    and row.packet[13:17] == bytes(4)
                )
                yield (
                    row.source_id,
                    row.arrival,
                    previous.received_at,
                    row.received_at,
                    gap_micros // 5_000_000,
                    reconnected,
                )
