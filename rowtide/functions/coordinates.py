"""Expressions for binlog coordinates: a file sequence number and a byte offset within that file."""

from rowtide.functions.sql import string_literal, struct

FILE_PATTERN = r"[^:]*\.[0-9]+"
COORDINATE_PATTERN = FILE_PATTERN + r"(?::[0-9]+)?"

_MAX_BIGINT = 2**63 - 1


def parse_file_number(name: str) -> str:
    """Parse the suffix after a file name's last dot as an integer, so that 999999 sorts before 1000000."""
    return f"try_cast(substring_index({name}, '.', -1) AS BIGINT)"


def next_file(name: str) -> str:
    """Return the name of the next binlog file, preserving the zero padding."""
    next_number = f"string({parse_file_number(name)} + 1)"
    width = f"length(substring_index({name}, '.', -1))"
    return f"concat(left({name}, length({name}) - {width}), repeat('0', {width} - length({next_number})), {next_number})"


def coordinate(file_seq: str, position: str) -> str:
    """Build a coordinate struct that sorts in binlog order."""
    return struct(
        file_seq=f"CAST({file_seq} AS BIGINT)", position=f"CAST({position} AS BIGINT)"
    )


def rough_place(major: str, minor: str) -> str:
    """Map two integers of any size to a double that is non-decreasing in their sort order. Nearby pairs may tie."""
    return f"({major} + {minor} / (abs(double({minor})) + 65536) / 2)"


def bound(name: str, position: str) -> str:
    """Build a range bound from a file name and position. A missing name gives null (unbounded); position defaults to 0."""
    file_seq = f"coalesce({parse_file_number(name)}, {_MAX_BIGINT})"
    return f"if({name} <> '', {coordinate(file_seq, f'coalesce({position}, 0)')}, NULL)"


def parse_bound(text: str) -> str:
    """Parse a well-formed ``file`` or ``file:position`` string into a coordinate."""
    position = (
        f"coalesce(try_cast(substring_index({text}, ':', -1) AS BIGINT), {_MAX_BIGINT})"
    )
    return bound(
        f"substring_index({text}, ':', 1)", f"if(contains({text}, ':'), {position}, 0)"
    )


def is_unset_or_matches(text: str, pattern: str) -> str:
    anchored_pattern = string_literal(rf"\A(?:{pattern})?\z")
    return f"(coalesce({text}, '') RLIKE {anchored_pattern})"


def starts_between(start: str, stop: str) -> str:
    """Check whether an event starts at or after ``start`` and before ``stop``.

    Only the event's first byte is compared, so adjacent ranges neither duplicate nor miss events.
    """
    event_start = coordinate("file_seq", "start_position")
    return f"(({start} IS NULL OR {event_start} >= {start}) AND ({stop} IS NULL OR {event_start} < {stop}))"
