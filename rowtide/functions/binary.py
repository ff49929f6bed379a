"""Expressions that decode fields from binary values. Offsets are zero-based and may be SQL expressions."""

Offset = int | str


def byte_range(data: str, offset: Offset, length: Offset | None = None) -> str:
    """Extract ``length`` bytes starting at ``offset``, or all remaining bytes if ``length`` is omitted."""
    length_arg = "" if length is None else f", try_cast({length} AS INT)"
    start = offset + 1 if isinstance(offset, int) else f"try_cast({offset} + 1 AS INT)"
    return f"substring({data}, {start}{length_arg})"


def unsigned(data: str, offset: Offset, width: int) -> str:
    """Decode a little-endian unsigned integer as the narrowest of INT, BIGINT and DECIMAL(20,0) that cannot overflow."""
    sql_type = "INT" if width < 4 else "BIGINT" if width < 8 else "DECIMAL(20,0)"
    field = byte_range(data, offset, width)
    if width > 1:
        field = f"concat({', '.join(f'substring({field}, {position}, 1)' for position in range(width, 0, -1))})"
    return f"CAST(conv(hex({field}), 16, 10) AS {sql_type})"


def text(data: str, offset: Offset, length: Offset | None = None) -> str:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return f"make_valid_utf8(CAST({byte_range(data, offset, length)} AS STRING))"


def uuid(data: str, offset: Offset) -> str:
    """Format 16 bytes as a lowercase UUID string (8-4-4-4-12 hex digits)."""
    field = byte_range(data, offset, 16)
    groups = (
        f"hex(substring({field}, {start}, {size}))"
        for start, size in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))
    )
    return f"lower(concat_ws('-', {', '.join(groups)}))"
