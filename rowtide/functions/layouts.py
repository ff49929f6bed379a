"""Expressions that derive a column's real type and size from its binlog type code and metadata."""

from rowtide.functions.sql import comma_join
from rowtide.model import ColumnType


def _high_byte(meta: str) -> str:
    return f"shiftright({meta}, 8)"


def _length_extension(meta: str) -> str:
    """Extract the two extra length bits from the high byte, where CHAR, ENUM and SET (same code) store their real type."""
    return f"(({_high_byte(meta)} & 48) ^ 48)"


def _has_packed_type(type_code: str, meta: str) -> str:
    return f"({type_code} = {ColumnType.CHAR} AND {meta} >= 256)"


def real_type(type_code: str, meta: str) -> str:
    overrides_type = f"{_length_extension(meta)} <> 0 OR {_high_byte(meta)} IN ({ColumnType.ENUM}, {ColumnType.SET})"
    return f"if({_has_packed_type(type_code, meta)} AND ({overrides_type}), {_high_byte(meta)} | 48, {type_code})"


def byte_length(type_code: str, meta: str) -> str:
    string_types = comma_join(
        (ColumnType.VARCHAR, ColumnType.VAR_STRING, ColumnType.CHAR)
    )
    return f"""CASE WHEN {_has_packed_type(type_code, meta)} THEN ({meta} & 255) + 16 * {_length_extension(meta)}
                    WHEN {type_code} IN ({string_types}) THEN {meta} END"""


def precision(type_code: str, meta: str) -> str:
    """Return the precision: digits for DECIMAL, bits for BIT, or fractional-second digits for temporal types."""
    temporal_types = comma_join(
        (ColumnType.TIMESTAMP, ColumnType.DATETIME, ColumnType.TIME)
    )
    return f"""CASE WHEN {type_code} = {ColumnType.DECIMAL} THEN {meta} & 255
                    WHEN {type_code} = {ColumnType.BIT} THEN {_high_byte(meta)} * 8 + ({meta} & 255)
                    WHEN {type_code} IN ({temporal_types}) THEN {meta} END"""


def scale(type_code: str, meta: str) -> str:
    return f"if({type_code} = {ColumnType.DECIMAL}, {_high_byte(meta)}, NULL)"


REAL_TYPES = (
    f"zip_with(column_types, column_metas, (code, meta) -> {real_type('code', 'meta')})"
)
