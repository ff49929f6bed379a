"""Convert row image cells to native Spark types, the wrapped format used by legacy consumers, and SQL literals."""

import re
from typing import NamedTuple

from rowtide.functions.images import unquote_cell
from rowtide.functions.sql import comma_join, string_literal
from rowtide.model import ColumnType

# MySQL integer type -> (bit width, Spark type if signed, Spark type if unsigned).
_INTEGER_TYPES = {
    "tinyint": (8, "TINYINT", "SMALLINT"),
    "smallint": (16, "SMALLINT", "INT"),
    "mediumint": (24, "INT", "INT"),
    "int": (32, "INT", "BIGINT"),
    "bigint": (64, "BIGINT", "DECIMAL(20,0)"),
}
_DIRECT_CASTS = {
    "float": "FLOAT",
    "double": "DOUBLE",
    "year": "SMALLINT",
    "date": "DATE",
    "datetime": "TIMESTAMP_NTZ",
    "enum": "INT",
    "set": "DECIMAL(20,0)",
}
_BINARY_TYPE_PATTERN = r"\w*blob|\w*binary|geom\w+|\w*point|\w*linestring|\w*polygon"
_MAX_DECIMAL_PRECISION = 38


class DeclaredType(NamedTuple):
    """A catalog type such as ``decimal(12,2)`` or ``int unsigned``."""

    name: str
    arguments: str
    unsigned: bool

    @classmethod
    def parse(cls, text: str) -> "DeclaredType":
        name, arguments, attributes = re.fullmatch(
            r"\s*(\w*)(?:\((.*)\))?(.*)", text, re.DOTALL
        ).groups("")
        return cls(name.lower(), arguments, "unsigned" in attributes.lower())


def may_be_hex_encoded(text: str) -> str:
    """Check whether the text could be the hex encoding that row images use for bytes that are not valid UTF-8."""
    return f"if({text} RLIKE '^(?:[0-9A-F]{{2}})++\\\\z', NOT is_valid_utf8(CAST(unhex({text}) AS STRING)), false)"


def cast_cell(
    cell: str, declared_type: DeclaredType, bytes_as_hex: bool = False
) -> str:
    """Cast a cell to the Spark type of its column. Zero dates and values that don't fit the type become null.

    TIME is converted to signed microseconds because it can reach 838 hours. Decimals that exceed Spark's maximum
    precision remain strings. Set ``bytes_as_hex`` if all strings and blobs in the cell are hex-encoded, which makes
    decoding unambiguous.
    """
    text = unquote_cell(cell)
    if declared_type.name in _INTEGER_TYPES:
        bits, signed_type, unsigned_type = _INTEGER_TYPES[declared_type.name]
        if declared_type.unsigned:
            return (
                f"CAST(pmod(try_cast({cell} AS BIGINT), {2**bits}) AS {unsigned_type})"
            )
        return f"try_cast({cell} AS {signed_type})"
    if declared_type.name in _DIRECT_CASTS:
        return f"try_cast({text} AS {_DIRECT_CASTS[declared_type.name]})"
    if declared_type.name == "decimal":
        precision_scale = declared_type.arguments or "10"
        return (
            text
            if int(precision_scale.split(",")[0]) > _MAX_DECIMAL_PRECISION
            else f"try_cast({text} AS DECIMAL({precision_scale}))"
        )
    if declared_type.name == "bit":
        return f"try_cast({cell} AS {'BOOLEAN' if declared_type.arguments in ('', '1') else 'DECIMAL(20,0)'})"
    if declared_type.name == "timestamp":
        return f"try_cast(concat({text}, 'Z') AS TIMESTAMP)"
    if declared_type.name == "time":
        hours, minutes, seconds = (
            f"try_cast(split_part(ltrim('-', {text}), ':', {n}) AS DECIMAL(12,6))"
            for n in (1, 2, 3)
        )
        micros = (
            f"CAST(({hours} * 3600 + {minutes} * 60 + {seconds}) * 1000000 AS BIGINT)"
        )
        return f"if(startswith({text}, '-'), -1, 1) * {micros}"
    if declared_type.name == "json":
        return f"unhex({text})" if bytes_as_hex else f"nullif({cell}, 'null')"
    if re.fullmatch(_BINARY_TYPE_PATTERN, declared_type.name):
        return f"if({'true' if bytes_as_hex else may_be_hex_encoded(text)}, unhex({text}), CAST({text} AS BINARY))"
    return (
        f"coalesce(try_validate_utf8(CAST(unhex({text}) AS STRING)), {text})"
        if bytes_as_hex
        else text
    )


def enum_label(cell: str, declared_type: DeclaredType) -> str:
    """Look up the label for an ENUM cell's 1-based index. An out-of-range index yields null."""
    labels = (
        string_literal(label.replace("''", "'"))
        for label in re.findall(r"'((?:[^']|'')*)'", declared_type.arguments)
    )
    return f"get(array({comma_join(labels)}), try_cast({cell} AS INT) - 1)"


def wrap_cell(cell: str, real_type: str) -> str:
    """Convert a cell to the legacy wrapped format, such as ``"Float(1.5)"`` or ``"Enum(2)"``.

    All BIT values become booleans, and years are not zero-padded.
    """

    def wrap(tag: str, value: str) -> str:
        return f"""concat('"{tag}(', {value}, ')"')"""

    with_decimal_point = f"concat({cell}, if(contains({cell}, '.'), '', '.0'))"
    time_types = comma_join((ColumnType.TIME, ColumnType.OLD_TIME))
    date_types = comma_join(
        (ColumnType.DATE, ColumnType.DATETIME, ColumnType.OLD_DATETIME)
    )
    escaped_cell = rf"""replace({cell}, '"', '\\"')"""
    return f"""CASE WHEN {cell} = 'null' THEN {cell}
                    WHEN {real_type} = {ColumnType.FLOAT} THEN {wrap("Float", with_decimal_point)}
                    WHEN {real_type} = {ColumnType.DOUBLE} THEN {wrap("Double", with_decimal_point)}
                    WHEN {real_type} = {ColumnType.YEAR} THEN {wrap("Year", f"if({cell} = '0', '1900', {cell})")}
                    WHEN {real_type} = {ColumnType.ENUM} THEN {wrap("Enum", cell)}
                    WHEN {real_type} = {ColumnType.SET} THEN {wrap("Set", cell)}
                    WHEN {real_type} IN ({time_types}) THEN {wrap("Time", escaped_cell)}
                    WHEN {real_type} = {ColumnType.BIT} THEN if({cell} IN ('0', 'false'), 'false', 'true')
                    WHEN {real_type} IN ({date_types}) THEN regexp_replace({cell}, '^"0{{1,3}}', '"')
                    ELSE {cell} END"""


def mysql_identifier(name: str) -> str:
    return f"concat('`', replace({name}, '`', '``'), '`')"


def mysql_string(text: str) -> str:
    """Escape and quote text as a single-line MySQL string literal."""
    escapes = (
        (r"'\\'", r"'\\\\'"),
        (r"'\''", r"'\\\''"),
        ("chr(10)", r"'\\n'"),
        ("chr(13)", r"'\\r'"),
        ("chr(0)", r"'\\0'"),
    )
    for character, escape in escapes:
        text = f"replace({text}, {character}, {escape})"
    return rf"concat('\'', {text}, '\'')"


def mysql_literal(cell: str, logged_type: str, declared_type: str) -> str:
    """Format a cell as a MySQL 8 literal equal to the stored value. ``declared_type`` is null for a dropped column."""
    modulus_cases = " ".join(
        f"WHEN {type_code} THEN {256**num_bytes}"
        for type_code, num_bytes in ColumnType.INTEGER_BYTES.items()
    )
    unsigned_value = f"CAST(try_cast({cell} AS DECIMAL(21,0)) + CASE {logged_type} {modulus_cases} END AS STRING)"
    text = unquote_cell(cell)
    return rf"""CASE WHEN {cell} = 'null' THEN 'NULL'
                     WHEN {logged_type} = {ColumnType.JSON} THEN concat('CAST(', {mysql_string(cell)}, ' AS JSON)')
                     WHEN {logged_type} = {ColumnType.FLOAT} THEN concat('CAST(', {cell}, ' AS FLOAT)')
                     WHEN {logged_type} = {ColumnType.DECIMAL} AND {cell} RLIKE '^"-?[0-9.]+"$' THEN {text}
                     WHEN startswith({cell}, '-') AND {declared_type} LIKE '%unsigned%'
                         THEN coalesce({unsigned_value}, {cell})
                     WHEN NOT startswith({cell}, '"') THEN upper({cell})
                     WHEN {declared_type} RLIKE {string_literal(rf"^(?:{_BINARY_TYPE_PATTERN})\b")} AND {may_be_hex_encoded(text)}
                         THEN concat('X\'', {text}, '\'')
                     ELSE {mysql_string(text)} END"""
