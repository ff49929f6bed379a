"""General-purpose SQL syntax helpers."""

from collections.abc import Iterable, Sequence

FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def comma_join(items: Iterable[object]) -> str:
    return ", ".join(map(str, items))


def struct(*columns: str, **fields: str) -> str:
    """Build a struct of plain ``columns`` followed by named ``fields``."""
    return f"struct({comma_join([*columns, *(f'{sql} AS {name}' for name, sql in fields.items())])})"


def is_type(*type_codes: int) -> str:
    """Check whether the event's ``type_code`` is one of ``type_codes``."""
    return f"type_code IN ({comma_join(type_codes)})"


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build a window's OVER clause. List ``partition_by`` from coarsest to finest: the columns are reversed, because
    Spark sorts fastest when the first column resolves most comparisons."""
    partition_clause = (
        f"PARTITION BY {comma_join(reversed(partition_by))}" if partition_by else ""
    )
    order_clause = f"ORDER BY {comma_join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def bind(name: str, value: str, body: str) -> str:
    """Build a let binding: evaluate ``value`` once and expose it as ``name`` within ``body``.

    This uses ``aggregate`` over an empty array because ``transform`` would copy the result.
    """
    return f"aggregate(array(), {value}, ({name}, _) -> {name}, {name} -> {body})"


def string_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
