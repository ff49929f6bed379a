"""Order-dependent operations that stay parallel under key skew.

A plain window would send all records for a hot source, table or row to one task. Here the ordering is split into
*blocks* of bounded size, such as log files. Rows are processed within their block, and only one or two rows per block
take part in the step that propagates state across blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from rowtide.frames import aggregate, keep_first, union_all, with_columns
from rowtide.functions.coordinates import rough_place
from rowtide.functions.sql import FRAME_THROUGH_CURRENT_ROW, over, struct


@dataclass(frozen=True)
class Ordering:
    """A total ordering: first by a ``block`` column with a bounded number of rows per value, then by ``within``."""

    block: str
    within: tuple[str, ...]
    descending: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.block, *self.within)

    @property
    def place(self) -> str:
        """A struct of the ordering columns that compares in ascending order, for ``min_by`` and ``max_by``."""
        return struct(*self.columns)

    @property
    def rough_place(self) -> str:
        """An approximate position, non-decreasing in ascending order. Unlike ``place``, it aggregates without a sort."""
        return rough_place(self.block, self.within[0])

    def then(self, *columns: str) -> "Ordering":
        return replace(self, within=(*self.within, *columns))

    def reversed(self) -> "Ordering":
        return replace(self, descending=not self.descending)

    def in_block(self, keys: Sequence[str], frame: str = "") -> str:
        """Return a window partitioned by key and block."""
        return over([*keys, self.block], self.sort_keys(self.within), frame)

    def over_blocks(self, keys: Sequence[str], frame: str = "") -> str:
        """Return a window partitioned by key and ordered by block, for DataFrames with one row per block."""
        return over(keys, self.sort_keys([self.block]), frame)

    def over_edges(self, keys: Sequence[str], frame: str = "") -> str:
        """Return a window over the first and last rows of a key's blocks; see ``flag_block_boundaries``.

        All other rows stay partitioned by block.
        """
        partition_expr = f"if(opens_block OR closes_block, NULL, {self.block})"
        return over([partition_expr, *keys], self.sort_keys(self.columns), frame)

    def sort_keys(self, columns: Sequence[str]) -> list[str]:
        """Return sort expressions for the columns in this ordering's direction. Nulls always sort first."""
        return [
            f"{column} DESC NULLS FIRST" if self.descending else column
            for column in columns
        ]


# A server rotates its log at 1 GiB at most, so file size is bounded regardless of write volume.
LOG_ORDER = Ordering("file_seq", ("binlog_position", "inner_ix"))
ROW_ORDER = LOG_ORDER.then("event_row_ix")
ARRIVAL_ORDER = Ordering("arrival_block", ("arrival",))


def compute_block_offsets(
    rows: DataFrame, keys: Sequence[str], ordering: Ordering, value: str = "1"
) -> DataFrame:
    """Compute ``block_offset`` for each key and block: the sum of ``value`` over the key's earlier blocks."""
    totals = aggregate(rows, [*keys, ordering.block], block_total=f"sum({value})")
    offset = f"sum(block_total) {ordering.over_blocks(keys, FRAME_THROUGH_CURRENT_ROW)} - block_total"
    return totals.selectExpr(*keys, ordering.block, f"{offset} AS block_offset")


def with_running_total(
    rows: DataFrame, keys: Sequence[str], ordering: Ordering, name: str, value: str
) -> DataFrame:
    """Add the running total of ``value`` per key, including the current row."""
    with_offsets = rows.join(
        compute_block_offsets(rows, keys, ordering, value), [*keys, ordering.block]
    )
    total = f"block_offset + sum({value}) {ordering.in_block(keys, FRAME_THROUGH_CURRENT_ROW)}"
    return with_columns(with_offsets, **{name: total}).drop("block_offset")


def with_row_number(
    rows: DataFrame, keys: Sequence[str], ordering: Ordering, name: str
) -> DataFrame:
    """Add a consecutive row number per key, starting at 1."""
    return with_running_total(rows, keys, ordering, name, "1")


def flag_block_boundaries(
    rows: DataFrame, keys: Sequence[str], ordering: Ordering, **window_exprs: str
) -> DataFrame:
    """Flag the first and last row of each block, computing any per-block ``window_exprs`` in the same pass."""
    window = ordering.in_block(keys)
    return with_columns(
        rows,
        opens_block=f"lag(true) {window} IS NULL",
        closes_block=f"lead(true) {window} IS NULL",
        **window_exprs,
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], ordering: Ordering, name: str, value: str
) -> DataFrame:
    """Add ``lag(value)`` per key, which is null for the first row. Reverse the ordering to get ``lead``."""
    flagged = flag_block_boundaries(
        rows, keys, ordering, **{name: f"lag({value}) {ordering.in_block(keys)}"}
    )
    lagged = with_columns(
        flagged,
        **{name: f"if(opens_block, lag({value}) {ordering.over_edges(keys)}, {name})"},
    )
    return lagged.drop("opens_block", "closes_block")


def as_of_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    ordering: Ordering,
    block_source: DataFrame | None = None,
    partitioner: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add the values of the latest strictly earlier ``lookup`` row with the same key, or nulls if there is none.

    ``lookup`` has the key and ordering columns, and its other columns are the values. ``rows`` is shuffled once and
    never joined: the lookup rows are unioned in and forward-filled, and each block is seeded with the lookup row in
    effect at its start.

    ``block_source`` is an optional, cheaper DataFrame than ``rows`` from which to read the distinct keys and blocks.
    ``partitioner`` optionally sets the partitioning for the single shuffle, so that later steps can reuse it.
    """
    value_columns = [
        column for column in lookup.columns if column not in (*keys, *ordering.columns)
    ]
    lookup = lookup.selectExpr(
        *keys, *ordering.columns, f"{struct(*value_columns)} AS mark", "true AS is_mark"
    )

    key_blocks = (
        (rows if block_source is None else block_source)
        .select(*keys, ordering.block)
        .distinct()
    )
    last_per_block = keep_first(
        lookup, [*keys, ordering.block], ordering.reversed().sort_keys(ordering.within)
    )
    seed_expr = f"last(mark, true) {over(keys, ordering.sort_keys(ordering.columns), FRAME_THROUGH_CURRENT_ROW)}"
    seeds = with_columns(
        union_all(key_blocks, last_per_block),
        mark=f"if(is_mark, NULL, {seed_expr})",
        is_mark="true",
    )

    timeline = union_all(rows, lookup, seeds.filter("mark IS NOT NULL"))
    fill_expr = f"last(mark, true) {ordering.then('is_mark').in_block(keys, FRAME_THROUGH_CURRENT_ROW)}"
    matched = with_columns(
        partitioner(timeline) if partitioner else timeline, mark=fill_expr
    ).filter("is_mark IS NULL")
    return matched.select("*", "mark.*").drop("mark", "is_mark")


def join_by_block(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    block: str,
    how: str = "inner",
) -> DataFrame:
    """Join on ``keys``, replicating the lookup rows for each block of ``rows`` to spread hot keys across tasks.

    The hint stops Spark from broadcasting ``rows`` when it compresses well, which would reduce parallelism.
    """
    replicated_lookup = rows.select(*keys, block).distinct().join(lookup, list(keys))
    return rows.join(replicated_lookup.hint("merge"), [*keys, block], how)
