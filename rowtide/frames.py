"""Helpers for building DataFrames from SQL expressions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline_outer

from rowtide.functions.sql import over

# Target in-memory size of the rows sorted by one task.
TASK_BYTES = 1 << 26


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def aggregate(rows: DataFrame, keys: Sequence[str], /, **expressions: str) -> DataFrame:
    """Group by ``keys`` and compute one aggregate column per keyword argument."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in expressions.items())
    )


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key. Each task deduplicates before the shuffle, so hot keys do not cause skew."""
    ranked_df = rows.selectExpr(
        "*", f"row_number() {over(keys, order_by)} AS rank_in_key"
    )
    return ranked_df.filter("rank_in_key = 1").drop("rank_in_key")


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame, total_bytes: float) -> int:
    """Return the task count for ``total_bytes`` of rows: at least one per core, with at most ``TASK_BYTES`` each.

    Spark sizes its own tasks by compressed size, so highly compressible rows make them use more memory.
    """
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        int(total_bytes // TASK_BYTES) + 1,
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` with an explicit partition count, so Spark does not coalesce small partitions.

    Use this when writing one directory per key, where the cost scales with directory count rather than data size.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def repartition_sorted(rows: DataFrame, *keys: str) -> DataFrame:
    """Like ``repartition_by_keys``, but with sorted, evenly sized range partitions, for keys that may have many rows."""
    return rows.repartitionByRange(
        get_shuffle_partitions(rows), *keys
    ).sortWithinPartitions(*keys)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_struct_fields(rows: DataFrame, struct_expr: Column | str) -> DataFrame:
    """Expand an expensive struct expression into columns, evaluating it only once.

    With a plain projection, the optimizer would inline the whole expression into every downstream filter on its fields.
    """
    return rows.select(
        "*",
        inline_outer(
            array(expr(struct_expr) if isinstance(struct_expr, str) else struct_expr)
        ),
    )
