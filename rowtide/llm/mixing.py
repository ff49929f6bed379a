"""Mix sources to target weights with a cap on epochs per source, implemented entirely in Spark SQL.

Capped water-filling sets each source's target size. Every document is repeated once per whole epoch in that target.
The remaining fractional epoch is sampled by taking one extra copy of the first documents in a seeded random order.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    inline,
    least,
    lit,
    regexp_count,
    spark_partition_id,
    struct,
    when,
)

from rowtide.frames import aggregate, with_columns
from rowtide.llm import corpus
from rowtide.llm.words import WORD_PATTERN
from rowtide.operators.ordered import Ordering, with_row_number, with_running_total
from rowtide.sinks.scratch import materialize

# Adds a ``weight`` column to a DataFrame that has one row per ``source``, with its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def word_count() -> Column:
    return regexp_count(corpus.text(), lit(WORD_PATTERN)).cast("long")


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    cases = (
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    weight = coalesce(*cases, lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign the weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        partitioned_df = sources.repartitionByRange(
            asc_nulls_last("source")
        ).withColumn("part", spark_partition_id())
        numbered_df = with_row_number(
            materialize(partitioned_df),
            [],
            Ordering("part", ("source NULLS LAST",)),
            "number",
        )
        weight = lit([float(weight) for weight in weights])[
            ((col("number") - 1) % len(weights)).cast("int")
        ]
        return numbered_df.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def water_fill(
    sources: DataFrame, total_epochs: float, most_epochs: float
) -> DataFrame:
    """Add each source's ``target``: its share, by ``weight``, of ``total_epochs`` times the total ``source_size``.

    Targets above ``most_epochs`` times the source size are capped and the excess is redistributed by weight, until no
    target exceeds its cap. If all sources are capped, the remaining budget is unused. Null or negative weights are
    treated as zero.
    """
    sources = materialize(
        with_columns(sources, weight="greatest(CAST(weight AS DOUBLE), 0D)")
    )
    weight = col("weight")
    cap = col("source_size") * float(most_epochs)
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = cap <= weight * level
        capped_count, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(total_epochs)
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(level, remaining_budget / uncapped_weight)
        prev_capped_count = capped_count


def with_copy_counts(
    docs: DataFrame,
    weigh: WeightFunction,
    total_epochs: float,
    most_epochs: float,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    ``size`` defaults to the word count. Each source's sampled size is within half a document of its target. Only sizes
    are shuffled, and the result is independent of partitioning.

    Null text or a null size counts as 0, and a source of size 0 contributes no rows. Null is treated as a distinct
    source. Rows in a source with the same id, including null, each count towards its size and are sampled together.
    """
    keyed_docs = corpus.wrapped(
        docs,
        source_key=struct("source"),
        draw=corpus.draw(seed, "doc_id", lit("mix")),
        size=coalesce((word_count() if size is None else size).cast("long"), lit(0)),
    )
    doc_sizes = materialize(
        aggregate(keyed_docs, ["source_key", "draw"], size="sum(size)")
    )
    sources = with_columns(
        aggregate(doc_sizes, ["source_key"], source_size="sum(size)"),
        source="source_key.source",
    )
    targets = with_columns(
        water_fill(weigh(sources), total_epochs, most_epochs),
        whole_epochs="coalesce(floor(try_divide(target, source_size)), 0)",
    ).select("source_key", "source_size", "target", "whole_epochs")
    sampling_plan = targets.join(
        _compute_sampling_cutoffs(doc_sizes, targets), "source_key", "left"
    )
    joined_df = corpus.join_lookup(keyed_docs, sampling_plan, "source_key", col("draw"))
    copy_counts_df = with_columns(
        joined_df, copies="whole_epochs + if(draw <= last_draw, 1, 0)"
    )
    return corpus.restore_input_columns(
        copy_counts_df, "size", "source_size", "target", "copies"
    )


def mix(
    docs: DataFrame,
    weigh: WeightFunction,
    total_epochs: float,
    most_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus with the input schema, repeating rows per ``with_copy_counts`` with word counts as sizes."""
    nested_df = docs.select(struct("*").alias("document"), "doc_id", "source", "text")
    copy_counts_df = with_copy_counts(
        nested_df, weigh, total_epochs, most_epochs, seed=seed
    )
    return copy_counts_df.select(
        inline(array_repeat("document", col("copies").cast("int")))
    )


def _compute_sampling_cutoffs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return, per source, the ``draw`` of the last document whose midpoint falls within the fractional epoch."""
    remainders = targets.selectExpr(
        "source_key", "target - whole_epochs * source_size AS owed"
    ).filter("owed > 0")
    candidates = corpus.join_lookup(doc_sizes, remainders, "source_key", col("draw"))
    bucketed_df = candidates.withColumn(
        "lane", corpus.lane(corpus.get_bucket_count(doc_sizes))
    )
    running_totals = with_running_total(
        bucketed_df, ["source_key"], corpus.RANDOM_ORDER, "given", "size"
    )
    return aggregate(
        running_totals.filter("given - size / 2 <= owed"),
        ["source_key"],
        last_draw="max(draw)",
    )
