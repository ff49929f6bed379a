"""Quality filtering that rejects documents whose statistics are outliers for their language and source.

Two fixed rules apply first: a minimum word count and a maximum share of repeated text. The remaining documents are
scored by the Mahalanobis distance of their transformed statistics under a minimum covariance determinant estimate,
which is robust to the outliers it is meant to detect.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json, xxhash64

from rowtide.frames import keep_first, with_columns
from rowtide.functions.sql import comma_join
from rowtide.llm import corpus, memory, robust_covariance
from rowtide.llm.arrays import slice_batches
from rowtide.llm.robust_covariance import MODEL_WEIGHT
from rowtide.llm.text_statistics import STATISTICS, compute_text_statistics
from rowtide.sinks.scratch import stored

# Variance-stabilised feature expressions, each mapped to its scale: a difference small enough to be negligible.
_FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_marks / word_chars)": 0.05,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_digits / word_chars)": 0.15,
    "sqrt(n_echoes / n_words)": 0.08,
    "n_dup_lines / n_lines": 0.15,
    "n_repeat_words / n_words": 0.1,
}
# The cohorts that a document belongs to, from most to least specific.
_COHORTS = "array(to_json(array(lang, source)), to_json(array(lang)), '[]')"
_TEXT_BYTES_PER_SLICE = 1 << 20


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds.

    ``support`` is the fraction of a cohort assumed to be inliers, and ``tail`` the fraction of normally distributed
    documents that would be rejected. A cohort needs at least ``least_cohort`` distinct documents to get a model.
    """

    least_words: int = 20
    most_repeat_percent: int = 30
    support: float = 0.75
    tail: float = 1e-5
    least_cohort: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``STATISTICS``, ``base_failed`` (failed a fixed rule), ``distance`` and ``kept``.

    Models are fitted on all documents that pass the fixed rules, deduplicated by their statistics so that heavily
    duplicated documents don't bias the fit. A language and source with too few documents falls back to the model for
    its language, then for the whole corpus; ``cohort`` records which was used. If the corpus is also too small, only
    the fixed rules apply.

    A null or empty text has no words and fails. A null language or source is treated as a regular value. Rows with
    null or duplicate IDs are evaluated individually.
    """
    return _apply_quality_rules(docs, rules).select(
        "doc_id", *STATISTICS, "base_failed", "cohort", "distance", "kept"
    )


def drop_low_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that ``evaluate_quality`` marks as kept, unchanged."""
    rejected_df = (
        _apply_quality_rules(docs, rules)
        .filter("NOT kept")
        .selectExpr("struct(doc_id, content) AS document", "kept")
    )
    keyed_df = corpus.wrapped(docs, document=struct(corpus.doc_id(), _content_hash()))
    joined_df = corpus.join_lookup(
        keyed_df, rejected_df.distinct(), "document", col("document"), "left"
    )
    return corpus.restore_input_columns(joined_df.filter("kept IS NULL"))


def _content_hash() -> Column:
    """Hash the text, language and source to distinguish rows that share an ID."""
    return xxhash64(corpus.text(), to_json(struct("lang", "source"))).alias("content")


def _compute_statistics(docs: DataFrame) -> DataFrame:
    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with memory.borrowed():
            for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_SLICE):
                passthrough_cols = {
                    name: batch[name]
                    for name in ("doc_id", "content", "lang", "source")
                }
                yield pa.record_batch(
                    passthrough_cols | compute_text_statistics(batch["text"])
                )

    cohort_cols = (col(name).cast("string") for name in ("lang", "source"))
    stats_schema = comma_join(f"{name} BIGINT" for name in STATISTICS)
    input_df = memory.limit_arrow_batch_size(
        docs.select(corpus.doc_id(), _content_hash(), *cohort_cols, corpus.text())
    )
    return input_df.mapInArrow(
        compute_batch_statistics,
        f"doc_id BIGINT, content BIGINT, lang STRING, source STRING, {stats_schema}",
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    failed_expr = f"n_words < {rules.least_words} OR 100 * n_repeat_words > {rules.most_repeat_percent} * n_words"
    features_expr = f"array({comma_join(f'{feature} / {scale}D' for feature, scale in _FEATURES.items())})"
    derived_cols = {
        "base_failed": failed_expr,
        "point": f"if({failed_expr} OR word_chars = 0, NULL, {features_expr})",
        "cohorts": _COHORTS,
    }
    features_df = stored(with_columns(_compute_statistics(docs), **derived_cols))
    points_df = (
        features_df.filter("point IS NOT NULL")
        .selectExpr("explode(cohorts) AS cohort", "point")
        .distinct()
    )
    models_df = robust_covariance.fit(
        points_df, len(_FEATURES), rules.support, rules.least_cohort
    )

    candidates_df = (
        features_df.select("cohorts")
        .distinct()
        .selectExpr("cohorts", "posexplode(cohorts) AS (width, cohort)")
    )
    selected_models_df = keep_first(
        candidates_df.join(models_df, "cohort"), ["cohorts"], ["width"]
    )
    joined_df = corpus.join_lookup(
        features_df, selected_models_df, "cohorts", col("doc_id"), "left", MODEL_WEIGHT
    )
    scored_df = with_columns(
        joined_df,
        distance=f"sqrt({robust_covariance.squared_distance(len(_FEATURES))})",
    )
    max_distance = (
        robust_covariance.chi_square_quantile(1 - rules.tail, len(_FEATURES)) ** 0.5
    )
    return with_columns(
        scored_df,
        kept=f"NOT base_failed AND coalesce(distance <= {max_distance}D, true)",
    )
