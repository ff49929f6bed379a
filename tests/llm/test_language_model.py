import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, crc32, lit

from rowtide.llm import queries
from rowtide.llm.language_model import score_documents
from tests.llm.corpora import Doc, create_documents_df, lowercase_ascii, split_words

START, END = "<start> ", "<end> "


def brute_force_scores(rows, is_held_out, order=3, prior=1000.0):
    """Compute the expected scores by applying the n-gram smoothing formula to each token."""
    sequences = [(START, *split_words(lowercase_ascii(row.text)), END) for row in rows]
    ngram_counts = Counter()
    context_counts = Counter()
    for row, tokens in zip(rows, sequences):
        for position in range(1, len(tokens)) if not is_held_out(row) else ():
            for start in range(max(0, position - order + 1), position + 1):
                ngram_counts[tokens[start : position + 1]] += 1
                context_counts[tokens[start:position]] += 1
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    for row, tokens in zip(rows, sequences):
        base_score = score = 0
        for position in range(1, len(tokens)):
            prob = (ngram_counts[tokens[position : position + 1]] + 1) / (
                total_tokens + vocab_size + 1
            )
            base_score += math.log10(prob)
            for start in reversed(range(max(0, position - order + 1), position)):
                prob = (ngram_counts[tokens[start : position + 1]] + prior * prob) / (
                    context_counts[tokens[start:position]] + prior
                )
            score += math.log10(prob)
        in_vocab_count = sum((token,) in ngram_counts for token in tokens[1:])
        yield row.doc_id, is_held_out(row), len(
            tokens
        ) - 1, in_vocab_count, total_tokens, base_score, score


def assert_scores(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: str(tuple(row[:4])))
        for rows in (actual.collect(), expected)
    )
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:5] == expected_row[:5] and row[5:7] == pytest.approx(
            expected_row[5:], rel=1e-9, abs=1e-9
        )


def test_scores_match_brute_force(spark, corpus):
    expected = brute_force_scores(
        corpus.rows,
        lambda row: row.doc_id is not None and zlib.crc32(b"%d" % row.doc_id) % 7 == 2,
    )
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    assert_scores(score_documents(corpus.docs, held_out, spare_bits=40), expected)


@pytest.mark.parametrize("order", [1, 2, 5])
def test_ngram_orders_match_brute_force_with_small_blocks(spark, crawl, order):
    rows = crawl.rows[:150]
    scores_df = score_documents(
        create_documents_df(spark, rows),
        col("doc_id") % 3 == 0,
        order,
        2.5,
        spare_bits=40,
        block_bytes=15_000,
    )
    assert_scores(
        scores_df, brute_force_scores(rows, lambda row: row.doc_id % 3 == 0, order, 2.5)
    )


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, crawl):
    scores = (
        queries.language_model_scores(spark, crawl.folder).filter("held_out").collect()
    )
    held_out_ids = {
        row.doc_id for row in crawl.rows if zlib.crc32(b"%d" % row.doc_id) % 7 == 2
    }
    assert {row.doc_id for row in scores} == held_out_ids
    assert sum(row.score > row.base_score for row in scores) > 0.8 * len(scores)


def test_scores_are_zero_without_training_data(spark):
    scores_df = score_documents(
        create_documents_df(spark, [Doc(1, "a b a b"), Doc(2, None)]), lit(True)
    )
    assert sorted(scores_df.collect()) == [
        (1, True, 5, 0, 0, 0.0, 0.0, 1.0),
        (2, True, 1, 0, 0, 0.0, 0.0, 1.0),
    ]
