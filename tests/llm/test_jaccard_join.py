from collections import Counter
from fractions import Fraction
from itertools import chain, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import queries
from rowtide.llm.arrays import lengths_to_bounds
from rowtide.llm.divide_skip import InvertedIndex, merge_skip
from rowtide.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similarity_groups,
)
from tests.llm.corpora import (
    Doc,
    apply_random_edits,
    create_documents_df,
    lowercase_ascii,
    generate_text,
    split_words,
)

TOKEN_SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 12), min_size=1).map(sorted), min_size=1, max_size=12
)


def brute_force_groups(rows, width, percent):
    """Compute the expected similarity groups by checking the Jaccard similarity of every document pair."""
    doc_words = [split_words(lowercase_ascii(row.text)) for row in rows]
    shingles = [
        {" ".join(words[n : n + width]) for n in range(max(1, len(words) - width + 1))}
        - {""}
        for words in doc_words
    ]
    groups = [{n} for n in range(len(rows))]
    neighbor_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        sizes = len(shingles[a]), len(shingles[b])
        overlap = (
            len(shingles[a] & shingles[b])
            if 100 * min(sizes) >= percent * max(sizes)
            else 0
        )
        if overlap and 100 * overlap >= percent * (sum(sizes) - overlap):
            neighbor_counts.update((a, b))
            for member in (
                (merged := groups[a] | groups[b]) if groups[a] is not groups[b] else ()
            ):
                groups[member] = merged
    group_ids = [
        min({rows[member].doc_id for member in group} - {None}, default=None)
        for group in groups
    ]
    return Counter(
        (row.doc_id, len(shingles[n]), group_ids[n], neighbor_counts[n])
        for n, row in enumerate(rows)
    )


@settings(deadline=None)
@given(TOKEN_SETS_STRATEGY, st.integers(1, 6))
def test_merge_skip_finds_values_meeting_min_count(posting_lists, min_count):
    postings = list(chain(*posting_lists))
    actual = merge_skip(
        postings,
        pairwise(lengths_to_bounds(list(map(len, posting_lists))).tolist()),
        min_count,
    )
    assert list(actual) == sorted(
        item for item in Counter(postings).items() if item[1] >= min_count
    )


@settings(deadline=None, max_examples=400)
@given(
    TOKEN_SETS_STRATEGY,
    st.sets(st.integers(0, 14), min_size=1),
    st.integers(1, 10),
    st.integers(0, 3),
)
def test_divide_skip_finds_similar_sets(token_sets, query, threshold_tenths, min_index):
    sizes = np.array(list(map(len, token_sets)))
    index = InvertedIndex(
        np.array(list(chain(*token_sets))), lengths_to_bounds(sizes), sizes
    )
    similar = [
        n
        for n, tokens in enumerate(token_sets)
        if 10 * len(query & set(tokens)) >= threshold_tenths * len(query | set(tokens))
    ]
    actual = index.similar(
        np.array(list(query)), len(query), Fraction(threshold_tenths, 10), min_index
    )
    assert actual.tolist() == [n for n in similar if n >= min_index]


def test_groups_match_brute_force(spark, corpus):
    assert Counter(
        queries.similar_documents(spark, corpus.folder).collect()
    ) == brute_force_groups(corpus.rows, 4, 85)


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 50), (4, 100)])
def test_dense_cluster_transitive_chain_and_shared_passages_across_segments(
    spark, width, percent
):
    words = split_words(generate_text(2, 400))
    passage = generate_text(3, 60)
    texts = [apply_random_edits(generate_text(1, 120), n, n % 5) for n in range(150)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [f"{passage} {generate_text(n, n)}" for n in range(40)]
    texts += ["a b", "A  b", "a b c", "a b a b a b a b", "b a b a b a"]
    rows = [Doc(len(texts) - n, text) for n, text in enumerate(texts)]
    config = SimilarityConfig(
        width, percent / 100, segment_shingles=1500, block_bytes=9000
    )
    with_counts, without_counts = (
        find_similarity_groups(create_documents_df(spark, rows), config, flag).collect()
        for flag in (True, False)
    )
    assert Counter(with_counts) == brute_force_groups(rows, width, percent)
    assert sorted(without_counts) == sorted(row[:3] for row in with_counts)


def test_similarity_threshold_is_inclusive(spark):
    text_specs = ("a", 23), ("a", 20), ("b", 23), ("b", 19)
    texts = [
        " ".join(f"{prefix}{n}" for n in range(length)) for prefix, length in text_specs
    ]
    groups_df = find_similarity_groups(
        create_documents_df(spark, [Doc(n, text) for n, text in enumerate(texts)]),
        SimilarityConfig(4, 0.85),
    )
    assert sorted(groups_df.collect()) == [
        (0, 20, 0, 1),
        (1, 17, 0, 1),
        (2, 20, 2, 0),
        (3, 16, 3, 0),
    ]


def test_drop_near_duplicates_keeps_one_full_row_per_group(awkward):
    deduplicated = Counter(drop_near_duplicates(awkward.docs).collect())
    dropped = Counter(awkward.docs.collect()) - deduplicated
    assert deduplicated.total() == len(awkward.rows) - 3
    expected = [(5, "ONE"), (7, generate_text(7, 60)), (None, generate_text(7, 60))]
    assert Counter(row[:2] for row in dropped.elements()) == Counter(expected)
