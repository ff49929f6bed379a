import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from rowtide.llm import queries
from rowtide.llm.m_tree import NO_CHILD, MTree, normalize_queries, lift_to_unit_sphere
from rowtide.llm.vector_search import build_index, search_top_k
from tests.llm.corpora import add_conflicting_columns


def brute_force_top_k(vectors, query_vectors, k):
    for query_id, query in query_vectors:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in vectors
            if id_ != query_id
        ]
        yield from (
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(sorted(scored)[:k], 1)
        )


def brute_force_search_job(rows):
    valid_rows = (
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    )
    vectors = [
        (id_, tuple(math.floor(64 * x) for x in vector)) for id_, vector in valid_rows
    ]
    return sorted(
        brute_force_top_k(vectors, {row for row in vectors if row[0] % 20 == 0}, 20)
    )


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(40, 8))[rng.integers(40, size=count)] + rng.normal(
        scale=0.05, size=(count, 8)
    )


EDGE_CASE_VECTORS = [
    *((n, [0.5, -0.25, 0.125]) for n in range(1, 700)),
    *((1000 + n, [n % 7 / 8, n % 5 / -4, n % 3 / 2]) for n in range(200)),
    (0, [0.0, 0.0, 0.0]),
    (-20, [3e6, 1.0, -1.0]),
    (2000, None),
    (2020, [0.5, None, 1.0]),
    (2040, [math.nan, 1.0, 1.0]),
    (2060, [-math.inf, 1.0, 1.0]),
    (2080, []),
    (2100, [1.0, 1.0, 1.0, 1.0]),
    (2100, [1.0, 1.0, 1.0, 1.0]),
    (None, [9.0, 9.0, 9.0]),
]


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_VECTORS, EDGE_CASE_VECTORS[18:21], EDGE_CASE_VECTORS[19:20], []],
    ids=["awkward", "few", "one", "none"],
)
def test_job_matches_brute_force_on_edge_case_vectors(spark, tmp_path, rows):
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    df.selectExpr("*", "'x' AS vector", "'x' AS segment").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert sorted(
        queries.nearest_embeddings(spark, str(tmp_path)).collect()
    ) == brute_force_search_job(rows)


def test_job_matches_brute_force_on_embeddings(spark, crawl):
    table = pq.read_table(f"{crawl.folder}/embeddings.parquet").to_pydict()
    expected = brute_force_search_job(zip(table["vec_id"], table["embedding"]))
    assert sorted(queries.nearest_embeddings(spark, crawl.folder).collect()) == expected


def test_search_is_exact_with_deep_trees_and_multiple_segments_and_blocks(spark):
    vectors = list(enumerate(generate_clustered_vectors(1500).tolist()))
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(vectors, "vec_id BIGINT, vector ARRAY<DOUBLE>")
    )
    index = build_index(vectors_df, segment_components=1000, leaf_size=3)
    actual = sorted(
        search_top_k(
            index, vectors_df.filter("vec_id % 10 = 0"), k=7, block_components=800
        ).collect()
    )
    expected = list(brute_force_top_k(vectors, vectors[::10], 7))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx([row[3] for row in expected])


def test_covering_radii_and_parent_distances_are_correct():
    tree, vector_indices = MTree.bulk_load(
        lift_to_unit_sphere(generate_clustered_vectors(2000)), leaf_size=10
    )

    def check_and_collect_leaves(entry):
        if tree.children[entry] == NO_CHILD:
            return [entry]
        children = np.arange(*tree.page_bounds[tree.children[entry] :][:2])
        distances = np.linalg.norm(tree.points - tree.points[entry], axis=1)
        assert tree.parent_distances[children] == pytest.approx(
            distances[children], abs=1e-7
        )
        leaves = [
            leaf for child in children for leaf in check_and_collect_leaves(child)
        ]
        assert distances[leaves].max() <= tree.radii[entry] + 1e-7
        return leaves

    assert sorted(
        vector_indices[leaf]
        for entry in range(tree.page_bounds[1])
        for leaf in check_and_collect_leaves(entry)
    ) == list(range(2000))


def test_pruning_skips_most_distance_computations_on_clustered_vectors():
    vectors = generate_clustered_vectors(20_000)
    tree, vector_indices = MTree.bulk_load(lift_to_unit_sphere(vectors), leaf_size=32)
    for query_index in range(20):
        _, entries = tree.nearest(
            normalize_queries(vectors[[query_index]]), 5, np.array([-1]), vector_indices
        )
        assert set(np.argsort(vectors @ vectors[query_index])[-5:]) <= set(
            vector_indices[entries]
        )
    assert tree.computed < 0.1 * 20 * len(vectors)
