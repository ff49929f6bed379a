"""Tests for the graph algorithms on graphs too large for a single task."""

import random
from itertools import pairwise

import pytest
from rowtide.operators.graph import connected_components, resolve_chain_roots
from tests.brute_force import replay
from tests.brute_force.capture import group_by
from tests.comparing import assert_rows, collect_rows


@pytest.mark.parametrize("edges_per_task", [1, 10_000])
def test_connected_components_on_chain_star_and_sparse_graphs(spark, edges_per_task):
    rng = random.Random(5)
    node_pairs = [*pairwise(range(1500)), *((2000, n) for n in range(2001, 2300))]
    node_pairs += [tuple(rng.sample(range(3000, 3400), 2)) for _ in range(200)]
    edges = [(1, str(a), str(b)) for a, b in node_pairs] + [(2, "0", "2000")]
    components_df = connected_components(
        spark.createDataFrame(edges, "scope INT, node STRING, other STRING"),
        ["scope"],
        edges_per_task,
    )

    actual = [
        sorted(row[:2] for row in rows)
        for rows in group_by(collect_rows(components_df), lambda row: row[::2]).values()
    ]
    endpoints = [{(scope, a), (scope, b)} for scope, a, b in edges]
    expected = {
        id(component): component
        for component in replay.find_connected_components(
            set().union(*endpoints), endpoints
        ).values()
    }
    assert sorted(actual) == sorted(map(sorted, expected.values()))


def test_resolves_chain_roots_and_depths(spark):
    nodes_df = spark.range(700).selectExpr(
        "1 AS scope",
        "id AS node",
        "if(id % 300 = 0, NULL, id - 1) AS parent",
        "id AS origin",
    )
    assert_rows(
        resolve_chain_roots(nodes_df, ["scope"]).select("node", "origin", "depth"),
        [(n, n - n % 300, n % 300 + 1) for n in range(700)],
    )
