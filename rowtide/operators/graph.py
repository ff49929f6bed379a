"""Exact graph algorithms for paths of any length. The ``scope`` columns, such as the source, partition the graph."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.codec.batching import rebatch_to_tables
from rowtide.frames import aggregate, with_columns
from rowtide.functions.sql import struct
from rowtide.sinks.scratch import materialize, stored

# Maximum number of edges that a single task holds in memory.
EDGES_PER_TASK = 250_000

_EDGE_COLUMNS = ("node", "other")
_JUMPS_PER_PASS = 3


def connected_components(
    edges: DataFrame, scope: Sequence[str], edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each endpoint of the ``(node, other)`` edges with a representative ``component`` node, ignoring self-loops.

    Uses randomized contraction until no edges remain. In each iteration, every node merges into the lowest-hash node
    it is known to reach, which removes a constant fraction of the nodes regardless of topology (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). As a combiner, each task first rewrites its batch of
    about ``edges_per_task`` edges as star graphs, so that nodes can merge beyond their direct neighbours.
    """
    node_keys = [*scope, "node"]
    edges = materialize(_normalize_edges(edges, scope))
    merges = []
    while (edge_count := edges.count()) or not merges:
        stars = stored(
            _contract_to_stars(
                edges.coalesce(edge_count // edges_per_task + 1),
                scope,
                len(merges),
                edges_per_task,
            )
        )
        merges.append(
            aggregate(
                stars, node_keys, leader=f"min({struct('other_draw', 'other')}).other"
            )
        )
        # Deduplicate each star's edges down to a few before joining on its centre, to avoid skew.
        edges = (
            stars.join(merges[-1], node_keys)
            .selectExpr(*scope, "leader AS node", "other")
            .distinct()
        )
        edges = edges.join(
            merges[-1].withColumnRenamed("node", "other"), [*scope, "other"]
        )
        edges = materialize(
            _normalize_edges(edges.selectExpr(*node_keys, "leader AS other"), scope)
        )

    components = merges.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(merges):
        labelled = leaders.join(
            components.withColumnRenamed("node", "leader"), [*scope, "leader"], "left"
        )
        components = stored(
            labelled.selectExpr(*node_keys, "coalesce(component, leader) AS component")
        )
    return components


def _normalize_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    undirected = edges.selectExpr(
        *scope, "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return undirected.where("node <> other").distinct()


def _contract_to_stars(
    edges: DataFrame, scope: Sequence[str], seed: int, edges_per_task: int
) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_compute_star_edges, rebatch_to_tables(batches, edges_per_task))

    hashed = with_columns(
        edges,
        **{f"{column}_draw": f"xxhash64({seed}, {column})" for column in _EDGE_COLUMNS},
    )
    return hashed.mapInArrow(contract_partition, hashed.drop("node_draw").schema)


def _compute_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Return an edge from each node to the reachable node with the lowest hash (``draw``), using union-find."""
    scope = edges.column_names[: edges.column_names.index("node")]
    endpoints = pa.concat_tables(
        (
            edges.select([f"{column}_draw", *scope, column]).rename_columns(
                ["draw", *scope, "node"]
            )
            for column in _EDGE_COLUMNS
        ),
        promote_options="default",
    )
    node_ids = (
        endpoints.to_pandas()
        .groupby(endpoints.column_names, dropna=False)
        .ngroup()
        .to_numpy()
    )
    nodes = (
        endpoints.take(np.unique(node_ids, return_index=True)[1])
        .combine_chunks()
        .to_batches()[0]
    )
    left, right = node_ids.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    stars = nodes.drop_columns("draw").append_column("other", nodes["node"].take(root))
    return stars.append_column("other_draw", nodes["draw"].take(root))


def resolve_chain_roots(nodes: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Follow ``parent`` pointers to give each ``node`` its root's ``origin`` and its own 1-based ``depth``.

    Uses pointer jumping, so the number of iterations is logarithmic in the length of the longest chain.
    """
    nodes = materialize(with_columns(nodes, depth="CAST(1 AS BIGINT)"))
    while not nodes.where("parent IS NOT NULL").isEmpty():
        targets = nodes.selectExpr(
            *scope,
            "node AS target",
            f"{struct('parent', 'origin', 'depth')} AS reached",
        )
        updated = nodes
        for _ in range(_JUMPS_PER_PASS):
            # Resolved nodes join to themselves to avoid skew on a null join key.
            updated = with_columns(updated, target="coalesce(parent, node)").join(
                targets, [*scope, "target"]
            )
            updated = with_columns(
                updated,
                origin="if(parent IS NULL, origin, reached.origin)",
                depth="if(parent IS NULL, depth, depth + reached.depth)",
                parent="if(parent IS NULL, NULL, reached.parent)",
            ).select(*nodes.columns)
        nodes = stored(updated)
    return nodes
