"""Exact top-k search by inner product. Vectors are partitioned into segments, each indexed by an M-tree.

A task searches one segment for one size-bounded block of queries and emits only the top k results per query.

Vectors and queries are rows of ``vec_id`` and ``vector``. Rows are skipped if the id or vector is null, or if any
component is null or non-finite. Shorter vectors are zero-padded. If both sides have integer components, scores are
also integers and are exact as long as they fit in 64 bits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from rowtide.frames import aggregate, repartition_by_keys, with_columns
from rowtide.functions.sql import over
from rowtide.llm.arrays import flatten_lists, owners, find_run_bounds
from rowtide.llm.m_tree import MTree, normalize_queries, lift_to_unit_sphere
from rowtide.sinks.scratch import stored

_QUERIES_PER_QUEUE = 128


@dataclass(frozen=True)
class VectorIndex:
    """A segmented M-tree index. ``entries`` has one row per page entry in each segment's tree."""

    entries: DataFrame
    segments: int
    dimensions: int


def build_index(
    vectors: DataFrame, segment_components: int = 1 << 21, leaf_size: int = 256
) -> VectorIndex:
    """Index vectors in segments of about ``segment_components`` components. Rows are not deduplicated."""
    valid_vectors = _filter_valid_vectors(vectors)
    count, dimensions = valid_vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()
    parallelism = valid_vectors.sparkSession.sparkContext.defaultParallelism
    num_segments = max(count * (dimensions + 1) // segment_components + 1, parallelism)

    def index_segment(segment: pa.Table) -> pa.Table:
        tree, row_indices = MTree.bulk_load(
            lift_to_unit_sphere(_to_matrix(segment, dimensions)), leaf_size
        )
        columns = {
            name: segment[name].take(row_indices) for name in segment.column_names
        }
        columns |= {"page": owners(np.diff(tree.page_bounds)), "child": tree.children}
        return pa.table(
            columns | {"parent_distance": tree.parent_distances, "radius": tree.radii}
        )

    partitioned = repartition_by_keys(
        with_columns(valid_vectors, segment=f"pmod(xxhash64(vec_id), {num_segments})"),
        "segment",
    )
    schema = f"{partitioned.schema.toDDL()}, page INT, child BIGINT, parent_distance DOUBLE, radius DOUBLE"
    return VectorIndex(
        stored(partitioned.groupBy("segment").applyInArrow(index_segment, schema)),
        num_segments,
        dimensions,
    )


def search_top_k(
    index: VectorIndex, queries: DataFrame, k: int, block_components: int = 1 << 21
) -> DataFrame:
    """Return up to k best matches per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Vectors with the same id as the query are excluded, and ties are broken by the smaller id. Queries are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    dimensions = index.dimensions
    valid_queries = aggregate(
        _filter_valid_vectors(queries), ["vec_id"], vector="min(vector)"
    )
    num_blocks = valid_queries.count() * (dimensions + k) // block_components + 1

    def search(entries: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_segment(entries.sort_by("page"), query_block, dimensions, k)

    entries = index.entries.selectExpr(
        "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
    )
    valid_queries = valid_queries.selectExpr(
        "*",
        f"pmod(xxhash64(vec_id, 1), {num_blocks}) AS block",
        f"explode(sequence(0L, {index.segments - 1})) AS segment",
    )
    entry_groups, query_groups = (
        repartition_by_keys(df, "segment", "block").groupBy("segment", "block")
        for df in (entries, valid_queries)
    )
    score_type = (
        "BIGINT"
        if _has_integer_vectors(entries) and _has_integer_vectors(valid_queries)
        else "DOUBLE"
    )
    candidates = entry_groups.cogroup(query_groups).applyInArrow(
        search, f"query_id BIGINT, vec_id BIGINT, score {score_type}"
    )
    ranked = with_columns(
        candidates, rank=f"row_number() {over(['query_id'], ['score DESC', 'vec_id'])}"
    )
    return ranked.filter(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def _has_integer_vectors(df: DataFrame) -> bool:
    return isinstance(df.schema["vector"].dataType.elementType, IntegralType)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    element_type = "BIGINT" if _has_integer_vectors(df) else "DOUBLE"
    typed = df.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        f"CAST(vector AS ARRAY<{element_type}>) AS vector",
    )
    return typed.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )


def _to_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    values, bounds = flatten_lists(table["vector"])
    lengths = np.diff(bounds)
    matrix = np.zeros(
        (len(table), max(dimensions, lengths.max(initial=0))), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def _search_segment(
    entries: pa.Table, query_block: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return a segment's top k for each query in a block. Candidates come from the tree and are ranked by exact score."""
    vectors = _to_matrix(entries, dimensions)
    ids = entries["vec_id"].to_numpy()
    queries = _to_matrix(query_block, dimensions)
    query_ids = query_block["vec_id"].to_numpy()
    column_names = ["query_id", "vec_id", "score"]
    results = [[query_ids[:0], ids[:0], np.empty(0, np.result_type(queries, vectors))]]
    if not len(entries):
        return pa.table(results[0], column_names)
    tree_columns = (
        entries[name].to_numpy() for name in ("parent_distance", "radius", "child")
    )
    tree = MTree(
        find_run_bounds(entries["page"].to_numpy()),
        lift_to_unit_sphere(vectors),
        *tree_columns,
    )
    normalized_queries = normalize_queries(queries)
    query_order = np.argsort(tree.neighbourhood(normalized_queries))
    for start in range(0, len(query_block), _QUERIES_PER_QUEUE):
        batch = query_order[start : start + _QUERIES_PER_QUEUE]
        query_indices, candidates = tree.nearest(
            normalized_queries[batch], k, query_ids[batch], ids
        )
        candidates = candidates[np.argsort(query_indices)]
        for query, matches in zip(
            batch,
            np.split(
                candidates, np.cumsum(np.bincount(query_indices, minlength=len(batch)))
            ),
        ):
            scores = vectors[matches] @ queries[query]
            top_k = np.lexsort((ids[matches], -scores))[:k]
            results.append(
                (
                    np.full(len(top_k), query_ids[query]),
                    ids[matches[top_k]],
                    scores[top_k],
                )
            )
    return pa.table(list(map(np.concatenate, zip(*results))), column_names)
