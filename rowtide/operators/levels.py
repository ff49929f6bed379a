"""Compute the earliest level at which each transaction can run in a parallel replay: one above all its dependencies.

Only contended keys (those with multiple writers) matter, and ``step`` numbers each key's writers in log order. A
*junction* is a transaction that writes multiple contended keys. A transaction that writes only one is a known number of
steps above that key's preceding junction. Chains of any length, such as updates to a hot row, are therefore resolved
by row numbering, and only junctions need graph traversal. The junctions form connected components that share no keys
and are traversed in parallel.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.frames import aggregate, get_shuffle_partitions, union_all, with_columns
from rowtide.functions.sql import over, struct
from rowtide.model import EVENT_KEY, FILE_KEY, ROW_KEY, SOURCE_KEY
from rowtide.operators.dependencies import OPENER_ORDER
from rowtide.operators.graph import EDGES_PER_TASK, connected_components
from rowtide.operators.ordered import (
    as_of_join,
    compute_block_offsets,
    join_by_block,
    with_previous,
    with_row_number,
)
from rowtide.sinks import folders
from rowtide.sinks.formats import PARQUET
from rowtide.sinks.scratch import materialize, create_temp_folder

_NODE_ID_EXPR = "concat_ws(':', source_id, file_seq, binlog_position)"


def replay_levels(
    key_writes: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute each transaction's 1-based ``replay_level`` and its ``key_count`` from ``dependencies.key_touches``."""
    key_writes = materialize(key_writes)
    contended_keys = (
        aggregate(key_writes, ROW_KEY, writers="count(row_key)")
        .filter("writers > 1")
        .drop("writers")
    )
    contended_writes = materialize(
        join_by_block(key_writes, contended_keys, ROW_KEY, "file_seq")
    )
    numbered = with_row_number(contended_writes, ROW_KEY, OPENER_ORDER, "step")
    is_junction = f"count(*) {over([*FILE_KEY, 'binlog_position'])} > 1"
    steps = materialize(
        with_columns(numbered, node=_NODE_ID_EXPR, is_junction=is_junction)
    )

    junctions = steps.filter("is_junction")
    junctions = junctions.join(
        _compute_junction_levels(junctions, edges_per_task), "node"
    )
    level_offsets = junctions.selectExpr(
        *ROW_KEY, *OPENER_ORDER.columns, "level - step AS lift"
    )
    non_junctions = as_of_join(
        steps.filter("NOT is_junction"), level_offsets, ROW_KEY, OPENER_ORDER
    )
    non_junctions = with_columns(non_junctions, level="step + coalesce(lift, 0)")
    combined = union_all(
        key_writes,
        *(df.select(*EVENT_KEY, "level") for df in (junctions, non_junctions)),
    )
    return aggregate(
        combined,
        EVENT_KEY,
        replay_level="coalesce(max(level), 1)",
        key_count="count(row_key)",
    )


def _compute_junction_levels(junctions: DataFrame, edges_per_task: int) -> DataFrame:
    """Compute each junction's ``level``, batching many small components into each task.

    A component with more than ``edges_per_task`` edges is processed in segments of whole files (the ``leg`` column).
    Processed edges are partitioned by their destination segment, so each iteration reads only the edges it needs and
    the total work stays linear.
    """
    spark = junctions.sparkSession
    temp_dir = create_temp_folder(junctions.sparkSession, "replay-levels")
    edges = PARQUET.write_and_read(
        _build_segmented_edges(junctions, edges_per_task), f"{temp_dir}/edges", "leg"
    )
    folders.create_folder(spark, f"{temp_dir}/followed")
    for segment, edge_count in sorted(edges.groupBy("leg").count().collect()):
        segment_edges = edges.filter(f"leg = {segment}").drop("leg")
        incoming_paths = folders.glob_paths(
            spark, f"{temp_dir}/followed/leg=*/next_leg={segment}"
        )
        incoming_dfs = (
            [spark.read.schema(segment_edges.schema).parquet(*incoming_paths)]
            if incoming_paths
            else []
        )
        bucket_expr = f"pmod(xxhash64(component), {max(get_shuffle_partitions(edges), edge_count // edges_per_task)})"
        bucketed = with_columns(
            union_all(segment_edges, *incoming_dfs), lane=bucket_expr
        )
        processed = bucketed.groupBy("lane").applyInArrow(
            _propagate_levels, segment_edges.schema
        )
        processed.write.partitionBy("next_leg").parquet(
            f"{temp_dir}/followed/leg={segment}"
        )
    return aggregate(
        PARQUET.read(spark, f"{temp_dir}/followed", edges.schema),
        ["node"],
        level="max(level)",
    )


def _build_segmented_edges(junctions: DataFrame, edges_per_task: int) -> DataFrame:
    """Build an edge from each junction to the next, if any, on each of its keys, with its start and end segments."""
    with_next = with_previous(
        junctions,
        ROW_KEY,
        OPENER_ORDER.reversed(),
        "next",
        struct("node", "step", "file_seq"),
    )
    target_exprs = (
        "next.node AS other",
        "next.step - step AS distance",
        "coalesce(next.file_seq, file_seq) AS next_file",
    )
    edges = materialize(
        with_next.selectExpr("source_id", "file_seq", "node", "step", *target_exprs)
    )
    labelled = edges.join(
        connected_components(edges, SOURCE_KEY, edges_per_task),
        ["source_id", "node"],
        "left",
    )
    labelled = with_columns(
        labelled, component="coalesce(component, node)", level="CAST(NULL AS BIGINT)"
    )
    offsets = compute_block_offsets(labelled, ["component"], OPENER_ORDER)
    segments = offsets.selectExpr(
        "component", "file_seq", f"block_offset DIV {edges_per_task} AS leg"
    )
    return (
        labelled.join(segments, ["component", "file_seq"])
        .join(
            segments.toDF("component", "next_file", "next_leg"),
            ["component", "next_file"],
        )
        .drop("source_id", "file_seq", "next_file")
    )


def _propagate_levels(edges: pa.Table) -> pa.Table:
    """Compute ``level`` for the current segment's edges. Incoming edges from earlier segments already have one.

    Uses a vectorized topological sort: each iteration resolves all junctions whose predecessors are resolved.
    """
    endpoints = pa.concat_arrays(
        [*edges["node"].chunks, *edges["other"].fill_null("").chunks]
    ).dictionary_encode()
    src, dst = endpoints.indices.to_numpy().reshape(2, -1)
    distances = edges["distance"].fill_null(0).to_numpy()
    levels = np.zeros(len(endpoints.dictionary), np.int64)
    np.maximum.at(
        levels,
        src,
        np.maximum(edges["step"].to_numpy(), edges["level"].fill_null(0).to_numpy()),
    )
    out_degrees, in_degrees = (
        np.bincount(node_ids, minlength=len(levels)) for node_ids in (src, dst)
    )
    edges_by_src = np.argsort(src)
    end_offsets = np.cumsum(out_degrees)
    frontier = np.flatnonzero(in_degrees == 0)
    while len(frontier):
        counts = out_degrees[frontier]
        out_edges = edges_by_src[
            np.repeat(end_offsets[frontier] - np.cumsum(counts), counts)
            + np.arange(counts.sum())
        ]
        successors = dst[out_edges]
        np.maximum.at(levels, successors, levels[src[out_edges]] + distances[out_edges])
        np.subtract.at(in_degrees, successors, 1)
        frontier = np.unique(successors[in_degrees[successors] == 0])
    result = edges.drop_columns(["lane", "level"]).append_column(
        "level", pa.array(levels[src])
    )
    return result.filter(edges["level"].is_null())
