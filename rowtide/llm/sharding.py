"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring, and a key is assigned to the first node clockwise whose shard has
spare capacity. All keys on one *arc*, the range between two adjacent nodes, probe the same nodes in the same order.
Spark therefore counts the keys per arc, the ring is walked once per arc, and the result is joined back to the rows by
arc. The ring's size depends only on the parameters, never on the data.
"""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from rowtide.frames import with_columns
from rowtide.llm import corpus
from rowtide.llm.arrays import owners, concat_ranges
from rowtide.operators.ordered import with_row_number

_RING_BITS = 62
_MAX_VIRTUAL_NODES = 1 << 22
_ROUTE_SEGMENTS_TYPE = pa.list_(
    pa.struct({"first_rank": pa.int64(), "shard": pa.int32(), "first_slot": pa.int64()})
)


class HashRing:
    """A consistent hash ring.

    Arc ``i`` ends at ``points[i]``, a virtual node of shard ``owners[i]``. One extra arc covers the positions after
    the last point.
    """

    def __init__(self, shards: int, virtual_nodes: int):
        if (
            min(shards, virtual_nodes) < 1
            or shards * virtual_nodes > _MAX_VIRTUAL_NODES
        ):
            raise ValueError(
                f"shards and virtual_nodes must be positive, and their product at most {_MAX_VIRTUAL_NODES}"
            )
        node_names = (
            f"{shard}/{node}".encode()
            for shard in range(shards)
            for node in range(virtual_nodes)
        )
        points = np.array(
            [xxhash.xxh64_intdigest(name) >> (64 - _RING_BITS) for name in node_names],
            np.int64,
        )
        order = np.argsort(points, kind="stable")
        self.shards = shards
        self.points = points[order]
        self.owners = (order // virtual_nodes).tolist()

    def capacities(self, num_keys: int, slack: float) -> list[int]:
        base_capacity, remainder = divmod(
            num_keys + math.ceil(num_keys * slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def walk(
        self, arc_counts: dict[int, int], slack: float
    ) -> dict[int, list[tuple[int, int]]]:
        """Return each arc's (shard, key count) allocations. Arcs are processed in ring order, skipping full shards."""
        free_capacity = self.capacities(sum(arc_counts.values()), slack)
        allocations = {}
        for arc, remaining in sorted(arc_counts.items()):
            node, allocations[arc] = arc, []
            while remaining:
                shard = self.owners[node % len(self.owners)]
                if allocated := min(remaining, free_capacity[shard]):
                    allocations[arc].append((shard, allocated))
                    free_capacity[shard] -= allocated
                node, remaining = node + 1, remaining - allocated
        return allocations

    def with_arc(self, df: DataFrame) -> DataFrame:
        """Add the ``arc`` of each ``position``, using an equi-join on ring sectors that each overlap about two arcs."""
        shift = _RING_BITS - len(self.points).bit_length()
        lows = np.append(0, self.points + 1)
        highs = np.append(self.points, 2**_RING_BITS)
        sector_counts = (highs >> shift) - (lows >> shift) + 1
        arcs = owners(sector_counts)
        table = pa.table(
            {
                "sector": concat_ranges(lows >> shift, sector_counts),
                "arc": arcs,
                "low": lows[arcs],
                "high": highs[arcs],
            }
        )
        sectors_df = broadcast(df.sparkSession.createDataFrame(table))
        candidates_df = df.withColumn("sector", shiftright("position", shift)).join(
            sectors_df, "sector"
        )
        return candidates_df.filter("position BETWEEN low AND high").select(
            *df.columns, "arc"
        )


def ring_position(key: Column) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - _RING_BITS)


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    slack: float = 0.0,
    virtual_nodes: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a gapless 0-based index within the shard in seeded random order.

    Rows are shuffled once. No shard gets more than ``1 + slack`` times the mean row count, rounded up; without slack
    the counts differ by at most one. Adding a shard moves only the rows assigned to it and some of the few that had
    overflowed.

    ``key`` determines a row's ring position and defaults to the text, so duplicates share a shard unless it reaches
    capacity on their arc. A group too large for one shard overflows into the next ones. A null text is treated as
    empty, a null ID as a regular value, and duplicate rows each get a slot. The result is independent of the input
    partitioning.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")
    ring = HashRing(shards, virtual_nodes)
    position = ring_position(corpus.text() if key is None else key)
    positioned_df = ring.with_arc(
        corpus.wrapped(
            docs, position=position, draw=corpus.draw(seed, "doc_id", position)
        )
    )
    arc_counts = dict(positioned_df.groupBy("arc").count().collect())
    rows_per_bucket = sum(arc_counts.values()) // corpus.get_bucket_count(docs) + 1
    routes_df = docs.sparkSession.createDataFrame(
        _build_routes(ring.walk(arc_counts, slack), shards, rows_per_bucket)
    )

    bucketed_df = positioned_df.join(broadcast(routes_df), "arc").withColumn(
        "lane", corpus.lane(col("lanes"))
    )
    ranked_df = with_row_number(bucketed_df, ["route"], corpus.RANDOM_ORDER, "rank")
    segmented_df = with_columns(
        ranked_df, leg="element_at(filter(legs, leg -> leg.first_rank <= rank), -1)"
    )
    sharded_df = with_columns(
        segmented_df, shard="leg.shard", slot="leg.first_slot + rank - leg.first_rank"
    )
    return corpus.restore_input_columns(sharded_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a new directory, partitioned by ``shard`` with each file sorted by ``slot``, and read it back."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _build_routes(
    allocations: dict[int, list[tuple[int, int]]], shards: int, rows_per_bucket: int
) -> pa.Table:
    """Build the routing table, with one row per arc.

    Rows are ranked from 1 within a route, and the route's segments (``legs``) map ranks to shards and slots. Arcs
    assigned entirely to the same shard share a route. An arc split across shards gets its own route.
    """
    unsplit_counts = Counter()
    for (shard, allocated), *overflow in allocations.values():
        unsplit_counts[shard] += 0 if overflow else allocated
    next_slot, routes = unsplit_counts.copy(), []
    for arc, arc_allocations in allocations.items():
        if len(arc_allocations) == 1:
            route = arc_allocations[0][0]
            count = unsplit_counts[route]
            segments = [(1, route, 0)]
        else:
            route, count, segments = shards + arc, 0, []
            for shard, allocated in arc_allocations:
                segments.append((count + 1, shard, next_slot[shard]))
                count += allocated
                next_slot[shard] += allocated
        routes.append(
            {
                "arc": arc,
                "route": route,
                "lanes": math.ceil(count / rows_per_bucket),
                "legs": segments,
            }
        )
    schema = pa.schema(
        {
            "arc": pa.int32(),
            "route": pa.int32(),
            "lanes": pa.int64(),
            "legs": _ROUTE_SEGMENTS_TYPE,
        }
    )
    return pa.Table.from_pylist(routes, schema)
