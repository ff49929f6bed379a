import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import col

from rowtide.llm import queries
from rowtide.llm.sharding import HashRing, assign_shards, ring_position, write_shards


def numbered(spark, count, text_expr="CAST(id AS STRING)"):
    return spark.range(count).selectExpr("id AS doc_id", f"{text_expr} AS text")


def assert_shards_balanced_and_contiguous(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    assert (
        max(counts[shard] for shard in range(num_shards))
        - min(counts[shard] for shard in range(num_shards))
        <= 1
    )
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_shards_are_balanced_and_contain_each_document_once(spark, corpus):
    listing = queries.shard_listing(spark, corpus.folder).collect()
    texts = [(row.doc_id, (row.text or "").encode()) for row in corpus.rows]
    expected = Counter(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts
    )
    assert Counter(row[:3] for row in listing) == expected
    assert_shards_balanced_and_contiguous(listing, 40)


@pytest.mark.parametrize("slack", [0, 0.1, 50])
def test_assignment_matches_sequential_bounded_load_hashing(spark, slack):
    docs_df = numbered(spark, 1000).withColumn("place", ring_position(col("text")))
    assignments = assign_shards(docs_df, 7, slack=slack, virtual_nodes=3).collect()
    ring, expected = HashRing(7, 3), Counter()
    remaining_capacity = ring.capacities(1000, slack)
    for position in sorted(row.place for row in assignments):
        arc = bisect_left(ring.points, position)
        shard = next(
            owner
            for owner in ring.owners[arc:] + ring.owners
            if remaining_capacity[owner]
        )
        remaining_capacity[shard] -= 1
        expected[arc, shard] += 1
    assert (
        Counter((bisect_left(ring.points, row.place), row.shard) for row in assignments)
        == expected
    )


@pytest.mark.parametrize(("slack", "most_strays"), [(0, 0.06), (0.25, 0)])
def test_adding_a_shard_moves_few_rows_between_existing_shards(
    spark, slack, most_strays
):
    docs_df = numbered(spark, 20_000)
    before, after = (
        sorted(assign_shards(docs_df, num_shards, slack=slack).collect())
        for num_shards in (10, 11)
    )
    moved_between_existing = sum(
        new.shard not in (old.shard, 10) for old, new in zip(before, after)
    )
    assert moved_between_existing <= most_strays * len(before)


def test_hot_key_overflows_to_other_shards_regardless_of_partitioning(spark):
    docs_df = numbered(spark, 3000, "if(id % 3 = 0, 'the same', CAST(id AS STRING))")
    assignments = sorted(assign_shards(docs_df, 40).collect())
    assert_shards_balanced_and_contiguous(assignments, 40)
    assert sorted(assign_shards(docs_df.repartition(7), 40).collect()) == assignments


def test_write_shards_preserves_other_columns(awkward, tmp_path):
    written_df = write_shards(
        assign_shards(awkward.docs, 3, key=col("doc_id")), f"{tmp_path}/shards"
    )
    assert Counter(written_df.drop("shard", "slot").collect()) == Counter(
        awkward.docs.drop("shard", "slot").collect()
    )
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
