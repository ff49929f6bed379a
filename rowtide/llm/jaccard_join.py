"""Exact Jaccard similarity self-join of documents on their word shingles, using T-occurrence search.

1. Deduplicate identical texts and compute each shingle's posting list length. Prune texts that share too few shingles
   with other texts to reach the minimum overlap. This eliminates most of a corpus.
2. Partition the remaining texts into *segments* of bounded size, colocating similar texts where possible. Each text
   queries only the segments that contain one of its rarest shingles, because any similar text must share at least one
   of them (prefix filtering).
3. Each task indexes one segment and runs a bounded batch of queries with DivideSkip. It returns each text's number of
   links (matches) and a spanning forest, so the pairs in a large group are counted but never materialized.
4. The connected components of the forests are the similarity groups.

Counting links visits every matching pair, which is quadratic in the size of a near-duplicate cluster. If only the
groups are needed, each text first queries its own segment and the next one, and then only segments where it might
match a text from another group.

Shingles are compared by their 64-bit hashes, and full texts by their MD5 digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, md5, octet_length

from rowtide.frames import aggregate, keep_first, repartition_by_keys, with_columns
from rowtide.llm import corpus, key_counts, memory
from rowtide.llm.arrays import (
    lengths_to_bounds,
    flatten_lists,
    to_list_column,
    is_run_start,
    owners,
    concat_ranges,
)
from rowtide.llm.divide_skip import InvertedIndex, min_overlap
from rowtide.llm.key_counts import BLOCK_BYTES, Exchange
from rowtide.llm.words import LOWERCASE_TABLE, Words, iter_ngram_hashes, hash_words
from rowtide.operators.graph import connected_components
from rowtide.sinks.scratch import broadcast_if_small, materialize, stored

# Fingerprint collisions only overestimate posting list lengths, which costs time but never causes a missed match.
_SPARE_BITS = 4
_PROFILE_SCHEMA = "text_key STRING, n_shingles BIGINT, n_shared BIGINT, n_rarest BIGINT, shared ARRAY<BIGINT>"
_FOREST_SCHEMA = "node STRING, other STRING, links BIGINT"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity join.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``threshold``. Only ASCII letters are lowercased, and a text with fewer words is treated as a single shingle.
    ``segment_shingles`` and ``block_bytes`` limit the work per task and do not affect the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    segment_shingles: int = 50_000
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_similarity_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links`` for each row.

    ``component_id`` is the smallest ID in the document's connected component. A text that is null or has no words has
    no shingles and matches nothing. Duplicate rows are treated like any other exact copies. Rows with the same ID but
    different texts are separate documents. Documents with a null ID match normally, but their ID is never chosen to
    represent a component.
    """
    doc_keys = _map_docs_to_text_keys(docs)
    text_clusters = _cluster_texts(docs, doc_keys, similarity, count_links)
    groups = corpus.join_lookup(
        doc_keys, text_clusters, "text_key", col("doc_id")
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles = 0, doc_id, component_id) AS component_id",
        "n_links",
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with the smallest ID, per group from ``find_similarity_groups``, plus all unmatched rows."""
    text_clusters = _cluster_texts(
        docs, _map_docs_to_text_keys(docs), similarity, count_links=False
    )
    matched_texts = text_clusters.filter("n_links > 0").select(
        "text_key", "component_id", "is_first"
    )
    keyed_docs = corpus.wrapped(docs, doc_id=corpus.doc_id(), text_key=_text_key())
    labeled_docs = corpus.join_lookup(
        keyed_docs, matched_texts, "text_key", col("doc_id"), "left"
    )
    representatives = keep_first(
        labeled_docs.filter("is_first AND doc_id <=> component_id"),
        ["text_key"],
        ["doc_id"],
    )
    return corpus.restore_input_columns(
        labeled_docs.filter("is_first IS NULL").unionByName(representatives)
    )


def _text_key() -> Column:
    return md5(corpus.text()).alias("text_key")


def _map_docs_to_text_keys(docs: DataFrame) -> DataFrame:
    return stored(
        docs.select(
            corpus.doc_id(),
            _text_key(),
            octet_length(corpus.text()).alias("text_bytes"),
        )
    )


def _cluster_texts(
    docs: DataFrame,
    doc_keys: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    """Assign each distinct text to a component. ``is_first`` marks the text of the component's smallest document ID."""
    texts = aggregate(
        doc_keys, ["text_key", "text_bytes"], copies="count(*)", first_id="min(doc_id)"
    )
    exchange = Exchange.sized_for(texts, "text_bytes + 32L", similarity.block_bytes)
    profiles = stored(
        _build_profiles(docs, exchange, similarity.shingle_words, similarity.ratio)
    )
    linkable = profiles.filter("n_shared > 0").join(
        texts.select("text_key", "copies"), "text_key"
    )
    segments = _assign_segments(profiles, similarity.segment_shingles)
    search = partial(_run_searches, linkable, segments, similarity)
    forest = search(
        _build_all_pairs_queries(segments)
        if count_links
        else _build_nearby_queries(segments)
    )
    if not count_links:
        forest = forest.unionByName(
            search(
                _build_cross_group_queries(
                    segments, connected_components(forest, scope=[])
                )
            )
        )

    components = connected_components(forest, scope=[]).join(
        aggregate(forest, ["node"], links="sum(links)"), "node"
    )
    matched_texts = materialize(
        components.withColumnRenamed("node", "text_key").join(texts, "text_key")
    )
    representatives = aggregate(
        matched_texts,
        ["component"],
        first="min(struct(first_id IS NULL, first_id, text_key))",
    )
    matched_texts = corpus.join_lookup(
        matched_texts, representatives, "component", col("text_key")
    ).select("text_key", "links", "first")
    return (
        texts.join(profiles.select("text_key", "n_shingles"), "text_key")
        .join(matched_texts, "text_key", "left")
        .selectExpr(
            "text_key",
            "n_shingles",
            "coalesce(first.first_id, first_id) AS component_id",
            "coalesce(first.text_key = text_key, true) AS is_first",
            "if(n_shingles = 0, 0, copies - 1 + coalesce(links, 0)) AS n_links",
        )
    )


def _build_profiles(
    docs: DataFrame, exchange: Exchange, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each distinct text's shingle count and its ``shared`` shingles, sorted rarest first.

    ``shared`` is empty if there are too few for a match. Its first ``n_rarest`` shingles are the text's prefix, and
    the prefixes of any two similar texts overlap.
    """
    bits = exchange.fingerprint_bits(_SPARE_BITS)

    def count_fingerprints(block: pa.Table) -> pa.Table:
        shingle_sets = _ShingleSets(block, shingle_words, bits)
        return exchange.tally(
            block, 0, shingle_sets.fingerprints, shingle_sets.counts, bits
        )

    def build_block_profiles(block: pa.Table, replies: pa.Table) -> pa.Table:
        with memory.borrowed():
            return _ShingleSets(block, shingle_words, bits).profiles(
                key_counts.get_other_block_counts(replies, 0), threshold
            )

    texts = memory.limit_arrow_batch_size(docs.select(_text_key(), corpus.text()))
    blocks = exchange.in_blocks(
        texts.mapInArrow(_deduplicate_texts, texts.schema), "text_key"
    )
    replies = key_counts.compute_replies(
        key_counts.compute_partial_counts(blocks, count_fingerprints)
    )
    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(build_block_profiles, _PROFILE_SCHEMA)
    )


def _deduplicate_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate by ``text_key``. Run before a shuffle, this reduces any number of copies to one row per task."""
    seen = set()
    for batch in batches:
        new_rows = {
            key: row_index
            for row_index, key in enumerate(batch["text_key"].to_pylist())
            if key not in seen
        }
        seen.update(new_rows)
        yield batch.take(np.fromiter(new_rows.values(), np.int64))


def _hash_shingles(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every shingle, including duplicates."""
    word_counts, word_hashes = _hash_words(texts)
    text_indices = owners(word_counts)
    shingle_lengths = np.minimum(word_counts, shingle_words).astype(np.int32)[
        text_indices
    ]
    shingles = np.empty(len(word_hashes), np.uint64)
    for length, hashes in enumerate(iter_ngram_hashes(word_hashes, shingle_words), 1):
        np.copyto(shingles, hashes, where=shingle_lengths == length)
    is_complete = concat_ranges(1, word_counts) >= shingle_lengths
    return text_indices[is_complete], shingles[is_complete]


def _hash_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count of each text and the hashes of all lowercased words."""
    words = Words(texts)
    word_ids, vocabulary = words.numbered(LOWERCASE_TABLE)
    return words.counts, hash_words(vocabulary)[word_ids]


class _ShingleSets:
    """The shingle sets of a block's deduplicated texts, sorted by text and hash, with counts per fingerprint."""

    def __init__(self, block: pa.Table, shingle_words: int, bits: int):
        self.block = pa.Table.from_batches(_deduplicate_texts(block.to_batches()))
        text_indices, shingles = _hash_shingles(self.block["text"], shingle_words)
        self.hashes, shingles = np.unique(shingles, return_inverse=True)
        pairs = np.sort(text_indices.astype(np.int64) << 32 | shingles)
        pairs = pairs[is_run_start(pairs)]
        self.texts = pairs >> 32
        self.shingles = pairs & 0xFFFFFFFF

        fingerprints = self.hashes >> np.uint64(64 - bits)
        is_new = is_run_start(fingerprints)
        self.fingerprints, self.fingerprint_numbers = (
            fingerprints[is_new],
            (np.cumsum(is_new) - 1)[self.shingles],
        )
        self.counts = np.bincount(self.fingerprint_numbers)

    def profiles(self, other_block_counts: np.ndarray, threshold: Fraction) -> pa.Table:
        doc_frequencies = (self.counts + other_block_counts)[self.fingerprint_numbers]
        set_sizes = np.bincount(self.texts, minlength=len(self.block))
        shared_counts = np.bincount(
            self.texts[doc_frequencies > 1], minlength=len(self.block)
        )
        prefix_lengths = shared_counts - min_overlap(set_sizes, threshold) + 1
        shared_counts[prefix_lengths < 1] = 0
        shared_indices = np.flatnonzero(
            (doc_frequencies > 1) & (shared_counts > 0)[self.texts]
        )
        shared_indices = shared_indices[
            np.lexsort((doc_frequencies[shared_indices], self.texts[shared_indices]))
        ]
        columns = {
            "text_key": self.block["text_key"],
            "n_shingles": set_sizes,
            "n_shared": shared_counts,
            "n_rarest": prefix_lengths,
            "shared": to_list_column(
                self.hashes[self.shingles[shared_indices]].view(np.int64),
                lengths_to_bounds(shared_counts),
            ),
        }
        return pa.table(columns)


def _assign_segments(profiles: DataFrame, segment_shingles: int) -> DataFrame:
    """Return the ``segment`` and prefix shingles (``rarest``) of each candidate text.

    Texts are partitioned by their minimum shared shingle hash, and skewed keys are split across segments.
    """
    linkable = profiles.filter("n_shared > 0")
    num_segments = (
        linkable.agg(F.sum("n_shared")).first()[0] or 0
    ) // segment_shingles + 1
    keyed_texts = materialize(
        with_columns(
            linkable, anchor="array_min(shared)", rarest="slice(shared, 1, n_rarest)"
        ).drop("shared")
    )
    skewed_keys = aggregate(
        keyed_texts, ["anchor"], parts=f"ceil(sum(n_shared) / {segment_shingles})"
    ).filter("parts > 1")
    salt = "pmod(xxhash64(text_key), coalesce(parts, 1))"
    return corpus.join_lookup(
        keyed_texts, skewed_keys, "anchor", col("text_key"), "left"
    ).selectExpr(
        "text_key",
        "n_shared",
        f"pmod(pmod(anchor, {num_segments}) + {salt}, {num_segments}) AS segment",
        f"pmod(pmod(anchor, {num_segments}) + ({salt} + 1) % coalesce(parts, 1), {num_segments}) AS next_segment",
        "rarest",
    )


def _explode_prefix_shingles(segments: DataFrame) -> DataFrame:
    return segments.selectExpr("* EXCEPT (rarest)", "explode(rarest) AS shingle")


def _route_to_segments(postings: DataFrame, segments: DataFrame) -> DataFrame:
    """Replicate each row to every ``target`` segment that has the row's shingle in some text's prefix."""
    return postings.join(
        _explode_prefix_shingles(segments)
        .selectExpr("shingle", "segment AS target")
        .distinct(),
        "shingle",
    )


def _build_all_pairs_queries(segments: DataFrame) -> DataFrame:
    """Route each text only to its own and later segments, so that each pair is compared once."""
    return _route_to_segments(_explode_prefix_shingles(segments), segments).filter(
        "target >= segment"
    )


def _build_nearby_queries(segments: DataFrame) -> DataFrame:
    return with_columns(segments, target="explode(array(segment, next_segment))")


def _build_cross_group_queries(segments: DataFrame, components: DataFrame) -> DataFrame:
    """Build queries for the texts outside the largest group on each posting list.

    This covers every cross-group pair, because at least one of the two texts is outside the largest group.
    """
    labeled_texts = segments.join(
        components.withColumnRenamed("node", "text_key"), "text_key", "left"
    )
    postings = _explode_prefix_shingles(
        with_columns(labeled_texts, label="xxhash64(coalesce(component, text_key))")
    )
    group_sizes = aggregate(postings, ["shingle", "label"], size="count(*)")
    cross_group_shingles = aggregate(
        group_sizes, ["shingle"], largest="max_by(label, size)", labels="count(*)"
    ).filter("labels > 1")
    minority_postings = corpus.join_lookup(
        postings, cross_group_shingles, "shingle", col("text_key")
    ).filter("label <> largest")
    return _route_to_segments(minority_postings, segments).filter("target <> segment")


def _assign_search_roles(
    queries: DataFrame, segments: DataFrame, segment_shingles: int
) -> DataFrame:
    """Assign texts to searches as query or index rows. A search is one ``batch`` of a ``target`` segment's queries."""
    queries = materialize(queries.select("text_key", "n_shared", "target").distinct())
    batch_counts = broadcast_if_small(
        aggregate(
            queries, ["target"], batches=f"ceil(sum(n_shared) / {2 * segment_shingles})"
        )
    )
    query_rows = queries.join(batch_counts, "target").selectExpr(
        "text_key",
        "target",
        "pmod(xxhash64(text_key, target), batches) AS batch",
        "true AS is_query",
    )
    index_rows = segments.join(batch_counts, expr("segment = target")).selectExpr(
        "text_key",
        "target",
        "explode(sequence(0, batches - 1)) AS batch",
        "false AS is_query",
    )
    return query_rows.unionByName(index_rows)


def _run_searches(
    linkable: DataFrame,
    segments: DataFrame,
    similarity: SimilarityConfig,
    queries: DataFrame,
) -> DataFrame:
    def search_segment(texts: pa.Table) -> pa.Table:
        is_query = texts["is_query"]
        return _build_spanning_forest(
            texts.filter(is_query),
            texts.filter(pc.invert(is_query)).sort_by("text_key"),
            similarity.ratio,
        )

    shingle_sets = linkable.select("text_key", "n_shingles", "copies", "shared")
    search_inputs = shingle_sets.join(
        _assign_search_roles(queries, segments, similarity.segment_shingles), "text_key"
    )
    return stored(
        repartition_by_keys(search_inputs, "target", "batch")
        .groupBy("target", "batch")
        .applyInArrow(search_segment, _FOREST_SCHEMA)
    )


def _build_spanning_forest(
    queries: pa.Table, segment: pa.Table, threshold: Fraction
) -> pa.Table:
    """For each text matched in this search, return its number of matching documents and an edge to a text in its tree."""
    index = InvertedIndex(
        *flatten_lists(segment["shared"]), segment["n_shingles"].to_numpy()
    )
    keys = segment["text_key"].to_pylist()
    copies = segment["copies"].to_numpy()
    key_to_index = {key: i for i, key in enumerate(keys)}
    roots = np.arange(len(keys))
    link_counts = np.zeros(len(keys), np.int64)
    edges = []
    shingles, bounds = flatten_lists(queries["shared"])
    for query, query_shingles in zip(
        queries.drop_columns("shared").to_pylist(), np.split(shingles, bounds[1:-1])
    ):
        matches = index.similar(
            query_shingles,
            query["n_shingles"],
            threshold,
            first=key_to_index.get(query["text_key"], -1) + 1,
        )
        if len(matches):
            link_counts[matches] += query["copies"]
            should_merge = np.zeros(len(keys), bool)
            should_merge[roots[matches]] = True
            roots[should_merge[roots]] = roots[matches[0]]
            edges.append(
                {
                    "node": query["text_key"],
                    "other": keys[matches[0]],
                    "links": copies[matches].sum(),
                }
            )
    edges += [
        {"node": keys[i], "other": keys[roots[i]], "links": link_counts[i]}
        for i in np.flatnonzero(link_counts)
    ]
    return pa.Table.from_pylist(
        edges,
        pa.schema({"node": pa.string(), "other": pa.string(), "links": pa.int64()}),
    )
