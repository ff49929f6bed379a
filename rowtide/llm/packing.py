"""Pack documents into training windows that each contain the sources in their target proportions.

Each source is a queue of tokens, formed by concatenating its documents in a seeded random order. Deficit round-robin
(Shreedhar and Varghese, 1995) visits the queues in turn. Each visit credits the queue with its share of a window and
dequeues as many token packets as the credit covers. The unused credit, or deficit, carries over to the next visit.

A queue's cumulative credit and deficit after any number of cycles can be computed from the queue totals alone. Each
task therefore produces exactly what a sequential packer would, without coordinating with other tasks.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, desc, lit, rpad, when

from rowtide.frames import aggregate
from rowtide.functions.sql import over
from rowtide.llm import corpus
from rowtide.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    flatten_bytes,
    is_run_start,
    owners,
    concat_ranges,
    slice_batches,
)
from rowtide.llm.tokens import Vocabulary, tokenize
from rowtide.operators.ordered import with_running_total
from rowtide.sinks.scratch import stored

PIECE_SCHEMA = """doc_id BIGINT, copy INT, source STRING, doc_tokens BIGINT, start BIGINT, length BIGINT, sequence_id BIGINT,
            offset BIGINT, ids BINARY"""

_ID_BYTES_PER_SLICE = 2 << 20
# Prevents floating-point error from rounding down a credit that exactly covers a packet.
_ROUNDING_TOLERANCE = 1e-6


class DeficitRoundRobin:
    """Schedule for queues with known ``totals``. Each cycle splits ``cycle_tokens`` of credit among non-empty queues."""

    def __init__(
        self,
        totals: np.ndarray,
        weights: np.ndarray,
        cycle_tokens: int,
        packet_tokens: int,
    ):
        self.totals = totals
        self.weights = weights
        self.cycle_tokens = cycle_tokens
        self.packet_tokens = packet_tokens
        # The credit per unit weight at which each queue is exhausted, and the total credit issued at that point.
        self._levels = np.append(0.0, np.sort(totals / weights))
        self._credits = np.minimum(totals, self._levels[:, None] * weights).sum(axis=1)

    def sent(self, queues: np.ndarray, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has sent after ``cycles`` cycles: its credit minus its deficit."""
        total_credit = cycles * self.cycle_tokens
        credit = (
            self.weights[queues] * np.interp(total_credit, self._credits, self._levels)
            + _ROUNDING_TOLERANCE
        )
        is_exhausted = (credit >= self.totals[queues]) | (
            total_credit >= self.totals.sum()
        )
        deficit = credit.astype(np.int64) % self.packet_tokens
        return np.where(
            is_exhausted, self.totals[queues], credit.astype(np.int64) - deficit
        )

    def cycle_of(self, queues: np.ndarray, queue_offsets: np.ndarray) -> np.ndarray:
        """Return the zero-based cycle in which the token at each queue offset is sent."""
        packet_ends = np.minimum(
            (queue_offsets // self.packet_tokens + 1) * self.packet_tokens,
            self.totals[queues],
        )
        required_credit = np.interp(
            packet_ends / self.weights[queues], self._levels, self._credits
        )
        cycles = (required_credit / self.cycle_tokens).astype(np.int64)
        while True:
            correction = (self.sent(queues, cycles + 1) <= queue_offsets).astype(
                np.int64
            ) - (self.sent(queues, cycles) > queue_offsets)
            if not correction.any():
                return cycles
            cycles += correction

    def position_of(
        self, queues: np.ndarray, queue_offsets: np.ndarray, cycles: np.ndarray
    ) -> np.ndarray:
        """Return each token's output position: the number of tokens sent before it across all queues."""
        positions = queue_offsets.copy()
        for other_queue in np.arange(len(self.totals)):
            positions += np.where(
                queues == other_queue,
                0,
                self.sent(other_queue, cycles + (other_queue < queues)),
            )
        return positions


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    windows_per_cycle: int = 1,
    packet_tokens: int = 16,
    max_queues: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces (``PIECE_SCHEMA``) that fill windows without gaps. Only the last window may be short.

    A piece is ``length`` token ids beginning at ``start`` in its document, placed at ``offset`` in window
    ``sequence_id``. ``ids`` stores them as little-endian unsigned 32-bit integers.

    ``weights`` sets the source proportions. When a source is exhausted, its share is redistributed to the others. By
    default, the ``max_queues`` largest sources are weighted by token count, the only mix that can be sustained to the
    end. Sources without a weight share one extra queue, weighted by their share of the corpus. The proportions hold
    over every ``windows_per_cycle`` windows, to within each queue's deficit of less than ``packet_tokens``. Increase
    ``windows_per_cycle`` to split documents less often.

    Null text is treated as empty and packs as just the end token. Null sources and ids are treated as ordinary values.
    Rows with duplicate ids are all packed, and are distinguished by ``source`` and ``copy``. The result is independent
    of partitioning.
    """
    if min(window, windows_per_cycle, packet_tokens, *(weights or {}).values()) <= 0:
        raise ValueError(
            "window, windows_per_cycle, packet_tokens and all weights must be positive"
        )
    tokenized_df = stored(
        tokenize(
            docs.select(corpus.doc_id(), col("source").cast("string"), "text"),
            vocabulary,
        )
    )
    sources, totals, queue_weights = _plan_queues(tokenized_df, weights, max_queues)
    schedule = DeficitRoundRobin(
        totals, queue_weights, window * windows_per_cycle, packet_tokens
    )
    dtype = vocabulary.dtype

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", _ID_BYTES_PER_SLICE):
            yield _pieces(batch, schedule, window, dtype)

    return _assign_queue_offsets(tokenized_df, _queue_number(sources), seed).mapInArrow(
        split_into_pieces, PIECE_SCHEMA
    )


def build_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per window, with ``n_tokens``, padded ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    grouped_df = aggregate(
        pieces,
        ["sequence_id"],
        n_tokens="sum(length)",
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    concatenated_ids = F.aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _plan_queues(
    tokenized_df: DataFrame, weights: Mapping[str | None, float] | None, max_queues: int
) -> tuple[list[str | None], np.ndarray, np.ndarray]:
    """Return the sources with dedicated queues, and every queue's token total and weight. Any shared queue is last."""
    source_sizes = aggregate(tokenized_df, ["source"], tokens="sum(doc_tokens)")
    total_tokens = tokenized_df.agg(F.sum("doc_tokens")).first()[0] or 0
    if weights:
        source_sizes = source_sizes.filter(_queue_number(list(weights)) < len(weights))
        max_queues = len(weights)
    tokens_by_source = dict(
        source_sizes.orderBy(desc("tokens"), "source").take(max_queues)
    )
    totals = np.array(list(tokens_by_source.values()), np.int64)
    queue_weights = np.array(
        [(weights or tokens_by_source)[source] for source in tokens_by_source], float
    )
    queue_weights *= totals.sum() / (queue_weights.sum() or 1)
    if remaining_tokens := total_tokens - totals.sum():
        totals = np.append(totals, remaining_tokens)
        queue_weights = np.append(queue_weights, remaining_tokens)
    return list(tokens_by_source), totals, queue_weights


def _queue_number(sources: list[str | None]) -> Column:
    cases = (
        when(col("source").eqNullSafe(source), queue_id)
        for queue_id, source in enumerate(sources)
    )
    return coalesce(*cases, lit(len(sources)))


def _assign_queue_offsets(
    tokenized_df: DataFrame, queue: Column, seed: int
) -> DataFrame:
    """Add each document's ``queue`` and the offset of its first token in that queue (``place``)."""
    keyed_df = tokenized_df.withColumns(
        {"queue": queue, "draw": corpus.draw(seed, "doc_id")}
    )
    bucketed_df = keyed_df.withColumn(
        "lane", corpus.lane(corpus.get_bucket_count(tokenized_df))
    )
    ordering = corpus.RANDOM_ORDER.then("doc_id", "source", "ids")
    return with_running_total(
        bucketed_df, ["queue"], ordering, "queued_tokens", "doc_tokens"
    ).selectExpr(
        "doc_id",
        f"row_number() {over(['queue', 'lane', 'draw', 'doc_id'], ['queued_tokens'])} - 1 AS copy",
        "source",
        "doc_tokens",
        "queue",
        "queued_tokens - doc_tokens AS place",
        "ids",
    )


def _pieces(
    docs: pa.RecordBatch, schedule: DeficitRoundRobin, window: int, dtype: np.dtype
) -> pa.RecordBatch:
    """Split documents into pieces at queue visit boundaries, and then at window boundaries."""
    doc_indices, starts, lengths, positions = _split_by_visit(docs, schedule)
    window_counts = (positions + lengths - 1) // window - positions // window + 1
    visit_indices = owners(window_counts)
    window_ids = concat_ranges(positions // window, window_counts)
    piece_starts = np.maximum(positions[visit_indices], window_ids * window)
    piece_ends = np.minimum(
        (positions + lengths)[visit_indices], (window_ids + 1) * window
    )
    token_ids = flatten_bytes(docs["ids"])[0].view(dtype).astype("<u4")
    columns = {
        name: docs[name].take(doc_indices[visit_indices])
        for name in ("doc_id", "copy", "source", "doc_tokens")
    }
    columns |= {
        "start": (starts - positions)[visit_indices] + piece_starts,
        "length": piece_ends - piece_starts,
        "sequence_id": window_ids,
        "offset": piece_starts - window_ids * window,
        "ids": to_binary_column(
            token_ids, lengths_to_bounds(piece_ends - piece_starts)
        ),
    }
    return pa.record_batch(columns)


def _split_by_visit(
    docs: pa.RecordBatch, schedule: DeficitRoundRobin
) -> tuple[np.ndarray, ...]:
    """Split documents by queue visit, returning each span's row index, start in the document, length and output position."""
    queues, doc_offsets, doc_lengths = (
        docs[name].to_numpy() for name in ("queue", "place", "doc_tokens")
    )
    packet_size = schedule.packet_tokens
    packet_counts = (
        (doc_offsets + doc_lengths - 1) // packet_size - doc_offsets // packet_size + 1
    )
    doc_indices = owners(packet_counts)
    queue_offsets = np.maximum(
        concat_ranges(doc_offsets // packet_size, packet_counts) * packet_size,
        doc_offsets[doc_indices],
    )
    cycles = schedule.cycle_of(queues[doc_indices], queue_offsets)
    is_visit_start = is_run_start(doc_indices, cycles)
    doc_indices = doc_indices[is_visit_start]
    queue_offsets = queue_offsets[is_visit_start]
    cycles = cycles[is_visit_start]
    starts = queue_offsets - doc_offsets[doc_indices]
    lengths = np.diff(
        lengths_to_bounds(doc_lengths)[doc_indices] + starts, append=doc_lengths.sum()
    )
    return (
        doc_indices,
        starts,
        lengths,
        schedule.position_of(queues[doc_indices], queue_offsets, cycles),
    )
