"""Score documents with an n-gram language model trained on the same corpus and evaluated as a weighted backoff automaton.

Unigrams use add-one smoothing, with one extra count for out-of-vocabulary words. Higher-order n-grams are smoothed
towards the next lower order with a Dirichlet prior (MacKay and Peto, 1995):

    P(w | h) = (count(h w) + prior * P(w | h without its first word)) / (count(h) + prior)

Each history seen in training is a state, and each observed n-gram is an arc. Any other word follows the state's
failure arc, with weight prior / (count(h) + prior), and backs off to the next shorter history.

The automaton is unpruned and grows with the corpus, so no task loads all of it. Its counts are sharded: each block of
documents fetches the counts for the states and arcs it can reach, and traverses only that subgraph.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from rowtide.llm import corpus, key_counts
from rowtide.llm.arrays import lengths_to_bounds, concat_ranges
from rowtide.llm.key_counts import BLOCK_BYTES, Exchange
from rowtide.llm.words import LOWERCASE_TABLE, Words, iter_ngram_hashes, hash_words

SCORE_SCHEMA = """doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, base_score DOUBLE,
            score DOUBLE"""

_ROOT_STATE = 0
_TOKENS_PER_CHUNK = 128


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    prior: float = 1000.0,
    spare_bits: int = 16,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on documents that aren't ``held_out``, and return ``SCORE_SCHEMA`` plus ``perplexity`` for all documents.

    Tokens are the ASCII-lowercased words followed by an end token. ``score`` is the log10 probability of the text,
    ``base_score`` is the same under the unigram model, and ``n_known`` is the number of its tokens seen in training.

    Words are keyed by 64-bit hashes, and higher-order n-grams by fingerprints whose width grows with the corpus, up to
    64 bits. Fewer than one in ``2 ** spare_bits`` fingerprints collides and shares its count with another n-gram.

    Null or empty text yields only the end token. Rows where ``held_out`` is null are used for training. Duplicate rows
    are counted and scored separately, and ids may be null. If there is no training data, all scores are 0.
    """
    if order < 1 or prior <= 0:
        raise ValueError("order and prior must be positive")
    input_df = docs.select(
        corpus.doc_id(), coalesce(held_out, lit(False)).alias("held_out"), corpus.text()
    )
    exchange = Exchange.sized_for(input_df, "octet_length(text) + 8L", block_bytes)
    key_bits = [64, *[exchange.fingerprint_bits(spare_bits)] * (order - 1)]

    def count_ngrams(block: pa.Table) -> pa.Table:
        by_order = enumerate(_TokenStream(block).grams(key_bits))
        return pa.concat_tables(
            exchange.tally(block, n, ngrams.keys, ngrams.counts, key_bits[n])
            for n, ngrams in by_order
        )

    def compute_scores(block: pa.Table, replies: pa.Table) -> pa.Table:
        return _score_block(block, replies, key_bits, prior)

    blocks = exchange.in_blocks(input_df, "doc_id", "text")
    partial_counts = key_counts.compute_partial_counts(blocks, count_ngrams)
    replies = key_counts.compute_replies(partial_counts).withColumn(
        "unigrams", key_counts.sum_channel_counts(partial_counts, 0).scalar()
    )
    scores = (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(compute_scores, SCORE_SCHEMA)
    )
    return scores.withColumn("perplexity", expr("power(10, -score / n_tokens)"))


@dataclass(frozen=True)
class BackoffAutomaton:
    """Weighted automaton with arcs sorted by label, ``state * words + word``. The root has an arc for every word."""

    order: int
    words: int
    arc_labels: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state, following failure arcs until an arc matches. Return the new states and weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            current_states = states[pending]
            labels = current_states * self.words + words[pending]
            arcs = np.minimum(
                np.searchsorted(self.arc_labels, labels), len(self.arc_labels) - 1
            )
            is_match = self.arc_labels[arcs] == labels
            weights[pending] += np.where(
                is_match, self.arc_weights[arcs], self.failure_weights[current_states]
            )
            states[pending] = np.where(
                is_match, self.arc_targets[arcs], self.failure_targets[current_states]
            )
            pending = pending[~is_match]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the left-to-right log10 probability of each token in a sequence of complete documents.

        A state depends only on the last ``order - 1`` tokens, so traversal is vectorized across chunks, each starting
        that many tokens early to recover its context.
        """
        chunk_starts = np.arange(0, len(tokens), _TOKENS_PER_CHUNK)
        states = np.full(len(chunk_starts), _ROOT_STATE)
        weights = []
        for offset in range(1 - self.order, _TOKENS_PER_CHUNK):
            states, weight = self.step(
                states, tokens.take(chunk_starts + offset, mode="wrap")
            )
            weights.append(weight)
        return np.stack(weights[self.order - 1 :], axis=1).ravel()[: len(tokens)]


class _NGrams(NamedTuple):
    """The distinct n-grams of one order in a block, with their keys and counts.

    ``ending_at`` maps each token position to the index of the n-gram that ends there. ``ends`` maps each n-gram to one
    position where it ends.
    """

    keys: np.ndarray
    ending_at: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class _TokenStream:
    """A block's documents as one circular token array. Each end token is also the next document's start marker."""

    def __init__(self, block: pa.Table):
        words = Words(block["text"])
        word_ids, vocabulary = words.numbered(LOWERCASE_TABLE)
        self.end = len(vocabulary)
        self.hashes = hash_words(pa.concat_arrays([vocabulary, pa.array([b""])]))
        self.tokens = np.insert(word_ids, words.bounds[1:], self.end)
        self.lengths = words.counts + 1
        self.trains = np.repeat(~block["held_out"].to_numpy(), self.lengths)

    def grams(self, key_bits: list[int]) -> Iterator[_NGrams]:
        positions = concat_ranges(0, self.lengths)
        for history_length, hashes in enumerate(
            iter_ngram_hashes(self.hashes[self.tokens], len(key_bits))
        ):
            within_document = np.flatnonzero(positions + 1 >= history_length)
            keys, ngram_ids = np.unique(
                hashes[within_document] >> np.uint64(64 - key_bits[history_length]),
                return_inverse=True,
            )
            ending_at = np.zeros(len(hashes), np.int32)
            ends = np.empty(len(keys), np.int32)
            ending_at[within_document], ends[ngram_ids] = ngram_ids, within_document
            yield _NGrams(
                keys,
                ending_at,
                ends,
                np.bincount(
                    ngram_ids[self.trains[within_document]], minlength=len(keys)
                ),
            )

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_bounds(self.lengths)[:-1])


def _score_block(
    block: pa.Table, replies: pa.Table, key_bits: list[int], prior: float
) -> pa.Table:
    stream = _TokenStream(block)
    ngrams_by_order = [
        local_ngrams._replace(
            keys=None,
            counts=local_ngrams.counts
            + key_counts.get_other_block_counts(replies, channel),
        )
        for channel, local_ngrams in enumerate(stream.grams(key_bits))
    ]
    unigrams = ngrams_by_order[0]
    totals = replies["unigrams"][0].as_py()
    unigram_probs = (unigrams.counts + 1) / (totals["total"] + totals["keys"] + 1)
    scores = {
        "doc_id": block["doc_id"],
        "held_out": block["held_out"],
        "n_tokens": stream.lengths,
        "n_known": stream.per_document(np.sign(unigrams.counts)[unigrams.ending_at]),
        "train_tokens": np.full(len(block), totals["total"]),
        "base_score": stream.per_document(np.log10(unigram_probs)[unigrams.ending_at]),
        "score": stream.per_document(
            _build_automaton(stream, ngrams_by_order, unigram_probs, prior).traverse(
                stream.tokens
            )
        ),
    }
    return pa.table(scores)


def _build_automaton(
    stream: _TokenStream,
    ngrams_by_order: list[_NGrams],
    unigram_probs: np.ndarray,
    prior: float,
) -> BackoffAutomaton:
    """Build the states and arcs for a block's n-grams from their corpus-wide counts, lowest order first."""
    arcs = []
    failure_arcs = [(np.zeros(1), np.array([_ROOT_STATE]))]
    lower_order = None
    probabilities = unigram_probs
    state_count = 1
    states = targets = np.array([_ROOT_STATE])
    for ngrams in ngrams_by_order:
        words = stream.tokens[ngrams.ends]
        is_seen = ngrams.counts > 0
        histories = suffixes = np.zeros(len(words), np.int32)
        if lower_order:
            histories = lower_order.ending_at[ngrams.ends - 1]
            suffixes = lower_order.ending_at[ngrams.ends]
            probabilities = (ngrams.counts + prior * probabilities[suffixes]) / (
                lower_order.counts[histories] + prior
            )
        labels, targets = (
            states[histories] * len(stream.hashes) + words,
            targets[suffixes],
        )
        if ngrams is not ngrams_by_order[-1]:
            failure_arcs.append(
                (np.log10(prior / (ngrams.counts + prior)), states[suffixes])
            )
            states = state_count + np.arange(len(words))
            state_count = state_count + len(words)
            # Drop the history before an end token so that every document starts in the same state.
            targets = np.where(
                is_seen & ((words != stream.end) | (not lower_order)), states, targets
            )
        is_arc = is_seen | (not lower_order)
        arcs.append(
            (
                labels[is_arc],
                np.log10(probabilities[is_arc]),
                targets[is_arc].astype(np.int32),
            )
        )
        lower_order = ngrams
    sort_indices = np.argsort(np.concatenate([labels for labels, _, _ in arcs]))
    sorted_arcs = (np.concatenate(parts)[sort_indices] for parts in zip(*arcs))
    return BackoffAutomaton(
        len(ngrams_by_order),
        len(stream.hashes),
        *sorted_arcs,
        *map(np.concatenate, zip(*failure_arcs))
    )
