"""Batched inference for linear-chain conditional random fields (Lafferty, McCallum and Pereira, 2001).

Emission scores have shape (labels, tokens). ``transitions[a, b]`` is the score of label b following label a, and an
extra final row holds the scores for the first label of a sequence.
"""

from itertools import pairwise

import numpy as np

from rowtide.llm.arrays import lengths_to_bounds, owners, concat_ranges


class PackedSequences:
    """Token sequences packed in time-major order: all first tokens, then all second tokens, longest sequence first.

    The sequences active at each time step are a prefix of those at the previous step, so no padding is needed.
    ``tokens`` maps each packed position to its token index in the concatenated sequences.
    """

    def __init__(self, lengths: np.ndarray):
        sorted_indices = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        sequence_ids = sorted_indices[concat_ranges(0, batch_sizes)]
        self.steps = owners(batch_sizes)
        self.tokens = lengths_to_bounds(lengths)[sequence_ids] + self.steps
        self.lengths = lengths[sequence_ids]
        bounds = lengths_to_bounds(batch_sizes).tolist()
        self.firsts = slice(0, batch_sizes[:1].sum())
        # (previous tokens, current tokens) as slices of packed positions, for each time step after the first.
        self.links = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, (start, end) in zip(bounds, pairwise(bounds[1:]))
        ]

    def neighbours(
        self, values: np.ndarray, offset: int, fill_value: int
    ) -> np.ndarray:
        """Return the value ``offset`` steps ahead of each packed position, or ``fill_value`` outside its sequence."""
        in_bounds = (self.steps + offset >= 0) & (self.steps + offset < self.lengths)
        return np.where(
            in_bounds, values.take(self.tokens + offset, mode="clip"), fill_value
        )


def viterbi(
    sequences: PackedSequences, emissions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring path of each sequence and return its labels in packed order."""
    transition_scores = transitions[:-1]
    best_scores = emissions.copy()
    best_scores[:, sequences.firsts] += transitions[-1][:, None]
    for prev, curr in sequences.links:
        best_scores[:, curr] += (
            best_scores[:, None, prev] + transition_scores[:, :, None]
        ).max(axis=0)
    labels = np.empty(best_scores.shape[1], np.int64)
    is_last = sequences.steps == sequences.lengths - 1
    labels[is_last] = best_scores[:, is_last].argmax(axis=0)
    for prev, curr in reversed(sequences.links):
        labels[prev] = (
            best_scores[:, prev] + transition_scores[:, labels[curr]]
        ).argmax(axis=0)
    return labels


def log_likelihood_gradients(
    sequences: PackedSequences,
    emissions: np.ndarray,
    transitions: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-likelihood gradients: observed counts minus the expected counts from forward-backward."""
    exp_transitions = np.exp(transitions[:-1])
    potentials = np.exp(emissions - emissions.max(axis=0))
    potentials[:, sequences.firsts] *= np.exp(transitions[-1])[:, None]
    forward = potentials / potentials.sum(axis=0)
    for prev, curr in sequences.links:
        incoming = exp_transitions.T @ forward[:, prev]
        potentials[:, curr] /= (incoming * potentials[:, curr]).sum(axis=0)
        forward[:, curr] = incoming * potentials[:, curr]

    backward = np.ones_like(forward)
    transition_grad = np.zeros_like(transitions)
    for prev, curr in reversed(sequences.links):
        weighted_backward = potentials[:, curr] * backward[:, curr]
        backward[:, prev] = exp_transitions @ weighted_backward
        transition_grad[:-1] -= exp_transitions * (
            forward[:, prev] @ weighted_backward.T
        )
        np.add.at(transition_grad, (labels[prev], labels[curr]), 1)
    emission_grad = -forward * backward
    emission_grad[labels, np.arange(len(labels))] += 1
    transition_grad[-1] = emission_grad[:, sequences.firsts].sum(axis=1)
    return emission_grad, transition_grad
