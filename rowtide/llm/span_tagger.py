"""A linear-chain conditional random field (CRF) that tags spans using word shapes. Each line of text is one sequence.

A word's shape maps letters to ``a``, capitals to ``A`` and digits to ``0``. Even a large batch has few distinct shapes,
so features are computed once per shape and looked up for each word and its neighbours. The only lexical features are
*cue* words that are frequent in the training data, such as titles and setting names.
"""

import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide.llm import crf
from rowtide.llm.words import LOWERCASE_TABLE, Words

_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_LETTERS = string.ascii_lowercase.encode() + bytes(range(0x80, 0x100))
_WORD_SHAPE_TABLE = bytes.maketrans(
    _LETTERS + string.ascii_uppercase.encode() + string.digits.encode(),
    b"a" * len(_LETTERS) + b"A" * 26 + b"0" * 10,
)
_PUNCTUATION_BYTES = string.punctuation.encode()
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1+")
_LEAST_CUE_COUNT, _MOST_CUES = 4, 2000
_FORBIDDEN_TRANSITION_SCORE = -1e4


class Span(NamedTuple):
    """A labelled range of code points, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_shape_features(shape: str) -> list[str]:
    stripped = shape.strip(string.punctuation)
    short_shape = _REPEATED_CHAR_PATTERN.sub(r"\1", stripped)
    features = ["word", f"outline {(short_shape or shape)[:9]}"]
    features += [f"opens {char}" for char in "(+\"'" if shape.startswith(char)]
    features += [
        f"closes {char}"
        for char in ".,:)"
        if shape[len(shape.rstrip(string.punctuation)) :].startswith(char)
    ]
    features += [f"holds {char}" for char in "@.-_/=:,[" if char in stripped]
    if "0" in stripped:
        has_letters = "a" in stripped.lower()
        features += (
            f"length {len(stripped).bit_length()} {has_letters}",
            f"runs {len(short_shape).bit_length()} {has_letters}",
        )
        features += (
            []
            if has_letters
            else [f"shape {stripped[:21]}", f"digits {min(stripped.count('0'), 21)}"]
        )
    return features


class _LineSequences:
    """The lines of a batch of texts as CRF sequences.

    Words with the same shape and cue share a *type*. The last type is padding for positions beyond a line boundary.
    """

    def __init__(self, texts: pa.Array, cues: Sequence[bytes]):
        self.words = words = Words(texts)
        self.chains = crf.PackedSequences(
            np.diff(np.searchsorted(words.starts, words.line_bounds()))
        )
        shape_ids, shapes = words.numbered(_WORD_SHAPE_TABLE)
        cue_ids = pc.index_in(
            words.column(LOWERCASE_TABLE), pa.array(cues, pa.binary())
        ).fill_null(len(cues))
        types = pa.array(
            shape_ids.astype(np.int64) * (len(cues) + 1) + cue_ids.to_numpy()
        ).dictionary_encode()
        shape_features = [
            extract_shape_features(shape.decode()) for shape in shapes.to_pylist()
        ]
        cue_features = [[f"cue {cue!r}"] for cue in cues] + [[]]
        shape_cue_pairs = (
            divmod(code, len(cues) + 1) for code in types.dictionary.to_pylist()
        )
        self.features = [
            shape_features[shape_id] + cue_features[cue_id]
            for shape_id, cue_id in shape_cue_pairs
        ] + [["edge"]]
        padding_type = len(self.features) - 1
        self.types = [
            self.chains.neighbours(types.indices.to_numpy(), offset, padding_type)
            for offset in _CONTEXT_OFFSETS
        ]

    def design(self, feature_ids: dict[str, int]) -> np.ndarray:
        """Build the design matrix of shape (features, types), with 1 where the type has the feature."""
        matrix = np.zeros((len(feature_ids), len(self.features)), np.float32)
        for column, features in enumerate(self.features):
            matrix[
                [
                    feature_ids[feature]
                    for feature in features
                    if feature in feature_ids
                ],
                column,
            ] = 1
        return matrix

    def emissions(self, weights: np.ndarray, design_matrix: np.ndarray) -> np.ndarray:
        scores = np.zeros((weights.shape[1], len(self.words)), weights.dtype)
        for offset_scores, types in zip(weights @ design_matrix, self.types):
            for label_scores, type_scores in zip(scores, offset_scores):
                label_scores += type_scores.take(types)
        return scores


@dataclass(frozen=True)
class SpanTagger:
    """A CRF tagger with BIO labels: 0 is outside any span, ``2k + 1`` begins a ``kinds[k]`` span, ``2k + 2`` continues it."""

    kinds: tuple[str, ...]
    cues: tuple[bytes, ...]
    feature_numbers: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        spans: Sequence[Sequence[Span]],
        epochs: int = 60,
        l2_penalty: float = 0.1,
    ) -> "SpanTagger":
        """Train with Adam, maximising the spans' log-likelihood minus ``l2_penalty`` times half the squared weights."""
        kinds = tuple(
            sorted({span.kind for text_spans in spans for span in text_spans})
        )
        text_array = pa.array(texts, pa.string())
        word_counts = Counter(
            word
            for word in Words(text_array).column(LOWERCASE_TABLE).to_pylist()
            if not re.search(rb"\d", word)
        )
        cues = tuple(
            word
            for word, count in word_counts.most_common(_MOST_CUES)
            if count >= _LEAST_CUE_COUNT
        )
        lines = _LineSequences(text_array, cues)
        feature_ids = {
            feature: n for n, feature in enumerate(sorted(set().union(*lines.features)))
        }
        design_matrix = lines.design(feature_ids)
        labels = _spans_to_labels(lines.words, texts, spans, kinds)[lines.chains.tokens]
        transition_mask = _build_forbidden_transitions(len(kinds))
        parameters = np.zeros(
            (len(_CONTEXT_OFFSETS), 2 * len(kinds) + 1, len(feature_ids))
        ), np.zeros_like(transition_mask)
        adam_moments = [np.zeros((2, *param.shape)) for param in parameters]
        weights, transitions = parameters
        for step in range(1, epochs + 1):
            emission_grad, transition_grad = crf.log_likelihood_gradients(
                lines.chains,
                lines.emissions(weights, design_matrix),
                transitions + transition_mask,
                labels,
            )
            type_grad = [
                [
                    np.bincount(types, label_grad, design_matrix.shape[1])
                    for label_grad in emission_grad
                ]
                for types in lines.types
            ]
            for param, grad, (first_moment, second_moment) in zip(
                parameters, (type_grad @ design_matrix.T, transition_grad), adam_moments
            ):
                grad = grad - l2_penalty * param
                first_moment += 0.2 * (grad - first_moment)
                second_moment += 0.1 * (grad**2 - second_moment)
                learning_rate = 0.3 * (1 - step / (epochs + 1))
                param += (
                    learning_rate
                    * first_moment
                    / (1 - 0.8**step)
                    / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-3)
                )
        return cls(
            kinds,
            cues,
            feature_ids,
            weights.astype(np.float32),
            (transitions + transition_mask).astype(np.float32),
        )

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans in order, with surrounding punctuation trimmed."""
        lines = _LineSequences(texts, self.cues)
        words = lines.words
        labels = np.empty(len(lines.words), np.int64)
        emissions = lines.emissions(self.weights, lines.design(self.feature_numbers))
        labels[lines.chains.tokens] = crf.viterbi(
            lines.chains, emissions, self.transitions
        )
        continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
        spans = [[] for _ in range(len(texts))]
        for first_word, last_word in _iter_label_spans(labels):
            text_index = np.searchsorted(words.bounds, first_word, "right") - 1
            byte_offsets = np.array(
                [
                    words.text_bounds[text_index],
                    *_trim_span(
                        words.data, words.starts[first_word], words.ends[last_word]
                    ),
                ]
            )
            text_start, start, end = (
                byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            ).tolist()
            if start < end:
                spans[text_index].append(
                    Span(
                        self.kinds[labels[first_word] // 2],
                        start - text_start,
                        end - text_start,
                    )
                )
        return spans


def _spans_to_labels(
    words: Words,
    texts: Sequence[str],
    spans: Sequence[Sequence[Span]],
    kinds: tuple[str, ...],
) -> np.ndarray:
    """Convert spans to per-word BIO labels. A word belongs to any span it overlaps, and a span restarts on each line."""
    labels = np.zeros(len(words) + 1, np.int64)
    for text_start, text, text_spans in zip(words.text_bounds, texts, spans):
        for span in text_spans:
            start, end = (
                text_start + len(text[:offset].encode())
                for offset in (span.start, span.end)
            )
            span_labels = labels[
                np.searchsorted(words.ends, start, "right") : np.searchsorted(
                    words.starts, end
                )
            ]
            span_labels[:] = 2 * kinds.index(span.kind) + 2
            span_labels[:1] -= 1
    must_begin = (labels + 1) // 2 != (np.roll(labels, 1) + 1) // 2
    must_begin[np.searchsorted(words.starts, words.line_bounds())] = True
    return (labels - (must_begin & (labels > 0) & (labels % 2 == 0)))[:-1]


def _build_forbidden_transitions(kind_count: int) -> np.ndarray:
    """Build a transition mask that allows an inside label only after a begin or inside label of the same kind."""
    scores = np.zeros((2 * kind_count + 2, 2 * kind_count + 1))
    for inside_label in range(2, 2 * kind_count + 1, 2):
        scores[:, inside_label] = _FORBIDDEN_TRANSITION_SCORE
        scores[inside_label - 1 : inside_label + 1, inside_label] = 0
    return scores


def _iter_label_spans(labels: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the first and last word index of each span."""
    tagged_indices = np.flatnonzero(labels)
    is_begin = labels[tagged_indices] % 2 == 1
    return zip(tagged_indices[is_begin], tagged_indices[np.roll(is_begin, -1)])


def _trim_span(data: np.ndarray, start: int, end: int) -> tuple[int, int]:
    """Trim punctuation from a span's byte range, keeping a leading plus sign or a parenthesis that closes within it."""
    right_stripped = data[start:end].tobytes().rstrip(_PUNCTUATION_BYTES)
    stripped = right_stripped.lstrip(_PUNCTUATION_BYTES)
    prefix = right_stripped[: len(right_stripped) - len(stripped)]
    keep_prefix_char = prefix.endswith(b"+") or (
        prefix.endswith(b"(") and b")" in stripped
    )
    return start + len(prefix) - keep_prefix_char, start + len(right_stripped)
