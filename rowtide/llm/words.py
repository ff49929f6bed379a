"""Vectorized word splitting and hashing. A word is a run of bytes other than ASCII whitespace."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from rowtide.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    flatten_bytes,
    owners,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A ``bytes.translate`` table that lowercases ASCII letters only.
LOWERCASE_TABLE = bytes(range(256)).lower()

_WHITESPACE = b" \t\n\v\f\r"
# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words:
    """Word offsets for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words in ``bounds[t]:bounds[t + 1]``.
    With ``marks_apart``, a comma or period after an ASCII letter also starts a new word.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, marks_apart: bool = False):
        self.data, self.text_bounds = flatten_bytes(texts)
        is_word_byte = np.zeros(len(self.data) + 2, bool)
        is_word_byte[1:-1] = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        is_boundary = is_word_byte[:-1] != is_word_byte[1:]
        is_boundary[self.text_bounds] = True
        if marks_apart:
            punct_offsets = np.flatnonzero(
                (self.data == ord(",")) | (self.data == ord("."))
            )
            is_boundary[
                punct_offsets[
                    np.isin(
                        self.data[punct_offsets - 1],
                        list(string.ascii_letters.encode()),
                    )
                ]
            ] = True
        self.starts = np.flatnonzero(is_boundary & is_word_byte[1:])
        self.ends = np.flatnonzero(is_boundary & is_word_byte[:-1])
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return owners(self.counts)

    def line_bounds(self) -> np.ndarray:
        """Return the byte offsets that delimit all lines. Each line includes its trailing newline, if any."""
        return np.union1d(np.flatnonzero(self.data == ord("\n")) + 1, self.text_bounds)

    def column(self, translation_table: bytes | None = None) -> pa.Array:
        """Return the words as a binary column, with their bytes mapped through ``translation_table``."""
        word_bytes = np.frombuffer(
            self.data.tobytes().translate(translation_table, _WHITESPACE), np.uint8
        )
        return to_binary_column(word_bytes, lengths_to_bounds(self.ends - self.starts))

    def numbered(
        self, translation_table: bytes | None = None
    ) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the result of ``column``, returning the indices and the dictionary."""
        encoded = self.column(translation_table).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    values = vocabulary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one word."""
    mixed = prefix_hashes * _HASH_MULTIPLIERS[0] + word_hashes
    mixed ^= mixed >> np.uint64(31)
    mixed *= _HASH_MULTIPLIERS[1]
    return mixed


def iter_ngram_hashes(word_hashes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """For n from 1 to ``max_n``, yield the hashes of the n-grams ending at each word, wrapping around at the start."""
    ngram_hashes = word_hashes
    yield ngram_hashes
    for _ in range(max_n - 1):
        ngram_hashes = extend_hashes(np.roll(ngram_hashes, 1), word_hashes)
        yield ngram_hashes
