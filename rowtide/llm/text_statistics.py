"""Vectorised text statistics for quality filtering."""

import string

import numpy as np
import pyarrow as pa

from rowtide.llm.arrays import to_binary_column, is_run_start, concat_ranges
from rowtide.llm.words import Words, extend_hashes, iter_ngram_hashes

# word_chars: code points in words. n_lines: lines containing a word. n_dup_lines: lines that duplicate an earlier one.
# n_repeat_words: words in an n-gram that occurs more than once in the text. n_echoes: words equal to the previous word.
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_marks",
    "n_capitals",
    "n_digits",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
)
WINDOW_WORDS = 8

_SYMBOLS = b"#*$%&|<>"
_BYTE_CLASSES = {
    "n_symbols": _SYMBOLS,
    "n_marks": string.punctuation.encode().translate(None, _SYMBOLS),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "continuation_bytes": bytes(range(0x80, 0xC0)),
}
_BYTE_CLASS_LOOKUP = bytes(
    sum(
        class_id
        for class_id, members in enumerate(_BYTE_CLASSES.values(), 1)
        if byte in members
    )
    for byte in range(256)
)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` of each text."""
    words = Words(texts)
    class_ids = np.frombuffer(
        words.data.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8
    )
    counts = {
        name: _count_flags_per_text(class_ids == class_id, words.text_bounds)
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    }
    word_bytes = np.bincount(
        words.texts(), words.ends - words.starts, len(texts)
    ).astype(np.int64)
    # Seed the hashes with the text index so that identical words match only within the same text.
    word_hashes = extend_hashes(
        words.texts().astype(np.uint64) + np.uint64(1),
        words.numbered()[0].astype(np.uint64),
    )
    counts["n_lines"], counts["n_dup_lines"] = _count_lines(words)
    counts |= {
        "n_words": words.counts,
        "word_chars": word_bytes - counts["continuation_bytes"],
        "n_repeat_words": _count_flags_per_text(
            _flag_repeated_ngrams(words, word_hashes), words.bounds
        ),
        "n_echoes": _count_flags_per_text(~is_run_start(word_hashes), words.bounds),
    }
    return {name: counts[name] for name in STATISTICS}


def _count_flags_per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    bounds = words.line_bounds()
    is_newline = words.data == ord("\n")
    lines = to_binary_column(
        words.data[~is_newline],
        bounds - np.searchsorted(np.flatnonzero(is_newline), bounds),
    )
    text_indices = np.searchsorted(words.text_bounds, bounds[:-1], "right") - 1
    has_word = np.diff(np.searchsorted(words.starts, bounds)) > 0
    line_keys = np.sort(
        (text_indices << 32 | lines.dictionary_encode().indices.to_numpy())[has_word]
    )
    return tuple(
        np.bincount(keys >> 32, minlength=len(words.counts))
        for keys in (line_keys, line_keys[~is_run_start(line_keys)])
    )


def _flag_repeated_ngrams(words: Words, word_hashes: np.ndarray) -> np.ndarray:
    *_, ngram_hashes = iter_ngram_hashes(word_hashes, WINDOW_WORDS)
    ngram_ends = np.flatnonzero(concat_ranges(1, words.counts) >= WINDOW_WORDS)
    ngram_ends = ngram_ends[np.argsort(ngram_hashes[ngram_ends])]
    is_duplicate = ~is_run_start(ngram_hashes[ngram_ends])
    repeated_ends = ngram_ends[is_duplicate | np.roll(is_duplicate, -1)]
    in_repeated_ngram = np.zeros(len(words), bool)
    for offset in range(WINDOW_WORDS):
        in_repeated_ngram[repeated_ends - offset] = True
    return in_repeated_ngram
