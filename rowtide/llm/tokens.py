"""Tokenize text using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from rowtide.llm import corpus, memory
from rowtide.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    flatten_bytes,
    concat_ranges,
    slice_batches,
)
from rowtide.llm.words import LOWERCASE_TABLE, Words

_TEXT_BYTES_PER_SLICE = 4 << 20
_WORDS_PER_CALL = 128
_MAX_CACHED_WORDS = 1_000_000
_PROBE_TEXT = " It's 42,  OR\t(so)\n\nthey, - Say.No. "
_WORD_SEPARATOR = " ~ "


class Vocabulary:
    """A tokenizer definition and its end-of-document id. The file is read on the driver and serialized with the tasks.

    Relative paths are resolved against ``TOKENIZER_DIR``. With ``plain_specials``, special tokens that appear in the
    input are encoded as ordinary text.
    """

    def __init__(self, path: str, end_id: int, plain_specials: bool = False):
        self.definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        self.end_id = end_id
        self.plain_specials = plain_specials
        max_id = max(end_id, *self.tokenizer().get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.plain_specials
        return tokenizer


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with ``doc_tokens`` (the token count) and ``ids`` (token ids packed as ``vocabulary.dtype``).

    The end-of-document id is appended to every document, so null or empty text produces only that id.
    """
    rows = corpus.wrapped(docs, text=corpus.text()).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    schema = StructType(
        [
            rows.schema["row"],
            StructField("doc_tokens", LongType()),
            StructField("ids", BinaryType()),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with memory.borrowed():
            yield from _encode_batches(batches, vocabulary)

    return corpus.restore_input_columns(
        memory.limit_arrow_batch_size(rows).mapInArrow(encode, schema),
        "doc_tokens",
        "ids",
    ).drop("text")


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(vocabulary)
    for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_SLICE):
        ids, bounds = encoder.encode(batch["text"])
        ids = np.insert(ids, bounds[1:], vocabulary.end_id)
        bounds = bounds + np.arange(len(bounds))
        yield pa.record_batch(
            {
                "row": batch["row"],
                "doc_tokens": np.diff(bounds),
                "ids": to_binary_column(ids, bounds),
            }
        )


class _Encoder:
    """Per-task tokenizer wrapper. If the tokenizer discards whitespace, text is encoded word by word using a cache."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark allocates one core per task, but the library would otherwise start a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = vocabulary.tokenizer()
        self.dtype = vocabulary.dtype
        self.divider = self._ids(_WORD_SEPARATOR)
        self.by_word = (
            len(self.divider) == 1
            and self._ids(_PROBE_TEXT)
            == self._encode_each(_PROBE_TEXT.split())[0].tolist()
        )
        self.specials = [
            token.content.lower().encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.ignores_case = self._ids(_PROBE_TEXT) == self._ids(_PROBE_TEXT.lower())
        self.splits_marks = self._ids(_PROBE_TEXT) == self._ids(
            _PROBE_TEXT.replace(",", " ,").replace(".", " .")
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.by_word:
            ids, lengths = self._encode_each(texts.to_pylist())
            return ids, lengths_to_bounds(lengths)
        # Special tokens are matched before the tokenizer splits or lowercases the text.
        lowercased = flatten_bytes(texts)[0].tobytes().lower()
        has_no_specials = not any(special in lowercased for special in self.specials)
        words = Words(texts, marks_apart=has_no_specials and self.splits_marks)
        word_indices, distinct_words = words.numbered(
            LOWERCASE_TABLE if has_no_specials and self.ignores_case else None
        )
        cache_indices = self._remember(distinct_words)
        starts = lengths_to_bounds(self.lengths)[cache_indices][word_indices]
        lengths = self.lengths[cache_indices][word_indices]
        return (
            self.ids[concat_ranges(starts, lengths)],
            lengths_to_bounds(lengths)[words.bounds],
        )

    def _forget(self) -> None:
        self.words, self.ids, self.lengths = (
            pa.array([], pa.binary()),
            np.empty(0, self.dtype),
            np.empty(0, np.int64),
        )

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, then return each word's cache index."""
        if len(self.words) > _MAX_CACHED_WORDS:
            self._forget()
        # Build the hash table on the slice's words, which are far fewer than the cached words.
        match_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        encoded_chunks = [
            self._encode_words(chunk)
            for chunk in batched(
                new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
            )
        ]
        self.words = pa.concat_arrays([self.words, new_words])
        self.ids, self.lengths = map(
            np.concatenate, zip((self.ids, self.lengths), *encoded_chunks)
        )
        return cache_indices

    def _encode_words(self, words: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one delimited string for speed, or individually if any word contains the separator."""
        texts = [word.decode(errors="replace") for word in words]
        ids = np.array(self._ids(_WORD_SEPARATOR.join([*texts, ""])), self.dtype)
        ends = np.flatnonzero(ids == self.divider[0])
        if len(ends) != len(words):
            return self._encode_each(texts)
        return ids[ids != self.divider[0]], np.diff(ends, prepend=-1) - 1

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text) for text in texts]
        return np.fromiter(chain.from_iterable(encoded), self.dtype), np.fromiter(
            map(len, encoded), np.int64
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
