"""PII detection and redaction in a single pass over the texts, without a shuffle.

A conditional random field (CRF) tags every word and detects what regexes can't: names, street addresses, secrets, and
mistyped or unusually formatted numbers. Validated regex matches are trusted and always kept alongside the CRF's spans.
"""

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from rowtide.llm import corpus, memory
from rowtide.llm.arrays import slice_batches
from rowtide.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from rowtide.llm.span_tagger import Span, SpanTagger

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)
_TEXT_BYTES_PER_SLICE = 1 << 20


def train_tagger(labelled_df: DataFrame, max_examples: int = 5000) -> SpanTagger:
    """Train a tagger on up to ``max_examples`` rows of ``text`` and ``spans`` (kind, start, end), sampled by hash.

    Null texts and null span arrays are treated as empty, and spans with a null field are skipped. A tagger trained
    without any spans detects nothing.
    """
    rows = (
        labelled_df.select(corpus.text(), "spans")
        .orderBy(xxhash64("text", "spans"))
        .take(max_examples)
    )
    spans = [
        [Span(span.kind, span.start, span.end) for span in row.spans or () if span]
        for row in rows
    ]
    return SpanTagger.fit(
        [row.text for row in rows],
        [[span for span in row_spans if None not in span] for row_spans in spans],
    )


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add or replace a ``spans`` column of PII spans: ``kind``, ``start`` and ``end`` in code points, and ``by_pattern``.

    Spans are sorted by kind, ``PATTERN_KINDS`` first, and then by start. Tagger spans contained in a regex match are
    dropped. A null or empty text has no spans. Each row's result depends only on its own text.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in _scan_texts(texts, tagger)], _SPANS_TYPE)

    return memory.limit_arrow_batch_size(docs).withColumn(
        "spans", find_spans_udf(corpus.text())
    )


def redact(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null texts stay null, no rows are dropped, and other
    columns are unchanged.
    """
    return memory.limit_arrow_batch_size(docs).withColumn(
        "text", when(col("text").isNotNull(), _redact_text(tagger))
    )


def _redact_text(tagger: SpanTagger) -> Column:
    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_mask_spans(text, spans) for text, spans in _scan_texts(texts, tagger)],
            pa.string(),
        )

    return redact_udf(corpus.text())


def _scan_texts(
    texts: pa.Array, tagger: SpanTagger
) -> Iterator[tuple[str, list[tuple]]]:
    kinds = [*PATTERN_KINDS, *tagger.kinds]
    for batch in slice_batches(
        [pa.record_batch({"text": texts})], "text", _TEXT_BYTES_PER_SLICE
    ):
        for text, tagger_spans in zip(
            batch["text"].to_pylist(), tagger.tag(batch["text"])
        ):
            pattern_spans = find_pattern_spans(text)
            spans = [(*span, True) for span in pattern_spans] + [
                (*span, False)
                for span in _drop_contained_spans(tagger_spans, pattern_spans)
            ]
            yield text, sorted(
                spans, key=lambda span: (kinds.index(span[0]), *span[1:])
            )


def _drop_contained_spans(
    tagger_spans: list[Span], pattern_spans: list[Span]
) -> list[Span]:
    """Return the tagger spans that are not contained in any pattern span."""
    sorted_spans = sorted(pattern_spans, key=lambda span: span.start)
    starts = [span.start for span in sorted_spans]
    max_ends = [0, *accumulate((span.end for span in sorted_spans), max)]
    return [
        span
        for span in tagger_spans
        if max_ends[bisect_right(starts, span.start)] < span.end
    ]


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
