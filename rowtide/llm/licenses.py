"""Detect license text in documents by diagonal voting, implemented entirely in Spark SQL.

Each word k-gram in a document is hashed and joined to its positions in the templates. Each hit votes for a *diagonal*:
its document position minus its template position. An exact copy of a template puts all votes on one diagonal, and
each inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are merged, and spans
with enough votes are verified by their word-level edit distance to the template.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    xxhash64,
)

from rowtide.frames import aggregate, with_columns
from rowtide.functions.sql import (
    FRAME_THROUGH_CURRENT_ROW,
    bind,
    comma_join,
    string_literal,
    over,
    struct,
)
from rowtide.llm import corpus
from rowtide.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate

# Matches runs of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MAX_TEMPLATE_WORDS = 20_000
_MAX_TOTAL_WORDS = 1_000_000
# To compute word-level edit distance, each word is encoded as one character from a large Unicode block.
_FIRST_SYMBOL_CODE_POINT = 0x4E00


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    gram_words: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches``, in text order, for each input row.

    Each match has a zero-based ``first_word``, a ``word_count``, the ``template`` index and its ``label``, a
    ``similarity`` of at most 1 and the matched ``wording``. Matching ignores case and punctuation. Templates shorter
    than ``gram_words`` words are matched as a single n-gram. Texts are scanned twice, and shuffled only if a very large
    number of documents have candidates.

    Null or empty text has no words and no matches. Rows with null or duplicate ids are each matched on their own text.
    """
    template_words = _tokenize_templates(templates, gram_words)
    templates_df = _build_template_table(
        docs.sparkSession, templates, template_words, gram_words
    )
    keyed_docs = docs.select(corpus.doc_id(), corpus.text()).withColumn(
        "document", F.struct("doc_id", xxhash64("text"))
    )
    hits = _find_seed_hits(
        keyed_docs,
        templates_df,
        sorted({min(gram_words, len(words)) for words in template_words}),
    )
    candidates = _select_candidates(_merge_diagonals(hits), templates_df)
    row_size_expr = "size(flatten(candidates.template_words))"
    joined_df = corpus.join_lookup(
        keyed_docs, candidates, "document", col("doc_id"), "left", row_size_expr
    )
    return joined_df.select("doc_id", "candidates", _tokenize_text()).selectExpr(
        "doc_id",
        "CAST(size(words) AS BIGINT) AS n_words",
        f"{_verify_candidates('candidates')} AS matches",
    )


def _tokenize_text() -> Column:
    """Split ``text`` into ``words``, using a generator so the optimizer doesn't repeat the split at every reference."""
    return explode(
        array(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
    ).alias("words")


def _tokenize_templates(
    templates: Sequence[LicenseTemplate], gram_words: int
) -> list[list[str]]:
    """Split each template into words and validate that the result is small enough to broadcast."""
    template_words = [
        re.findall(_WORD_PATTERN, template.text.lower()) for template in templates
    ]
    if gram_words < 1 or not all(
        0 < template.least_similarity <= 1 for template in templates
    ):
        raise ValueError(
            "gram_words must be positive, and each least_similarity above 0 and at most 1"
        )
    if not all(0 < len(words) <= _MAX_TEMPLATE_WORDS for words in template_words):
        raise ValueError(f"a template must have from 1 to {_MAX_TEMPLATE_WORDS} words")
    if not 0 < sum(map(len, template_words)) <= _MAX_TOTAL_WORDS:
        raise ValueError(
            f"the templates must have from 1 to {_MAX_TOTAL_WORDS} words in all"
        )
    return template_words


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    template_words: list[list[str]],
    gram_words: int,
) -> DataFrame:
    rows = []
    for template_id, (template, words) in enumerate(zip(templates, template_words)):
        max_edits = math.floor(len(words) * (1 - template.least_similarity) + 1e-9)
        rows.append(
            f"({template_id}, {string_literal(template.label)}, {string_literal(' '.join(words))}, {max_edits})"
        )
    df = spark.sql(
        f"SELECT * FROM VALUES {comma_join(rows)} AS templates(template, label, wording, most_edits)"
    )
    df = with_columns(df, words="split(wording, ' ')")
    return with_columns(df, length="size(words)", k=f"least(size(words), {gram_words})")


def _hash_ngrams(
    df: DataFrame, sizes: Sequence[int], *passthrough_cols: str
) -> DataFrame:
    """Hash the word n-gram starting at each position (``place``), for each n-gram size in ``sizes``."""
    exploded_df = df.filter("size(words) > 0").selectExpr(
        *passthrough_cols, "words", "posexplode(words) AS (place, word)"
    )
    hash_exprs = []
    for size in sizes:
        next_words = (f"get(words, place + {offset})" for offset in range(1, size))
        hash_exprs.append(
            f"{size}, xxhash64({comma_join([size, 'word', *next_words])})"
        )
    ngrams = exploded_df.selectExpr(
        *passthrough_cols,
        "place",
        "size(words) AS n_words",
        f"stack({len(sizes)}, {comma_join(hash_exprs)}) AS (size, gram)",
    )
    return ngrams.filter("place + size <= n_words").drop("n_words")


def _find_seed_hits(
    docs: DataFrame, templates_df: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    seeds = _hash_ngrams(templates_df, sizes, "template", "most_edits", "k").filter(
        "size = k"
    )
    seeds = seeds.selectExpr(
        "gram", "template", "most_edits", "place AS template_place"
    )
    return _hash_ngrams(
        docs.select("document", _tokenize_text()), sizes, "document"
    ).join(broadcast(seeds), "gram")


def _merge_diagonals(hits: DataFrame) -> DataFrame:
    """Merge diagonals within the edit limit into bands, with each band's votes and its first and last hit's diagonals.

    If the hits on adjacent diagonals don't advance in the same direction in both the document and the template, they
    belong to separate occurrences and a new band starts.
    """
    group_keys = ["document", "template", "most_edits"]
    diagonals = aggregate(
        with_columns(hits, diagonal="place - template_place")
        .select(*group_keys, "diagonal", "place")
        .distinct(),
        [*group_keys, "diagonal"],
        votes="count(*)",
        first_place="min(place)",
        last_place="max(place)",
    )
    window = over(group_keys, ["diagonal"])
    doc_delta, template_delta = (
        f"{position} - lag({position}) {window}"
        for position in ("first_place", "first_place - diagonal")
    )
    is_same_band = f"diagonal - lag(diagonal) {window} <= most_edits AND sign({doc_delta}) = sign({template_delta})"
    banded_df = with_columns(diagonals, opens_band=f"if({is_same_band}, 0, 1)")
    banded_df = with_columns(
        banded_df,
        band=f"sum(opens_band) {over(group_keys, ['diagonal'], FRAME_THROUGH_CURRENT_ROW)}",
    )
    return aggregate(
        banded_df,
        [*group_keys, "band"],
        votes="sum(votes)",
        first_diagonal="min(struct(first_place, diagonal)).diagonal",
        last_diagonal="max(struct(last_place, diagonal)).diagonal",
    ).drop("most_edits")


def _select_candidates(bands: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Collect each document's candidate spans. An edit breaks at most k template k-grams, so the rest must all vote."""
    eligible_bands = bands.join(broadcast(templates_df), "template").filter(
        "votes >= length - k + 1 - k * most_edits"
    )
    spans = with_columns(
        eligible_bands,
        first_word="greatest(first_diagonal, 0)",
        end_word="last_diagonal + length",
    )
    span_expr = struct(
        "first_word",
        "end_word",
        "template",
        "label",
        "most_edits",
        template_words="words",
    )
    return aggregate(
        spans, ["document"], candidates=f"sort_array(collect_set({span_expr}))"
    )


def _verify_candidates(candidates_col: str) -> str:
    """Return a SQL expression that keeps candidates whose span of ``words`` is within their template's edit limit."""

    def encode_as_symbols(words_expr: str) -> str:
        symbol_expr = f"decode(unhex(hex({_FIRST_SYMBOL_CODE_POINT} + array_position(span.template_words, word))), 'UTF-16BE')"
        return f"array_join(transform({words_expr}, word -> {symbol_expr}), '')"

    match_expr = struct(
        "span.first_word",
        word_count="size(found)",
        template="span.template",
        label="span.label",
        similarity="1 - edits / size(span.template_words)",
        wording="array_join(found, ' ')",
    )
    edit_distance_expr = f"levenshtein({encode_as_symbols('found')}, {encode_as_symbols('span.template_words')})"
    span_words_expr = (
        "slice(words, span.first_word + 1, span.end_word - span.first_word)"
    )
    verified_expr = bind(
        "found",
        span_words_expr,
        bind(
            "edits",
            edit_distance_expr,
            f"if(edits <= span.most_edits, {match_expr}, NULL)",
        ),
    )
    return f"coalesce(array_compact(transform({candidates_col}, span -> {verified_expr})), array())"
