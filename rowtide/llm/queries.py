"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

``documents.parquet`` has doc_id, text, lang, source and n_chars; ``embeddings.parquet`` has vec_id and embedding.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from rowtide.llm import (
    corpus,
    jaccard_join,
    language_model,
    licenses,
    mixing,
    packing,
    pii,
    quality,
    sharding,
)
from rowtide.llm.license_templates import FAMILY_NAME_TEMPLATES
from rowtide.llm.pii_examples import create_examples_df
from rowtide.llm.pii_patterns import PATTERN_KINDS
from rowtide.llm.tokens import Vocabulary
from rowtide.llm.vector_search import build_index, search_top_k
from rowtide.sinks.scratch import materialize, new_scratch_path

VOCABULARY_FILE = "word_bpe_49k.json"
EOS_ID = 1
# Sources get weights 5, 2, 1 round-robin and share a budget of 1.5 corpus epochs, with at most 2 epochs per source.
MIXTURE_CONFIG = {
    "weigh": mixing.round_robin_weights((5, 2, 1)),
    "total_epochs": 1.5,
    "most_epochs": 2,
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def checksum_pieces(pieces_df: DataFrame) -> DataFrame:
    """Replace each packed piece's token IDs with their CRC32 checksum."""
    placement_cols = "doc_tokens", "sequence_id", "offset", "source", "copy"
    return pieces_df.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), *placement_cols
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences that each match the corpus's source mix, and return the layout."""
    return checksum_pieces(
        packing.pack_documents(
            read_documents(spark, data_dir), Vocabulary(VOCABULARY_FILE, EOS_ID)
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on the corpus with one seventh held out."""
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(read_documents(spark, data_dir), is_held_out)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, with components quantized to 1/64."""
    quantized_expr = "transform(embedding, x -> if(abs(double(x)) < double('inf'), floor(64 * double(x)), NULL)) AS vector"
    vectors_df = spark.read.parquet(f"{data_dir}/embeddings.parquet").selectExpr(
        "vec_id", quantized_expr
    )
    return search_top_k(
        build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), k=20
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and highest similarity. The base columns count only the four family names."""
    scanned_df = licenses.scan_licenses(read_documents(spark, data_dir))
    base_matches_expr = f"filter(matches, match -> match.template < {len(FAMILY_NAME_TEMPLATES)}) AS base"
    return scanned_df.selectExpr("*", base_matches_expr).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS BIGINT) AS n_base",
        "CAST(array_min(base.first_word) AS BIGINT) AS first_word",
        "CAST(array_max(base.first_word) AS BIGINT) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.similarity), 0D) AS score",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as kind:start:end, with counts and a SHA-256 digest of the regex matches."""

    def format_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = read_documents(spark, data_dir).select(corpus.doc_id(), "text")
    pii_df = pii.find_personal_data(docs, pii.train_tagger(create_examples_df(spark)))
    return pii_df.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.by_pattern) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(base, span -> span.kind = '{kind}')) AS BIGINT) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words ``MIXTURE_CONFIG`` samples from each document, with its source's size and target."""
    sizes_df = read_documents(spark, data_dir).select(
        "doc_id", "source", mixing.word_count().alias("size")
    )
    copy_counts_df = mixing.with_copy_counts(
        materialize(sizes_df), size=col("size"), **MIXTURE_CONFIG
    )
    return copy_counts_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def shard_listing(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the documents as 40 shards whose row counts differ by at most one, and list the written rows."""
    sharded_df = sharding.assign_shards(read_documents(spark, data_dir), shards=40)
    written_df = sharding.write_shards(
        sharded_df, output_path or new_scratch_path(spark, "shards")
    )
    return written_df.select("doc_id", corpus.text(), "shard", "slot").selectExpr(
        "doc_id",
        "octet_length(text) + 16L AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main statistics, whether it fails the fixed rules, and whether it is kept."""
    stats_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = quality.evaluate_quality(read_documents(spark, data_dir))
    return quality_df.select("doc_id", *stats_cols, "base_failed", "kept", "distance")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of near-duplicate documents, linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return jaccard_join.find_similarity_groups(
        read_documents(spark, data_dir),
        jaccard_join.SimilarityConfig(4, threshold=0.85),
    )
