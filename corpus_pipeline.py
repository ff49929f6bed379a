"""Build packed training windows from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from rowtide.llm import jaccard_join, mixing, packing, pii, quality
from rowtide.llm.pii_examples import create_examples_df
from rowtide.llm.queries import EOS_ID, MIXTURE_CONFIG, VOCABULARY_FILE, read_documents
from rowtide.llm.tokens import Vocabulary
from rowtide.sinks.formats import PARQUET
from rowtide.sinks.scratch import new_scratch_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, too repetitive or outliers for their language and source."""
    return quality.drop_low_quality_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group sharing 80% of its five-word shingles. Also removes exact duplicates."""
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted_df = pii.redact(docs, pii.train_tagger(create_examples_df(spark)))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Upsampled copies keep the original document id."""
    return mixing.mix(docs, **MIXTURE_CONFIG)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into segments of 2,048-token windows, with token ids and a checksum."""
    segments_df = packing.pack_documents(docs, Vocabulary(VOCABULARY_FILE, EOS_ID))
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each result in a new folder under ``output``."""
    output_dir = output or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = PARQUET.write_and_read(
            stage(spark, docs, sf_dir), f"{output_dir}/{name}"
        )
    return docs
