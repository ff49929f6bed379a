"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from rowtide.frames import get_shuffle_partitions
from rowtide.operators.ordered import Ordering, join_by_block
from rowtide.sinks.scratch import materialize, is_broadcastable

# Seeded random ordering. Rows are range-bucketed (``lane``) on a random key (``draw``) so that no single task has to
# sort an entire source.
RANDOM_ORDER = Ordering("lane", ("draw",))

_RANDOM_BITS = 52
_BUCKETS_PER_PARTITION = 8


def text() -> Column:
    """Return the document text, with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def draw(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom integer derived only from the seed and keys, so retries and reruns are deterministic."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _RANDOM_BITS)


def get_bucket_count(df: DataFrame) -> int:
    """Return the number of buckets needed to spread one key's rows evenly across all shuffle partitions."""
    return _BUCKETS_PER_PARTITION * get_shuffle_partitions(df)


def lane(num_buckets: Column | int) -> Column:
    """Return the equal-width bucket of the ``draw`` column. The bucket count does not affect ``RANDOM_ORDER``."""
    return floor(col("draw") / 2**_RANDOM_BITS * num_buckets)


def wrapped(docs: DataFrame, /, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the given working columns."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def restore_input_columns(df: DataFrame, *added_columns: str) -> DataFrame:
    """Unnest the input columns and append ``added_columns``, which replace any input columns of the same name."""
    row = col("row").dropFields(*added_columns) if added_columns else col("row")
    return df.select(row.alias("row"), *added_columns).select("row.*", *added_columns)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt: Column,
    how: str = "inner",
    weight: str = "1",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per join key.

    The lookup table is broadcast if it is small enough, counting each of its rows as ``weight`` narrow rows.
    Otherwise the join is salted, using ``salt`` to split each key's rows.
    """
    lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df, weight):
        return df.join(broadcast(lookup_df), join_key, how)
    salted_df = df.withColumn("salt", pmod(xxhash64(salt), lit(get_bucket_count(df))))
    return join_by_block(salted_df, lookup_df, [join_key], "salt", how).drop("salt")
