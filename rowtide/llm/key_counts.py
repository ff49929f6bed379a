"""Count how often the keys in each block of documents, such as n-gram fingerprints, occur in the rest of the corpus.

This is equivalent to aggregating by key and joining back, but shuffles one row per block and key range instead of one
per word. Each block computes *partial counts* of its distinct keys. The *shard* that owns a key range sums them and
sends a *reply* to each block. A hot key therefore costs only one entry per block, and because the keys are sorted and
delta-encoded, each entry takes only a few bytes.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from rowtide.frames import repartition_by_keys
from rowtide.llm import memory
from rowtide.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    flatten_bytes,
    find_run_bounds,
)

# About one million words, which a task can process in a few hundred megabytes of memory.
BLOCK_BYTES = 6 << 20

# A channel is a key namespace; each channel is counted independently.
_REPLY_SCHEMA = "block INT, shard INT, channel INT, counts BINARY"
_PARTIAL_COUNT_SCHEMA = f"{_REPLY_SCHEMA}, keys BINARY"


@dataclass(frozen=True)
class Exchange:
    """The shuffle layout for a corpus of ``text_bytes`` bytes, with ``parts`` blocks and the same number of shards."""

    text_bytes: int
    parts: int

    @classmethod
    def sized_for(
        cls, df: DataFrame, text_bytes_expr: str, block_bytes: int
    ) -> "Exchange":
        total_bytes = df.selectExpr(f"sum({text_bytes_expr})").first()[0] or 0
        return cls(
            total_bytes,
            max(
                total_bytes // block_bytes + 1,
                df.sparkSession.sparkContext.defaultParallelism,
            ),
        )

    def fingerprint_bits(self, spare_bits: int) -> int:
        """Return the bit width, capped at 64, that limits a key's collision probability to 1 in ``2 ** spare_bits``."""
        return min(64, max(32, self.text_bytes.bit_length() + spare_bits))

    def in_blocks(self, df: DataFrame, *keys: str) -> DataFrame:
        """Hash-partition rows into blocks, so that a retried task sees the same rows in its ``block``."""
        return repartition_by_keys(
            df.withColumn("block", pmod(xxhash64(*keys), lit(self.parts)).cast("int")),
            "block",
        )

    def tally(
        self,
        block: pa.Table,
        channel: int,
        keys: np.ndarray,
        counts: np.ndarray,
        key_bits: int,
    ) -> pa.Table:
        """Encode a block's partial counts as one row per shard. ``keys`` must be sorted, distinct and ``key_bits`` wide."""
        shard_ids = (keys >> np.uint64(key_bits - 32)) * np.uint64(
            self.parts
        ) >> np.uint64(32)
        bounds = find_run_bounds(shard_ids)
        shard_starts = bounds[:-1]
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[shard_starts] = keys[shard_starts]
        columns = {
            "block": pa.repeat(block["block"][0], len(shard_starts)),
            "shard": shard_ids[shard_starts].astype(np.int32),
            "channel": np.full(len(shard_starts), channel, np.int32),
            "counts": _encode_varints(counts, bounds),
            "keys": _encode_varints(deltas, bounds),
        }
        return pa.table(columns)


def compute_partial_counts(
    blocks: DataFrame, count_keys: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    return _apply_per_group(blocks, "block", count_keys, _PARTIAL_COUNT_SCHEMA)


def compute_replies(partial_counts: DataFrame) -> DataFrame:
    return _apply_per_group(
        partial_counts, "shard", _compute_shard_replies, _REPLY_SCHEMA
    )


def sum_channel_counts(partial_counts: DataFrame, channel: int) -> DataFrame:
    """Return a single row with the channel's total count and its number of distinct keys with a nonzero count."""

    def compute_shard_totals(shard: pa.Table) -> pa.Table:
        channel_rows = _filter_channel(shard, channel)
        counts = _decode_varints(channel_rows["counts"])[0]
        observed_keys = np.sort(_decode_keys(channel_rows)[counts > 0])
        return pa.table(
            {
                "total": [int(counts.sum())],
                "keys": [len(find_run_bounds(observed_keys)) - 1],
            }
        )

    shard_totals = partial_counts.groupBy("shard").applyInArrow(
        compute_shard_totals, "total BIGINT, keys BIGINT"
    )
    return shard_totals.selectExpr("struct(sum(total) AS total, sum(keys) AS keys)")


def get_other_block_counts(replies: pa.Table, channel: int) -> np.ndarray:
    """Return the total count across all other blocks for each key that a block reported, in key order."""
    return _decode_varints(
        _filter_channel(replies, channel).sort_by("shard")["counts"]
    )[0].astype(np.int64)


def _apply_per_group(
    df: DataFrame, group_key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def process_group(group: pa.Table) -> pa.Table:
        with memory.borrowed():
            return func(group)

    return df.groupBy(group_key).applyInArrow(process_group, schema)


def _compute_shard_replies(shard: pa.Table) -> pa.Table:
    replies = []
    for channel in pc.unique(shard["channel"]).to_pylist():
        channel_rows = _filter_channel(shard, channel)
        counts, bounds = _decode_varints(channel_rows["counts"])
        key_ids = np.unique(_decode_keys(channel_rows), return_inverse=True)[1]
        other_block_counts = (
            np.bincount(key_ids, counts)[key_ids].astype(np.uint64) - counts
        )
        replies.append(
            channel_rows.select(["block", "shard", "channel"]).append_column(
                "counts", _encode_varints(other_block_counts, bounds)
            )
        )
    return pa.concat_tables(replies)


def _filter_channel(table: pa.Table, channel: int) -> pa.Table:
    return table.filter(pc.equal(table["channel"], channel))


def _decode_keys(partial_counts: pa.Table) -> np.ndarray:
    deltas, bounds = _decode_varints(partial_counts["keys"])
    prefix_sums = np.cumsum(deltas)
    return prefix_sums - np.repeat((prefix_sums - deltas)[bounds[:-1]], np.diff(bounds))


def _encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each item's values as unsigned LEB128 varints and compress them with Zstandard."""
    byte_lengths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << shift
    offsets = lengths_to_bounds(byte_lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more * np.uint8(128)
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    return _map_binary(
        zstandard.ZstdCompressor(level=1).compress,
        to_binary_column(data, offsets[bounds]),
    )


def _decode_varints(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, byte_bounds = flatten_bytes(
        _map_binary(zstandard.ZstdDecompressor().decompress, column)
    )
    last_positions = np.flatnonzero(data < 128)
    values = data[last_positions].astype(np.uint64)
    byte_lengths = np.diff(last_positions, prepend=-1)
    for offset in range(1, byte_lengths.max(initial=0)):
        incomplete = np.flatnonzero(byte_lengths > offset)
        values[incomplete] = (
            values[incomplete] << 7 | data[last_positions[incomplete] - offset] & 127
        )
    return values, np.searchsorted(last_positions, byte_bounds)


def _map_binary(
    func: Callable[[bytes], bytes], column: pa.Array | pa.ChunkedArray
) -> pa.Array:
    return pa.array(map(func, column.to_numpy(zero_copy_only=False)), pa.binary())
