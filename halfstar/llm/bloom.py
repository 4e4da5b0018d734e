"""A blocked Bloom filter of strings (Putze, Sanders and Singler, 2007), built across the cluster.

A key's hash selects one block of eight 32-bit words and one bit in each word, so a probe reads a
single cache line.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, transform, xxhash64

from halfstar.functions.sql import aliased_columns
from halfstar.llm.batches import flatten_lists, list_array

WORDS_PER_BLOCK = 8
BLOCK_BYTES = 4 * WORDS_PER_BLOCK
# The low hash bits (five per word) select the bit positions. The high bits select the block.
BIT_INDEX_WIDTH = 5
BLOCK_SHIFT = BIT_INDEX_WIDTH * WORDS_PER_BLOCK
# Gives a false positive rate of about 1 in 750.
BITS_PER_KEY = 16
MAX_BYTES = 32 << 20
STORED_ROW_BYTES = 1 << 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter broadcast to the executors as a matrix with one row per block."""

    blocks: Broadcast

    def may_hold(self, keys: Column | str) -> Column:
        """Test each string in an array column for membership. False means definitely absent."""
        broadcast_blocks = self.blocks

        def probe(hash_lists: pa.Array) -> pa.Array:
            offsets, signed_hashes = flatten_lists(hash_lists)
            hashes = signed_hashes.view(np.uint64)
            words = broadcast_blocks.value[
                (hashes >> BLOCK_SHIFT) % len(broadcast_blocks.value)
            ]
            bit_indexes = (
                hashes[:, None] >> np.arange(0, BLOCK_SHIFT, BIT_INDEX_WIDTH, np.uint64)
                & 31
            )
            return list_array(offsets, (words >> bit_indexes & 1).all(axis=1))

        return arrow_udf(probe, "array<boolean>")(
            transform(keys, lambda key: xxhash64(key))
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the filter as little-endian words in rows of ``start`` and ``bits``."""
        packed = self.blocks.value.astype("<u4").tobytes()
        starts = range(0, len(packed), STORED_ROW_BYTES)
        chunks = [packed[start : start + STORED_ROW_BYTES] for start in starts]
        return spark.createDataFrame(pa.table({"start": starts, "bits": chunks}))


def filter_from_table(df: DataFrame) -> BloomFilter:
    """Deserialize a filter from the output of :meth:`BloomFilter.as_table`."""
    packed = b"".join(df.toArrow().sort_by("start")["bits"].to_pylist())
    blocks = np.frombuffer(packed, "<u4").reshape(-1, WORDS_PER_BLOCK)
    return BloomFilter(df.sparkSession.sparkContext.broadcast(blocks))


def build_filter(
    keys_df: DataFrame,
    n_keys: int,
    bits_per_key: float = BITS_PER_KEY,
    max_bytes: int = MAX_BYTES,
) -> BloomFilter:
    """Build a Bloom filter from the ``n_keys`` strings in the ``key`` column.

    The size is capped at ``max_bytes``. Beyond that, more keys raise the false positive rate.
    """
    n_blocks = max(
        1, min(math.ceil(n_keys * bits_per_key / 8), max_bytes) // BLOCK_BYTES
    )
    word_exprs = {
        f"word_{w}": f"bit_or(shiftleft(1, int(shiftrightunsigned(hash, {BIT_INDEX_WIDTH * w}) & 31)))"
        for w in range(WORDS_PER_BLOCK)
    }
    block_table = (
        keys_df.selectExpr("xxhash64(key) AS hash")
        .groupBy(
            *aliased_columns(
                block=f"int(shiftrightunsigned(hash, {BLOCK_SHIFT}) % {n_blocks})"
            )
        )
        .agg(*aliased_columns(**word_exprs))
        .toArrow()
    )
    blocks = np.zeros((n_blocks, WORDS_PER_BLOCK), np.int32)
    blocks[block_table["block"].to_numpy()] = np.column_stack(
        [block_table[w].to_numpy() for w in word_exprs]
    )
    return BloomFilter(
        keys_df.sparkSession.sparkContext.broadcast(blocks.view(np.uint32))
    )
