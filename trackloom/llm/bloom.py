"""A blocked Bloom filter: every key sets and tests eight bits within one 64-byte cache line."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WORDS_PER_BLOCK = 8
# One odd multiplier per word of a block, as in Parquet's split block Bloom filter.
_SALTS = np.array(
    [
        0x47B6137B,
        0x44974D91,
        0x8824AD5B,
        0xA2B7289D,
        0x705495C7,
        0x2DF1424B,
        0x9EFC4947,
        0x5C6BFB31,
    ],
    np.uint32,
)


def build_filter(
    keys_df: DataFrame, bits_per_key: int = 16, max_bytes: int = 64 << 20
) -> np.ndarray:
    """Build a Bloom filter over a string column with a distributed aggregation and return its blocks.

    16 bits per key give a false positive rate of about 0.1%. The filter size is capped at `max_bytes`;
    beyond that, more keys raise the false positive rate but never cause false negatives.
    """
    n_blocks = max(1, min(keys_df.count() * bits_per_key // 512 + 1, max_bytes // 64))
    word_cols = [f"word_{i}" for i in range(_WORDS_PER_BLOCK)]

    def compute_masks(batches):
        for batch in batches:
            block_ids, masks = _get_blocks_and_masks(batch[0].to_numpy(), n_blocks)
            yield pa.record_batch([block_ids, *masks.T], ["block", *word_cols])

    schema = ", ".join(f"{name} long" for name in ["block", *word_cols])
    masks_df = keys_df.select(F.xxhash64(*keys_df.columns)).mapInArrow(
        compute_masks, schema
    )
    used_block_ids, *words = (
        masks_df.groupBy("block").agg(*map(F.bit_or, word_cols)).toArrow().columns
    )
    blocks = np.zeros((n_blocks, _WORDS_PER_BLOCK), np.int64)
    blocks[used_block_ids.to_numpy()] = np.column_stack(
        [word.to_numpy() for word in words]
    )
    return blocks


def probe_filter(spark: SparkSession, blocks: np.ndarray, keys: Column) -> Column:
    """Return the strings in the `keys` array that may be in the filter. The array must not be null."""
    broadcast = spark.sparkContext.broadcast(blocks)

    @F.arrow_udf("array<boolean>")
    def might_contain(hashes: pa.Array) -> pa.Array:
        block_ids, masks = _get_blocks_and_masks(
            hashes.values.to_numpy(), len(broadcast.value)
        )
        return pa.ListArray.from_arrays(
            hashes.offsets, (broadcast.value[block_ids] & masks == masks).all(1)
        )

    match_flags = might_contain(F.transform(keys, lambda key: F.xxhash64(key)))
    return F.array_compact(
        F.zip_with(keys, match_flags, lambda key, is_match: F.when(is_match, key))
    )


def _get_blocks_and_masks(
    hashes: np.ndarray, n_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Derive a block index from each hash's high 32 bits and a one-bit mask per word from its low 32 bits."""
    shifts = hashes.astype(np.uint32)[:, None] * _SALTS >> 26
    return (hashes >> 32) % n_blocks, np.int64(1) << shifts.astype(np.int64)
