"""Flag rows of a materialized table by id, without shuffling the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.sources.scratch import materialize

# A bitmap takes 4 kB and covers 32,768 consecutive ids.
BROADCAST_BITMAPS = 8_192


def flag_rows(
    df: DataFrame, selected_ids: DataFrame, row_id: str, flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` indicating whether each row's `row_id` is in `selected_ids`.

    The selected ids are aggregated into bitmaps, so ids should be dense, like those from
    `monotonically_increasing_id`. `df` is shuffled only if the bitmap count exceeds `BROADCAST_BITMAPS`.
    """
    bucket = F.bitmap_bucket_number(row_id)
    position = F.bitmap_bit_position(row_id).cast("int")
    binary_bitmaps = selected_ids.groupBy(bucket.alias("_bucket")).agg(
        F.bitmap_construct_agg(position).alias("_bits")
    )
    # An array is read in place, while a binary value would be copied in full for every row.
    hex_words = F.regexp_extract_all(F.hex("_bits"), F.lit(".{16}"), 0)
    words = F.transform(hex_words, lambda word: F.conv(word, 16, -10).cast("bigint"))
    bitmaps = materialize(binary_bitmaps.withColumn("_bits", words))
    # Bitmaps compress so well that their size on disk is a poor estimate of their size in memory.
    strategy = "broadcast" if bitmaps.count() <= BROADCAST_BITMAPS else "merge"
    # Words are big-endian: the first of the eight bytes is the most significant.
    bit = F.getbit(
        F.get("_bits", F.shiftright(position, 6)), (position % 64).bitwiseXOR(56)
    )
    return (
        df.join(bitmaps.hint(strategy), bucket == F.col("_bucket"), "left")
        .withColumn(flag_column, bit.eqNullSafe(1))
        .drop("_bucket", "_bits")
    )
