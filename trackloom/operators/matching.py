"""Collation-aware lookups and deduplication on keys that contain names.

String key columns are compared using the name collation; other columns must be equal; nulls never
match. Spark's Unicode collator is several times slower than a byte comparison and is shared by
all tasks of an executor, so these operators reduce their input before a collated shuffle or sort.
That also avoids skew when a single name accounts for a third of the rows. Minimum lookups and
new-key deduplication use the collator only for names that have no ASCII equivalent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackloom.functions.names import collated, split_collation_key
from trackloom.operators.frames import union_all
from trackloom.operators.parallel import run_concurrently
from trackloom.sources.scratch import materialize

BROADCAST_KEY_BYTES = 32 * 2**20
_BYTES_PER_ROW = 32


def build_match_key(df: DataFrame, key: Sequence[str]) -> list[Column]:
    """Return the `key` columns of `df`, with the name collation applied to string columns."""
    dtypes = dict(df.dtypes)
    return [
        collated(column) if dtypes[column] == "string" else F.col(column)
        for column in key
    ]


def _split_key_parts(
    df: DataFrame, key: Sequence[str]
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Split `key` into parts compared exactly and parts that need `collated`, each keyed by alias."""
    dtypes = dict(df.dtypes)
    exact_parts = {}
    unicode_parts = {}
    for column in key:
        if dtypes[column] == "string":
            exact_parts[f"{column}_form"], unicode_parts[f"{column}_rest"] = (
                split_collation_key(column)
            )
        else:
            exact_parts[column] = F.col(column)
    return exact_parts, unicode_parts


def lookup_min_by_key(
    df: DataFrame, lookup: DataFrame, key: list[str], value: str
) -> DataFrame:
    """Return each spelling of `key` in `df` that matches `lookup`, with the minimum matching `value`.

    The result can be joined back to `df` with a plain equi-join.
    """
    candidates = prefilter_by_keys(lookup, df, key).select(*key, value)
    spellings = (
        union_all([candidates, df.select(*key, F.lit(True).alias("wanted"))])
        .dropna(subset=key)
        .groupBy(*key)
        .agg(F.min(value).alias(value), F.max("wanted").alias("wanted"))
    )
    return (
        _propagate_group_min(spellings, key, value)
        .filter(f"wanted AND {value} IS NOT NULL")
        .drop("wanted")
    )


def min_by_collated_key(df: DataFrame, key: list[str], value: str) -> DataFrame:
    """Return each spelling of `key` in `df`, with the minimum `value` among the rows that match it."""
    return _propagate_group_min(
        df.dropna(subset=key).groupBy(*key).agg(F.min(value).alias(value)), key, value
    )


def _propagate_group_min(spellings: DataFrame, key: list[str], value: str) -> DataFrame:
    """Replace `value` with its minimum across all spellings of the same collated key.

    Each window partition holds only the distinct spellings of one key, however many rows use them.
    Pre-sorting by lowercase puts the names that need the collator nearly in collation order, so the
    window's own sort needs few collator comparisons. This does not affect the result.
    """
    exact_parts, unicode_parts = _split_key_parts(spellings, key)
    partitioned = spellings.repartition(
        *exact_parts.values(), *map(collated, unicode_parts.values())
    ).withColumns(exact_parts | unicode_parts)
    if unicode_parts:
        partitioned = partitioned.sortWithinPartitions(*map(F.lower, unicode_parts))
    # A leading hash resolves most sort comparisons, even when names share a long prefix.
    key_window = Window.partitionBy(
        F.xxhash64(*exact_parts), *exact_parts, *map(collated, unicode_parts)
    )
    return partitioned.withColumn(value, F.min(value).over(key_window)).select(
        spellings.columns
    )


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Filter `table` to the keys in `batch` if the batch is small; otherwise return it unchanged.

    The batch keys are broadcast only if they fit in `BROADCAST_KEY_BYTES` and the batch has fewer
    rows than the table. A small batch thus costs a scan of a large table but no shuffle of it.
    """
    key_bytes = F.octet_length(F.concat_ws("", *key)) + _BYTES_PER_ROW
    (n_keys, n_bytes), n_table_rows = run_concurrently(
        batch.agg(F.count("*"), F.sum(key_bytes)).first, table.count
    )
    if n_keys >= n_table_rows or (n_bytes or 0) > BROADCAST_KEY_BYTES:
        return table
    batch_keys = _with_match_keys(batch.select(*key).distinct(), key).select(
        *_key_aliases(key)
    )
    return (
        _with_match_keys(table, key)
        .join(F.broadcast(batch_keys), _key_aliases(key), "semi")
        .select(table.columns)
    )


def _key_aliases(key: list[str]) -> list[str]:
    return [f"_{column}_key" for column in key]


def _with_match_keys(df: DataFrame, key: list[str]) -> DataFrame:
    return df.withColumns(dict(zip(_key_aliases(key), build_match_key(df, key))))


def find_matching_rows(
    df: DataFrame, lookup: DataFrame, key: list[str], value: str
) -> DataFrame:
    """Return each row of `df` that matches `lookup` once, with the minimum matching `value`.

    Intended for selecting a few rows from a large table, which is not shuffled as long as
    Spark estimates that `lookup` is small enough to broadcast.
    """
    min_values = (
        _with_match_keys(lookup, key)
        .groupBy(*_key_aliases(key))
        .agg(F.min(value).alias(value))
    )
    return (
        _with_match_keys(df, key)
        .join(min_values, _key_aliases(key))
        .drop(*_key_aliases(key))
    )


def deduplicate_new_keys(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Return the first row of `df` by `order` for each `key` that is not in `existing`.

    Uses an aggregation rather than a window, so duplicates of a hot key are combined before the
    shuffle. Keys in `df` must not be null.
    """
    other_columns = [column for column in df.columns if column not in order]
    entries = df.select(*key, F.struct(*order, *other_columns).alias("claim"))
    if existing is not None:
        entries = union_all([entries, existing.select(*key)])
    exact_parts, unicode_parts = _split_key_parts(df, key)
    return (
        entries.withColumns(exact_parts | unicode_parts)
        .groupBy(*exact_parts, *map(collated, unicode_parts))
        .agg(
            F.min("claim").alias("claim"),
            F.every(F.col("claim").isNotNull()).alias("is_free"),
        )
        .filter("is_free")
        .select(*(f"claim.{column}" for column in df.columns))
    )


def find_duplicate_rows(
    df: DataFrame, key: list[str], order: Sequence[str], row_id: str
) -> DataFrame:
    """Return rows that duplicate an earlier row's `key`, by `order` and then by the unique `row_id`.

    `first_id` holds the `row_id` of the first row with that key. Duplicate keys are found first
    and are usually few, so the rows themselves are selected without being shuffled.
    """
    first_row = F.min_by(
        F.struct(*key, F.col(row_id).alias("first_id")), F.struct(*order, row_id)
    )
    groups = df.groupBy(*build_match_key(df, key)).agg(
        first_row.alias("first"), F.count("*").alias("n")
    )
    duplicate_keys = _with_match_keys(
        materialize(groups.filter("n > 1").select("first.*")), key
    ).drop(*key)
    matches = (
        _with_match_keys(df, key)
        .join(duplicate_keys, _key_aliases(key))
        .drop(*_key_aliases(key))
    )
    return materialize(matches.filter(f"{row_id} != first_id"))
