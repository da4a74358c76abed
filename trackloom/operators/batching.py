"""Split a table into disjoint batches that together cover all of its rows."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_range(df: DataFrame, column: str, n_batches: int) -> list[DataFrame]:
    """Split `df` into `n_batches` equal-width ranges of a non-null integer column, in ascending order.

    The boundaries depend only on the data, so a restarted job produces the same batches.
    """
    min_value, max_value = (
        bound or 0 for bound in df.agg(F.min(column), F.max(column)).first()
    )
    upper_bounds = [
        min_value + (max_value - min_value) * i // n_batches
        for i in range(1, n_batches + 1)
    ]
    value = F.col(column)
    remaining_batches = [
        df.filter((value > start) & (value <= end))
        for start, end in pairwise(upper_bounds)
    ]
    return [df.filter(value <= upper_bounds[0]), *remaining_batches]


def split_unordered(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split `df` into `n_batches` by row hash, so that each batch mixes old and new rows."""
    batch_id = F.pmod(F.xxhash64(*df.columns), F.lit(n_batches))
    return [df.filter(batch_id == i) for i in range(n_batches)]
