"""Top-n rankings, overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, with a 1-based rank in `place`.

    Each task keeps only its top `n` rows, which avoids a global sort.
    """
    _check_size(n)
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("place", rank)


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, with a 1-based rank in `place`.

    Spark also applies the limit in each task before the shuffle (for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a skewed group is not shuffled in full.
    """
    _check_size(n)
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def _check_size(n: int) -> None:
    if n < 0:
        raise ValueError(f"The size of a ranking cannot be negative: {n}")
