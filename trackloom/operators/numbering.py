"""Assign consecutive row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.sources.scratch import materialize

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


class NumberedRows(NamedTuple):
    """Numbered rows, and the highest number that is now in use."""

    rows: DataFrame
    last: int


def number_rows(
    df: DataFrame, order: Sequence[Column | str], column: str, after: int = 0
) -> NumberedRows:
    """Add row numbers in `column`, starting at `after` + 1 and following `order`, which must have no ties.

    Rows are range-partitioned, sorted and materialized with their position in their partition. Only
    the partition sizes are collected, to compute each partition's offset. The numbering is
    deterministic regardless of input partitioning or task retries.
    """
    indexed = materialize(
        df.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id() % (1 << _POSITION_BITS),
            }
        )
    )
    partition_sizes = dict(indexed.groupBy("_range").count().collect())
    offsets = np.cumsum(
        [
            0,
            *(
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0))
            ),
        ]
    )
    row_number = F.lit(offsets)[F.col("_range")] + F.col("_position") + (after + 1)
    return NumberedRows(
        indexed.select(*df.columns, row_number.alias(column)),
        after + sum(partition_sizes.values()),
    )
