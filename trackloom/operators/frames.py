"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def create_empty_df(spark: SparkSession, schema: dict[str, str]) -> DataFrame:
    """Create a DataFrame with the given column names and types that the optimizer knows is empty."""
    null_columns = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()
    )
    return spark.range(0).selectExpr(*null_columns).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def count_by(df: DataFrame, *key: Column | str, name: str) -> DataFrame:
    """Return the row count for each `key` in the column `name`."""
    return df.groupBy(*key).agg(F.count("*").alias(name))


def upsert(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `target` with `updates` inserted, replacing rows with the same `key` (null-safe)."""
    join_condition = [target[column].eqNullSafe(updates[column]) for column in key]
    return target.join(updates, join_condition, "anti").unionByName(updates)
