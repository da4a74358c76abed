"""Helpers for reading text tables, building document keys and limiting scratch disk usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.sources.scratch import materialize, scratch_scope

_LOW_DISK_SETTINGS = {
    # Once a step is materialized to shared storage, its shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_key() -> Column:
    """Build a join and sort key from `doc_id` and a hash of `text`, to handle null and duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def wrap_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unwrap_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Undo `wrap_row`. Each of `columns` replaces the original column of that name, or is appended."""
    original_columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            original_columns
            | {name: value.alias(name) for name, value in columns.items()}
        ).values()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def thrifty(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd compression, shuffle file cleanup and forced skew join optimization."""
    previous_settings = {key: spark.conf.get(key) for key in _LOW_DISK_SETTINGS}
    try:
        for key, value in _LOW_DISK_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to eagerly materialize its result and clean up its intermediate data."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with thrifty(df.sparkSession), scratch_scope():
            return caller_context.run(materialize, operator(df, *args, **kwargs))

    return wrapper
