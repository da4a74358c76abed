"""Build batches of feed records from Parquet files, DataFrames or Python sequences."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal
from numbers import Real

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from trackloom.functions.scores import truncate_score_to_string
from trackloom.operators.frames import union_all
from trackloom.schema import Feed, to_ddl
from trackloom.sources.catalog import table_path
from trackloom.sources.files import Files

_COERCIBLE_COLUMNS = {"release_date", "rating_date", "stars"}


def conform_to_schema(batch_df: DataFrame, feed: Feed) -> DataFrame:
    """Select and cast the columns of `batch_df` to match the schema of `feed` exactly.

    Producers may send dates and scores as native types instead of strings. Numeric scores are
    truncated, so the number 4.5 becomes 4 while the string `4.5` is rejected by the load.
    """
    if batch_df.dtypes == list(feed.columns.items()):
        return batch_df
    columns = [
        _coerce_column(name, batch_df.schema[name].dataType)
        .cast(target_type)
        .alias(name)
        for name, target_type in feed.columns.items()
    ]
    return batch_df.select(columns)


def _coerce_column(name: str, source_type: DataType) -> Column:
    if name == "song":
        # A cast would match struct fields by position instead of by name.
        return F.when(F.col(name).isNotNull(), F.struct("song.artist", "song.title"))
    if name == "stars" and isinstance(source_type, NumericType | BooleanType):
        return truncate_score_to_string(name)
    if isinstance(source_type, TimestampType | TimestampNTZType):
        return F.to_date(name)
    return F.col(name)


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read the `NAME.parquet` file of `feed` from `folder` with the feed's declared schema.

    Dates and scores are read with their source types and then cast by `conform_to_schema`.
    """
    path = table_path(folder, feed.name)
    columns = dict(feed.columns)
    if coercible := _COERCIBLE_COLUMNS & columns.keys():
        columns.update(
            (name, dtype)
            for name, dtype in spark.read.parquet(path).dtypes
            if name in coercible
        )
    return conform_to_schema(spark.read.schema(to_ddl(columns)).parquet(path), feed)


def feed_from_records(spark: SparkSession, feed: Feed, records: Iterable) -> DataFrame:
    """Create a batch from in-memory records, assigning `seq` in input order.

    A record is a tuple of the feed's columns after `seq`; a user record may be just a username.
    """
    fields = list(feed.columns)[1:]

    def coerce_value(name: str, value: object) -> object:
        if name == "stars" and isinstance(value, Real | Decimal):
            return str(int(value) if math.isfinite(value) else value)
        return date.isoformat(value) if isinstance(value, date) else value

    def build_row(seq: int, record: object) -> tuple:
        values = record if isinstance(record, tuple | list) else (record,)
        return seq, *(
            coerce_value(name, value)
            for name, value in zip(fields, values, strict=True)
        )

    rows = [build_row(seq, record) for seq, record in enumerate(records, start=1)]
    return spark.createDataFrame(rows, to_ddl(feed.columns))


def compute_rows_digest(*dfs: DataFrame) -> str:
    """Return a short content hash of `dfs`, independent of row order, file layout and modification time."""
    json_df = union_all(
        df.select(F.lit(index).alias("table"), F.to_json(F.struct("*")).alias("row"))
        for index, df in enumerate(dfs)
    )
    hashes = (
        F.xxhash64(F.lit(seed), "table", "row").cast("decimal(20)") for seed in range(2)
    )
    return hashlib.sha256(
        repr(tuple(json_df.agg(*map(F.sum, hashes)).first())).encode()
    ).hexdigest()[:24]


def compute_delivery_name(
    spark: SparkSession, folder: str, feeds: Sequence[Feed]
) -> str:
    """Return a deterministic delivery name by hashing the path of `folder` and the rows of `feeds`."""
    qualified_path = Files(spark, folder).qualified(folder)
    rows_digest = compute_rows_digest(
        *(read_feed(spark, folder, feed) for feed in feeds)
    )
    return hashlib.sha256(f"{qualified_path} {rows_digest}".encode()).hexdigest()[:24]
