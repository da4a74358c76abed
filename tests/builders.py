"""Test helpers for building small DataFrames, catalogs and table directories from inline rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trackloom.schema import FEEDS, TABLES
from trackloom.sources.catalog import Catalog, table_path
from trackloom.sources.store import CatalogStore

COLUMNS = {name: spec.columns for name, spec in (TABLES | FEEDS).items()}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "tinyint": pa.int8(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
    "struct<artist:string,title:string>": pa.struct(
        {"artist": pa.string(), "title": pa.string()}
    ),
}

iso_date = date.fromisoformat


def make_arrow_table(columns: Mapping[str, str], rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame. `schema` is a table or feed name, or a DDL string such as `a bigint, b string`."""
    columns = COLUMNS.get(schema) or dict(
        column.split() for column in schema.split(", ")
    )
    return spark.createDataFrame(make_arrow_table(columns, rows))


def make_catalog(spark: SparkSession, **tables: Iterable[tuple]) -> Catalog:
    return Catalog.of(
        spark, **{name: make_df(spark, name, rows) for name, rows in tables.items()}
    )


def write_folder(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all tables and feeds to `folder` as Parquet. Any not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in COLUMNS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, ())),
            table_path(str(folder), name),
        )
    return str(folder)


def make_store(
    spark: SparkSession, folder: Path, **tables: Iterable[tuple]
) -> CatalogStore:
    return CatalogStore.based_on(
        spark, write_folder(folder / "tables", **tables), str(folder / "store")
    )


def collect_rows(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars if there is only one column."""
    rows = df.select(*(columns or "*")).collect()
    return [tuple(row) if len(row) > 1 else row[0] for row in rows]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(collect_rows(df, *columns))


def get_row_counts(catalog: Catalog) -> dict[str, int]:
    return dict(collect_rows(catalog.row_counts("n")))
