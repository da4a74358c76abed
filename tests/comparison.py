"""Helpers for querying a table directory with DuckDB and comparing results regardless of row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from trackloom.schema import FEEDS, TABLES
from trackloom.sources.catalog import table_path


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for every table and feed in `folder`."""
    connection = duckdb.connect(config={"temp_directory": "", "memory_limit": "6GB"})
    for name in (*TABLES, *FEEDS):
        path = Path(table_path(folder, name))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, including duplicates, ignoring row order and small float differences."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(rows, key=lambda row: repr([row[i] for i in non_float_indices]))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
