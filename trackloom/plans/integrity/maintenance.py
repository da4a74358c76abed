"""Rewrite, compact and truncate the tables of a published catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.operators.frames import create_empty_df
from trackloom.plans.ingest.load import rejects_table
from trackloom.schema import DEPENDENCY_LEVELS, LOAD_FEEDS, TABLES
from trackloom.sources.store import (
    SOFT_DELETE_TABLES,
    PENDING_REMOVALS,
    Batch,
    CatalogStore,
)


def rewrite_tables(
    store: CatalogStore, tables: Mapping[str, DataFrame], batch: Batch | None = None
) -> None:
    """Overwrite tables with DataFrames derived from `store.catalog()`, possibly with rows removed.

    Records the id high-water marks so that deleted ids are never reused. Pending removals are
    cleared once every table they affect has been rewritten.
    """
    tables, tables_to_drop = dict(tables), []
    unchanged_tables = (table for table in TABLES.values() if table.name not in tables)
    pending_tables = {
        owner for table in unchanged_tables for owner in table.owners.values()
    } & set(SOFT_DELETE_TABLES)
    if not pending_tables:
        tables_to_drop = [PENDING_REMOVALS]
    elif store.folders(PENDING_REMOVALS):
        tables[PENDING_REMOVALS] = store.table(PENDING_REMOVALS).filter(
            F.col("table_name").isin(pending_tables)
        )
    store.commit(
        replace=tables,
        drop=tables_to_drop,
        last_ids=store.catalog().last_ids(),
        batch=batch,
    )


def compact(store: CatalogStore) -> None:
    """Rewrite each table into a single store-managed folder, excluding soft-deleted rows.

    Run this periodically when streaming, since each micro-batch adds a folder or a list of removals.
    """
    catalog = store.catalog()
    rewrite_tables(store, {name: catalog[name] for name in TABLES})


def clear(store: CatalogStore) -> None:
    """Truncate all seven tables, including the seed genre, leaving them readable and loadable.

    No rows are copied. Child tables are truncated before their parents, so an interrupted run leaves
    no dangling references. Id sequences are not reset. The batch history and reject tables are
    dropped, so earlier deliveries can be loaded again.
    """
    last_ids = store.catalog().last_ids()
    for level in reversed(DEPENDENCY_LEVELS):
        empty_tables = {
            table.name: create_empty_df(store.spark, table.columns) for table in level
        }
        tables_to_drop = (
            [PENDING_REMOVALS, *map(rejects_table, LOAD_FEEDS)]
            if level is DEPENDENCY_LEVELS[0]
            else []
        )
        store.commit(replace=empty_tables, drop=tables_to_drop, last_ids=last_ids)
    store.forget_batches()
