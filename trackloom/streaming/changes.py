"""Streaming loads and removals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from trackloom.plans.ingest.delivery import PLANNERS_BY_FEED
from trackloom.plans.integrity.removals import plan_removal
from trackloom.schema import REMOVAL_FEED, Feed
from trackloom.sources.store import Batch, CatalogStore
from trackloom.streaming.sink import build_store_writer


def rejected_rows_table_name(feed: Feed) -> str:
    """Return the name of the table that stores a stream's rejected records and their status."""
    return f"{feed.name}_rejected_rows"


def load_stream(
    store: CatalogStore, records: DataFrame, feed: Feed, name: str | None = None
) -> DataStreamWriter:
    """Build a stream writer that loads `feed` records. Each micro-batch sees all earlier commits.

    As long as batches arrive in ascending `seq`, the result does not depend on batch boundaries.
    A second stream of the same feed into one store needs a distinct `name`.
    """

    def load_batch(
        current_store: CatalogStore, batch_df: DataFrame, batch: Batch
    ) -> None:
        plan = PLANNERS_BY_FEED[feed.name](current_store.catalog(), batch_df)
        plan.commit(
            current_store,
            batch,
            append={rejected_rows_table_name(feed): plan.rejected_rows()},
        )

    return build_store_writer(records, store, name or feed.name, load_batch)


def removal_stream(store: CatalogStore, requests: DataFrame) -> DataStreamWriter:
    """Build a stream writer that applies artist, album, song and user removals in any arrival order.

    Each micro-batch soft-deletes its rows immediately and never reads the ratings; `compact` can
    rewrite the tables later. Genre requests are ignored because their outcome is order-dependent.
    """

    def soft_delete_batch(
        current_store: CatalogStore, batch_df: DataFrame, batch: Batch
    ) -> None:
        plan_removal(current_store.catalog(), batch_df).hide(current_store, batch)

    return build_store_writer(requests, store, REMOVAL_FEED.name, soft_delete_batch)
