"""Streaming sink that applies each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from trackloom.sources.scratch import materialize, scratch_scope
from trackloom.sources.store import Batch, CatalogStore, CommitConflict

BatchHandler = Callable[[CatalogStore, DataFrame, Batch], None]


def build_store_writer(
    stream: DataFrame, store: CatalogStore, name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that commits each micro-batch via `handler`. The caller sets a trigger and starts it.

    Spark may replay the last batch after a restart. The batch id is committed with its rows, so
    an already committed batch is skipped. The checkpoint is kept in the store under `name` so
    that the two stay in sync. Multiple streams may share a store: on a commit conflict, the
    batch is retried.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(f"stream-{name}", batch_id)
        with scratch_scope():
            # Stateful streams require reading each batch exactly once, even if it is skipped.
            # Continue in the store's session, as the streaming session disables adaptive query execution.
            _apply_once(store, materialize(batch_df, store.spark), batch, handler)

    writer = stream.writeStream.foreachBatch(process_batch).outputMode("update")
    return writer.option("checkpointLocation", f"{store.root}/streams/{name}")


def _apply_once(
    store: CatalogStore, batch_df: DataFrame, batch: Batch, handler: BatchHandler
) -> None:
    current_store = CatalogStore(store.spark, store.root)
    while not current_store.has_applied(batch):
        try:
            return handler(current_store, batch_df, batch)
        except CommitConflict:
            current_store.refresh()
