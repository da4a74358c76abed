"""Fault injection to verify, on the real file system, that a load recovers from a crash between writes."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame

from trackloom.plans.ingest.delivery import load_batches
from trackloom.schema import Feed
from trackloom.sources.store import CatalogStore


class SimulatedCrash(Exception):
    """Raised in place of a table write to simulate a job crash."""


class FaultInjectingStore(CatalogStore):
    """A store that raises `SimulatedCrash` instead of writing `table` after `after_commits` commits."""

    def __init__(self, store: CatalogStore, table: str, after_commits: int = 0) -> None:
        super().__init__(store.spark, store.root)
        self._stop_at = (table, self.version + after_commits)

    def write_folder(self, name: str, df: DataFrame) -> str:
        if (name, self.version) == self._stop_at:
            raise SimulatedCrash(name)
        return super().write_folder(name, df)


def load_with_restart(
    store: CatalogStore,
    feed: Feed,
    batches: Sequence[DataFrame],
    source: str,
    stop_before: str,
) -> CatalogStore:
    """Load `batches`, simulate a crash before the middle one writes `stop_before`, and restart.

    The second attempt uses only the state on disk. Returns the store after that attempt.
    """
    with suppress(SimulatedCrash):
        load_batches(
            FaultInjectingStore(store, stop_before, len(batches) // 2),
            feed,
            batches,
            source,
        )
    restarted = CatalogStore(store.spark, store.root)
    load_batches(restarted, feed, batches, source)
    return restarted
