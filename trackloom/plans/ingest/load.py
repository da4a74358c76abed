"""The load plan for a validated batch, and the logic to commit it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.operators.frames import count_by
from trackloom.schema import Feed
from trackloom.sources.store import Batch, CatalogStore


def record_status(is_accepted: Column) -> Column:
    """Return a record's status: its `problem` if it has one, else `accepted` or `duplicate`."""
    dedup_status = F.when(is_accepted, "accepted").otherwise("duplicate")
    return F.coalesce("problem", dedup_status).alias("status")


def rejects_table(feed: Feed) -> str:
    """Return the name of the table that stores the reject sets of `feed`."""
    return f"{feed.name}_rejects"


@dataclass(frozen=True)
class LoadPlan:
    """The pending catalog changes for one batch. Nothing is published until `commit`.

    Attributes:
        outcome: Every input record, with its `status` and feed-specific result columns.
        added: The new rows, by table.
        last_ids: The highest id in use once these rows are added, by table.
    """

    feed: Feed
    outcome: DataFrame
    added: dict[str, DataFrame]
    last_ids: dict[str, int] = field(default_factory=dict)

    def rejected_rows(self) -> DataFrame:
        """Return rejected records with their status. A single with no genre is skipped, not rejected."""
        rejected = self.outcome.filter("status NOT IN ('accepted', 'no_genre')")
        return rejected.select(*self.feed.columns, "status")

    def reject_set(self) -> DataFrame:
        """Return each distinct rejected key, in its original spelling, with its record count."""
        return count_by(self.rejected_rows(), *self.feed.reject_key, name="n_rows")

    def commit(
        self,
        store: CatalogStore,
        batch: Batch | None = None,
        *,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Publish the new rows and the reject set, together with any tables derived from them.

        Rejects are tagged with the `source` of their batch and the `version` that published them.
        A replayed batch keeps the reject set of its first load.
        """
        source = F.lit(batch.source if batch else None).cast("string")
        rejects = self.reject_set().withColumns(
            {"source": source, "version": F.lit(store.version + 1)}
        )
        rejects_to_append = (
            {} if store.has_applied(batch) else {rejects_table(self.feed): rejects}
        )
        store.commit(
            append={**self.added, **rejects_to_append, **(append or {})},
            replace=replace,
            last_ids=self.last_ids,
            batch=batch,
        )
