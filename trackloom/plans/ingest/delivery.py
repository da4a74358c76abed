"""Run loads against a published catalog: single batches, full deliveries and retries."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.operators.frames import union_all
from trackloom.operators.parallel import run_concurrently
from trackloom.plans.ingest.albums import plan_albums
from trackloom.plans.ingest.load import LoadPlan, rejects_table
from trackloom.plans.ingest.ratings import plan_ratings
from trackloom.plans.ingest.singles import plan_singles
from trackloom.plans.ingest.users import plan_users
from trackloom.schema import (
    ALBUM_FEED,
    LOAD_FEEDS,
    NEXT_RATING_FEED,
    RATING_FEED,
    SINGLE_FEED,
    USER_FEED,
    Feed,
)
from trackloom.sources.feeds import compute_delivery_name, read_feed
from trackloom.sources.scratch import scratch_scope
from trackloom.sources.store import Batch, CatalogStore

logger = logging.getLogger(__name__)

PLANNERS_BY_FEED = {
    SINGLE_FEED.name: plan_singles,
    ALBUM_FEED.name: plan_albums,
    USER_FEED.name: plan_users,
    RATING_FEED.name: plan_ratings,
    NEXT_RATING_FEED.name: plan_ratings,
}

DEFERRED_RATINGS = "held_ratings"
RETRIED_RATINGS = "retried_ratings"
# Unlike IN, equality predicates let Spark prune the outcome branch that cannot have these statuses.
_RETRYABLE_CONDITION = "status = 'unknown_user' OR status = 'unknown_song'"


def load_records(
    store: CatalogStore, feed: Feed, records: DataFrame, batch: Batch | None = None
) -> LoadPlan:
    """Validate `records` and commit the new rows. Reloading the same records accepts none of them."""
    plan = PLANNERS_BY_FEED[feed.name](store.catalog(), records)
    plan.commit(store, batch)
    return plan


def load_batches(
    store: CatalogStore, feed: Feed, batches: Sequence[DataFrame], source: str
) -> None:
    """Load `batches` in order. If interrupted, a rerun resumes from the first uncommitted batch."""
    for batch_number, records in enumerate(batches):
        batch = Batch(source, batch_number)
        if store.has_applied(batch):
            logger.warning(
                "Skipping batch %d of %s, which %s already holds",
                batch_number,
                source,
                store.root,
            )
            continue
        with scratch_scope():
            load_records(store, feed, records, batch)


def load_file(store: CatalogStore, feed_dir: str, feed: Feed) -> LoadPlan:
    """Validate and load the `feed` file in `feed_dir`. Retries do not duplicate rows or rejects."""
    delivery_name, plan = run_concurrently(
        lambda: compute_delivery_name(store.spark, feed_dir, [feed]),
        lambda: PLANNERS_BY_FEED[feed.name](
            store.catalog(), read_feed(store.spark, feed_dir, feed)
        ),
    )
    plan.commit(store, Batch(_source_name(feed, delivery_name)))
    return plan


def deliver(
    store: CatalogStore,
    feed_dir: str,
    feeds: Sequence[Feed] = LOAD_FEEDS,
    name: str | None = None,
) -> str:
    """Load the feed files in `feed_dir` in order, committing each before planning the next.

    Feeds already loaded under the delivery `name` are skipped, so a rerun resumes the delivery. The
    default name is derived from the directory and a hash of all rows. Returns the name.
    """
    name = name or compute_delivery_name(store.spark, feed_dir, feeds)
    for feed in feeds:
        load_batches(
            store,
            feed,
            [read_feed(store.spark, feed_dir, feed)],
            _source_name(feed, name),
        )
    return name


def read_delivery_rejects(store: CatalogStore, name: str) -> DataFrame:
    """Return the union of the four reject sets that `deliver` published for a delivery."""
    return union_all(
        store.table(rejects_table(feed))
        .filter(F.col("source") == _source_name(feed, name))
        .withColumn("feed", F.lit(feed.name))
        for feed in LOAD_FEEDS
    ).select("feed", "username", "artist", "title", "n_rows")


def _source_name(feed: Feed, delivery_name: str) -> str:
    return f"{feed.name}-{delivery_name}"


@scratch_scope()
def load_or_hold_ratings(
    store: CatalogStore, records: DataFrame, batch: Batch | None = None
) -> None:
    """Load ratings, deferring those with an unknown user or song to `held_ratings` unmodified.

    Deferred records from multiple batches are retried together, so `seq` must be unique across them.
    """
    if not store.has_applied(batch):
        plan = plan_ratings(store.catalog(), records)
        deferred = plan.rejected_rows().filter(_RETRYABLE_CONDITION)
        plan.commit(store, batch, append={DEFERRED_RATINGS: deferred})


@scratch_scope()
def retry_held_ratings(store: CatalogStore, batch: Batch | None = None) -> DataFrame:
    """Retry the deferred ratings. Only those whose user or song is still unknown remain deferred.

    Publishes and returns each retried record's `first_status`, `final_status` and `rating`.
    """
    if not store.has_applied(batch):
        deferred = store.table(DEFERRED_RATINGS)
        plan = plan_ratings(store.catalog(), deferred)
        retry_results = deferred.selectExpr("seq", "status AS first_status").join(
            plan.outcome.selectExpr("seq", "status AS final_status", "rating"), "seq"
        )
        still_deferred = plan.rejected_rows().filter(_RETRYABLE_CONDITION)
        plan.commit(
            store,
            batch,
            replace={DEFERRED_RATINGS: still_deferred, RETRIED_RATINGS: retry_results},
        )
    return store.table(RETRIED_RATINGS)


def load_delivery_ratings_first(store: CatalogStore, feed_dir: str) -> DataFrame:
    """Load the ratings in `feed_dir`, then the other feeds, then retry the deferred ratings."""
    delivery_name = compute_delivery_name(store.spark, feed_dir, LOAD_FEEDS)
    source = f"{_source_name(RATING_FEED, delivery_name)}-with-retry"
    load_or_hold_ratings(
        store, read_feed(store.spark, feed_dir, RATING_FEED), Batch(source, 0)
    )
    deliver(store, feed_dir, (SINGLE_FEED, ALBUM_FEED, USER_FEED), delivery_name)
    return retry_held_ratings(store, Batch(source, 1))
