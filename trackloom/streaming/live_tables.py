"""Streaming tables whose results are independent of arrival order and micro-batch boundaries.

Starting a stream under a new `name` rebuilds its table from scratch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trackloom.functions.dates import parse_date
from trackloom.functions.scores import parse_score
from trackloom.operators.frames import upsert
from trackloom.operators.matching import lookup_min_by_key
from trackloom.operators.ranking import top_n_per_group
from trackloom.plans import views
from trackloom.plans.reports.rankings import ranking_order
from trackloom.sources.catalog import Catalog
from trackloom.sources.scratch import materialize
from trackloom.sources.store import Batch, CatalogStore
from trackloom.streaming.sink import build_store_writer

YEARLY_CHART = "yearly_chart"
LATEST_SINGLES = "latest_singles"
DAILY_SUBMISSIONS = "daily_submissions"
BATCHES_PER_REWRITE = 50

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _read_published_or_empty(
    store: CatalogStore, name: str, template_df: DataFrame, batch: Batch
) -> DataFrame:
    """Read the published table with the columns of `template_df`, or return no rows for the first batch."""
    return (
        store.table(name).select(*template_df.columns)
        if batch.number
        else template_df.limit(0)
    )


def _keep_state_off_heap(store: CatalogStore) -> None:
    """Use RocksDB unless a state store is already configured, as per-song or per-artist state outgrows the heap."""
    if store.spark.conf.get(_STATE_STORE, None) is None:
        store.spark.conf.set(_STATE_STORE, _ROCKSDB)
        store.spark.conf.set(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )


def _top_counts_with_ties(counts: DataFrame, songs: DataFrame, n: int) -> DataFrame:
    """Return the counts at or above their year's `n`th highest among `songs`, including ties.

    Only these rows can enter a chart, so filtering first avoids a slow sort by name on the rest.
    """
    top_counts = top_n_per_group(
        counts.join(songs, "song_id", "semi"), "rating_year", [F.desc("n_ratings")], n
    )
    thresholds = materialize(
        top_counts.groupBy("rating_year").agg(F.min("n_ratings").alias("floor"))
    )
    return materialize(
        counts.join(thresholds, "rating_year")
        .filter("n_ratings >= floor")
        .drop("floor")
    )


def yearly_chart(
    store: CatalogStore,
    ratings: DataFrame,
    n: int = 10,
    name: str = YEARLY_CHART,
    names: Catalog | None = None,
) -> DataStreamWriter:
    """Build a writer that maintains `yearly_chart`: the `n` most rated songs per year.

    Titles and artist names come from `names`, defaulting to the store's catalog. Counts are held
    in streaming state and only increase, so each batch ranks just the previous chart and the
    updated counts instead of the whole catalog.
    """
    _keep_state_off_heap(store)
    key_columns = ["rating_year", "song_id"]
    counts = (
        ratings.filter("rating_date IS NOT NULL")
        .groupBy(F.year("rating_date").alias("rating_year"), "song_id")
        .agg(F.count("*").alias("n_ratings"))
    )

    def publish(current_store: CatalogStore, updates: DataFrame, batch: Batch) -> None:
        songs = views.songs_with_artist_names(names or current_store.catalog())
        enriched = _top_counts_with_ties(updates, songs, n).join(songs, "song_id")
        candidates = upsert(
            _read_published_or_empty(current_store, YEARLY_CHART, enriched, batch),
            enriched,
            key_columns,
        )
        order = ranking_order("n_ratings", ["title", "artist"], "song_id")
        chart = top_n_per_group(candidates, "rating_year", order, n).select(
            "rating_year", "place", "song_id", "title", "artist", "n_ratings"
        )
        current_store.commit(replace={YEARLY_CHART: chart}, batch=batch)

    return build_store_writer(counts, store, name, publish)


def current_latest_singles(store: CatalogStore) -> DataFrame:
    """Return the latest `latest_singles` row per artist. Counts only increase, so the highest is the latest."""
    return top_n_per_group(
        store.table(LATEST_SINGLES), "artist_id", [F.desc("n_singles")], 1
    ).drop("place")


def latest_singles(
    store: CatalogStore, songs: DataFrame, name: str = LATEST_SINGLES
) -> DataStreamWriter:
    """Build a writer that maintains `latest_singles`: each artist's number of singles and latest single.

    Release date ties go to the higher id. Each batch appends only the updated artists, and periodic
    compaction removes superseded rows. Read the table through `current_latest_singles`.
    """
    _keep_state_off_heap(store)
    latest = F.max(F.struct("release_date", "id", "title")).alias("latest")
    artist_stats = (
        songs.filter(
            "album_id IS NULL AND artist_id IS NOT NULL AND release_date IS NOT NULL"
        )
        .groupBy("artist_id")
        .agg(F.count("*").alias("n_singles"), latest)
        .selectExpr(
            "artist_id",
            "n_singles",
            "latest.id AS song_id",
            "latest.title",
            "latest.release_date",
        )
    )

    def publish(current_store: CatalogStore, updates: DataFrame, batch: Batch) -> None:
        if batch.number % BATCHES_PER_REWRITE:
            current_store.commit(append={LATEST_SINGLES: updates}, batch=batch)
        else:
            existing = (
                current_latest_singles(current_store)
                if batch.number
                else updates.limit(0)
            )
            current_store.commit(
                replace={LATEST_SINGLES: upsert(existing, updates, ["artist_id"])},
                batch=batch,
            )

    return build_store_writer(artist_stats, store, name, publish)


def daily_submissions(store: CatalogStore, records: DataFrame) -> DataStreamWriter:
    """Build a writer that maintains `daily_submissions`: daily counts of rows, unknown users and invalid scores.

    Records without a valid date are grouped under a null day. Users are joined per batch, after
    aggregating by username: a join in the streaming query would run without adaptive query
    execution, so all rows for a skewed username would go to one task.
    """
    sum_columns = ["n_rows", "n_unknown_user", "n_bad_stars", "sum_stars"]

    def publish(current_store: CatalogStore, batch_df: DataFrame, batch: Batch) -> None:
        known_users = lookup_min_by_key(
            batch_df, views.usernames(current_store.catalog()), ["username"], "user_id"
        )
        score = parse_score("stars")
        increments = (
            batch_df.groupBy(parse_date("rating_date").alias("rating_day"), "username")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(score.isNull()).alias("n_bad_stars"),
                F.sum(score).alias("sum_stars"),
            )
            .join(known_users, "username", "left")
            .withColumn("n_unknown_user", F.expr("if(user_id IS NULL, n_rows, 0)"))
            .select("rating_day", *sum_columns)
        )
        daily_totals = (
            increments.union(
                _read_published_or_empty(
                    current_store, DAILY_SUBMISSIONS, increments, batch
                )
            )
            .groupBy("rating_day")
            .agg(*(F.sum(column).alias(column) for column in sum_columns))
            .selectExpr(
                "*", "try_divide(sum_stars, n_rows - n_bad_stars) AS mean_stars"
            )
        )
        current_store.commit(replace={DAILY_SUBMISSIONS: daily_totals}, batch=batch)

    submissions = records.select("username", "stars", "rating_date")
    return build_store_writer(submissions, store, DAILY_SUBMISSIONS, publish)
