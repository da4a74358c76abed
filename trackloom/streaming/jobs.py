"""Streaming jobs that backfill from a directory containing the catalog tables and the feeds.

Each job replays one full table through its stream in `n_batches` batches, restarting the query
between them, and reads its result back from what was published under `out_dir` (by default
a new path in the cluster's shared checkpoint directory). `data_dir` is never modified.

When rerun with the same `out_dir`, a job resumes an interrupted feed, loads a changed feed on top of
the existing data, and rebuilds a table derived from the catalog if the catalog has changed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackloom.operators.batching import split_by_range, split_unordered
from trackloom.operators.frames import count_by
from trackloom.plans import views
from trackloom.plans.integrity.maintenance import compact
from trackloom.schema import (
    ALBUM_FEED,
    RATING_FEED,
    REMOVAL_FEED,
    SINGLE_FEED,
    USER_FEED,
    Feed,
)
from trackloom.sources.feeds import (
    compute_delivery_name,
    read_feed,
    compute_rows_digest,
)
from trackloom.sources.files import Files
from trackloom.sources.store import Batch, CatalogStore, open_catalog
from trackloom.streaming import live_tables
from trackloom.streaming.changes import load_stream, removal_stream
from trackloom.streaming.replay import replay


def _get_delivery_name(store: CatalogStore, data_dir: str, feed: Feed) -> str:
    """Return the delivery name suffixed with the store version at which it was first registered.

    Registers the delivery if it is new. Clearing the catalog resets all registrations.
    """
    name = compute_delivery_name(store.spark, data_dir, [feed])
    source = f"replay-{feed.name}-{name}"
    if not store.has_applied(Batch(source)):
        store.commit(batch=Batch(source, store.version))
    return f"{name}-{store.last_batch(source)}"


def _stream_load(
    spark: SparkSession, data_dir: str, out_dir: str | None, n_batches: int, feed: Feed
) -> CatalogStore:
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    batches = split_by_range(read_feed(spark, data_dir, feed), "seq", n_batches)
    sorted_batches = [batch_df.orderBy("seq") for batch_df in batches]
    replay(
        store,
        feed.name,
        sorted_batches,
        partial(load_stream, feed=feed),
        _get_delivery_name(store, data_dir, feed),
    )
    return store


def _read_appended_rows(store: CatalogStore, table: str) -> DataFrame:
    """Return the rows appended to `table` since catalog creation or the last delete or rewrite."""
    versions = range(1, store.version + 1)
    since_version = versions[
        bisect_left(versions, True, key=partial(store.has_only_grown, table))
    ]
    return store.added_rows(table, since_version)


def _stream_table(
    store: CatalogStore,
    table: str,
    input_dfs: list[DataFrame],
    n_batches: int,
    build_writer: Callable,
) -> None:
    """Replay `input_dfs[0]`, a stored table. If any input has changed, start over with a new stream."""
    files = Files(store.spark, store.root)
    digest = compute_rows_digest(*input_dfs)
    n_streams = files.count(f"{store.root}/outbox/{table}-*")
    name = f"{table}-{n_streams}-{digest}"
    if not files.exists(f"{store.root}/outbox/{name}"):
        name = f"{table}-{n_streams + 1}-{digest}"
    replay(
        store,
        name,
        split_unordered(input_dfs[0], n_batches),
        partial(build_writer, name=name),
        digest,
    )


def stream_load_singles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Backfill the singles stream, matching each batch against the names loaded by earlier ones.

    Returns the singles that were added.
    """
    store = _stream_load(spark, data_dir, out_dir, n_batches, SINGLE_FEED)
    genre_counts_df = count_by(
        _read_appended_rows(store, "song_genres"), "song_id", name="n_genres"
    )
    return (
        _read_appended_rows(store, "songs")
        .withColumnRenamed("id", "song_id")
        .join(genre_counts_df, "song_id")
        .join(views.artist_names(store.catalog()), "artist_id")
        .select("artist", "title", "release_date", "n_genres")
    )


def stream_load_albums(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Backfill the albums stream, deduplicating tracks on late reissues against earlier tracks.

    Returns the albums that were added, with their track counts.
    """
    store = _stream_load(spark, data_dir, out_dir, n_batches, ALBUM_FEED)
    return (
        views.album_details(
            store.catalog().replacing(albums=_read_appended_rows(store, "albums"))
        )
        .join(
            count_by(_read_appended_rows(store, "songs"), "album_id", name="n_tracks"),
            "album_id",
            "left",
        )
        .select("artist", "album", "genre", "release_date", "n_tracks")
        .fillna(0)
    )


def stream_load_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Backfill the users stream, enforcing username uniqueness across all batches.

    Returns the users that were added.
    """
    store = _stream_load(spark, data_dir, out_dir, n_batches, USER_FEED)
    return _read_appended_rows(store, "users").select("username", "id")


def stream_load_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Backfill the ratings stream, rejecting duplicates however late they arrive.

    Returns the ratings that were added.
    """
    return _read_appended_rows(
        _stream_load(spark, data_dir, out_dir, n_batches, RATING_FEED), "ratings"
    )


def stream_removals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Backfill the stream that applies removals without waiting for a nightly run.

    Compacts the catalog afterwards, and returns each remaining song with its genre link and
    rating counts.
    """
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    batches = split_unordered(read_feed(spark, data_dir, REMOVAL_FEED), n_batches)
    replay(
        store,
        REMOVAL_FEED.name,
        batches,
        removal_stream,
        _get_delivery_name(store, data_dir, REMOVAL_FEED),
    )
    compact(store)
    catalog = store.catalog()
    return (
        catalog.songs.selectExpr("id AS song_id")
        .join(
            count_by(catalog.song_genres, "song_id", name="n_links"), "song_id", "left"
        )
        .join(count_by(catalog.ratings, "song_id", name="n_ratings"), "song_id", "left")
        .fillna(0)
    )


def stream_most_rated_songs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Backfill the yearly top ten chart, which is republished after every batch of ratings.

    A late-arriving rating still counts toward the year of its rating date. Returns the final chart.
    """
    catalog = open_catalog(spark, data_dir)
    store = CatalogStore.at(spark, out_dir)
    build_writer = partial(live_tables.yearly_chart, names=catalog)
    _stream_table(
        store,
        "ratings",
        [catalog.ratings, catalog.songs, catalog.artists],
        n_batches,
        build_writer,
    )
    return store.table(live_tables.YEARLY_CHART)


def stream_latest_single(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Backfill the table that serves "newest single" on artist pages, updated as songs arrive.

    Returns one row per artist with their latest single and total number of singles.
    """
    store = CatalogStore.at(spark, out_dir)
    _stream_table(
        store,
        "songs",
        [open_catalog(spark, data_dir).songs],
        n_batches,
        live_tables.latest_singles,
    )
    return live_tables.current_latest_singles(store)


def stream_daily_submissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Backfill the rating feed's data quality metrics, which expose a faulty client within one batch.

    Returns one row per day with counts of all records, records from unknown users and records
    without a valid score, plus the mean score.
    """
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    batches = split_unordered(read_feed(spark, data_dir, RATING_FEED), n_batches)
    delivery_name = compute_delivery_name(spark, data_dir, [RATING_FEED])
    replay(
        store,
        live_tables.DAILY_SUBMISSIONS,
        batches,
        live_tables.daily_submissions,
        delivery_name,
    )
    return store.table(live_tables.DAILY_SUBMISSIONS).drop("sum_stars")
