"""Load and inspection jobs for the catalog in `data_dir`. Feeds are read from there or from `feed_dir`.

`data_dir` is never modified. Load jobs write their catalog to `out_dir`, or to a new location
in the cluster's shared directory. Rerunning with the same `out_dir` resumes from that catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.operators.batching import split_by_range
from trackloom.operators.frames import count_by, union_all
from trackloom.plans.ingest import delivery, inspection
from trackloom.plans.ingest.albums import preview_track_outcomes
from trackloom.plans.ingest.recovery import load_with_restart
from trackloom.plans.ingest.registry import publish_names
from trackloom.plans.ingest.singles import preview_single_genre_links
from trackloom.plans.ingest.users import assign_new_user_ids
from trackloom.plans.views import (
    artist_names,
    album_details,
    released_songs,
    compare_row_counts,
)
from trackloom.schema import (
    ALBUM_FEED,
    LOAD_FEEDS,
    RATING_FEED,
    SINGLE_FEED,
    USER_FEED,
    Feed,
)
from trackloom.sources.catalog import Catalog
from trackloom.sources.feeds import compute_delivery_name, read_feed
from trackloom.sources.store import CatalogStore, open_catalog


def _run_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    feed_dir: str | None,
    feed: Feed,
) -> DataFrame:
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    return delivery.load_file(store, feed_dir or data_dir, feed).outcome


def _read_release_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_feed(spark, data_dir, feed) for feed in (SINGLE_FEED, ALBUM_FEED)]


def load_singles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Load new singles from a feed, creating any missing artists and genres.

    Returns every record with its `status` and the number of genre links added, so that senders can
    check each outcome.
    """
    outcome = _run_load(spark, data_dir, out_dir, feed_dir, SINGLE_FEED)
    return outcome.select("seq", "title", "artist", "status", "n_links")


def load_albums(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Load new albums from a feed, skipping tracks whose title already exists for the artist.

    Returns every record with its `status` and `n_tracks`, which is below the listed count for a reissue.
    """
    outcome = _run_load(spark, data_dir, out_dir, feed_dir, ALBUM_FEED)
    return outcome.select("seq", "title", "artist", "status", "n_tracks")


def load_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Create an account for each sign-up whose username is not already in use.

    Returns every record with its `status`. Username matching is case- and accent-insensitive to
    prevent impersonation.
    """
    return _run_load(spark, data_dir, out_dir, feed_dir, USER_FEED)


def load_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Load ratings that reference a known user and song and are the first for that pair.

    Returns every record's `status`, the ids it resolved to and, if it was accepted, its score.
    """
    outcome = _run_load(spark, data_dir, out_dir, feed_dir, RATING_FEED)
    return outcome.select("seq", "status", "user_id", "song_id", "rating")


def load_all_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Load a full delivery: singles, then albums, then sign-ups, then ratings.

    This order lets a new user rate a song from the same delivery. Returns each table's row count
    before and after the load.
    """
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    before = store.catalog()
    delivery.deliver(store, feed_dir or data_dir)
    return compare_row_counts(before, store.catalog()).selectExpr(
        "table_name",
        "rows_before",
        "rows_after - rows_before AS rows_added",
        "rows_after",
    )


def start_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create a catalog with the artists and genres in the feeds, and return its row counts."""
    store = CatalogStore.create(spark, out_dir)
    publish_names(store, *_read_release_feeds(spark, data_dir))
    return store.catalog().row_counts("n_rows")


def build_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bootstrap a catalog from feeds alone, with no existing tables.

    Returns one row per song of the new catalog, with its album and its counts of genres and ratings.
    """
    store = CatalogStore.create(spark, out_dir)
    delivery.deliver(store, data_dir)
    catalog = store.catalog()
    genre_counts = count_by(catalog.song_genres, "song_id", name="n_genres")
    rating_stats = catalog.ratings.groupBy("song_id").agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )
    return (
        released_songs(catalog)
        .withColumn(
            "release_date", F.when(F.col("kind") == "single", F.col("released"))
        )
        .join(artist_names(catalog), "artist_id")
        .join(genre_counts, "song_id", "left")
        .join(rating_stats, "song_id", "left")
        .select(
            "artist",
            "title",
            "album",
            "release_date",
            "n_genres",
            "n_ratings",
            "rating_sum",
        )
        .fillna(0)
    )


def reject_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Load a full delivery and report the rejects that its senders need to correct.

    Returns one row per feed and rejected key. Keys keep their original spelling, so senders can
    find them in their own records.
    """
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    return delivery.read_delivery_rejects(
        store, delivery.deliver(store, feed_dir or data_dir)
    )


def retry_rejected_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Load a delivery whose ratings arrive first, then retry those with unresolved references.

    Ratings with an unknown user or song are staged in `held_ratings` while the other feeds load.
    Returns each of them with the status of both attempts.
    """
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    return delivery.load_delivery_ratings_first(store, feed_dir or data_dir)


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Simulate a crash between writing a batch's albums and its tracks, then resume the load.

    A restart that treated those albums as duplicates would permanently lose their tracks. Returns the
    added tracks, which match those of an uninterrupted load.
    """
    store = load_with_restart(
        CatalogStore.based_on(spark, data_dir, out_dir),
        ALBUM_FEED,
        split_by_range(
            read_feed(spark, feed_dir or data_dir, ALBUM_FEED), "seq", n_batches
        ),
        f"{compute_delivery_name(spark, feed_dir or data_dir, [ALBUM_FEED])}-in-{n_batches}",
        stop_before="songs",
    )
    return (
        store.added_rows("songs")
        .select("title", "album_id")
        .join(album_details(store.catalog()), "album_id")
        .selectExpr("artist", "title", "album", "release_date AS album_date", "genre")
    )


def register_names(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Create the artists and genres referenced by incoming releases, before those are loaded.

    Returns the catalog entry for every spelling in the feeds, and whether that entry is new.
    """
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    registries = publish_names(store, *_read_release_feeds(spark, feed_dir or data_dir))
    return union_all(
        registry.spellings.filter("is_sent").withColumn("table_name", F.lit(table))
        for table, registry in registries.items()
    ).select("table_name", "spelling", "id", "name", "is_new")


def assign_user_ids(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Assign consecutive user ids, in arrival order, to the sign-ups that a load would accept.

    Ids continue from the highest id in `users`, and nothing is stored. Returns one row per new
    user.
    """
    users_catalog = Catalog.of(spark, users=open_catalog(spark, data_dir).users)
    new_users = assign_new_user_ids(
        users_catalog, read_feed(spark, feed_dir or data_dir, USER_FEED)
    )
    return new_users.rows.select("seq", "id", "username")


def album_track_outcomes(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Explain why an album would be loaded with fewer tracks than its sender listed.

    A load reports albums only. This preview returns one row per listed track with its `outcome`.
    """
    return preview_track_outcomes(
        open_catalog(spark, data_dir),
        read_feed(spark, feed_dir or data_dir, ALBUM_FEED),
    )


def link_single_genres(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Preview the genres that new singles would be linked to.

    Returns one row per single and distinct genre, flagging those that would create a genre, for
    example because of a typo.
    """
    singles = read_feed(spark, feed_dir or data_dir, SINGLE_FEED)
    return preview_single_genre_links(open_catalog(spark, data_dir), singles)


def screen_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on a delivery without reading the catalog.

    A broken export shows up here as a spike. Returns the number of malformed values per feed, field
    and problem, with an example `seq`.
    """
    return inspection.count_malformed_values(
        *(read_feed(spark, data_dir, feed) for feed in LOAD_FEEDS)
    )


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists with multiple spellings in the feeds.

    The catalog keeps the first spelling it receives, which may not be the most frequent. Returns one
    row per spelling with its occurrence count.
    """
    feeds = (SINGLE_FEED, ALBUM_FEED, RATING_FEED)
    return inspection.find_artist_spelling_variants(
        *(read_feed(spark, data_dir, feed) for feed in feeds)
    )


def conflicting_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting ratings that a load would discard as duplicates.

    Returns one row per user and song with different valid scores in the feed, including the first and
    last score.
    """
    return inspection.find_conflicting_scores(read_feed(spark, data_dir, RATING_FEED))


def missing_songs(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Rank the songs missing from the catalog by demand.

    A rating of a song that is not stored shows demand for it. Returns one row per such song with its
    number of distinct users.
    """
    ratings = read_feed(spark, feed_dir or data_dir, RATING_FEED)
    return inspection.rank_missing_songs(open_catalog(spark, data_dir), ratings)


def reconcile_singles(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Check whether resent singles contain corrections.

    A load never updates a stored song. Returns one row per resent record, showing how its date and
    genres differ from the stored ones.
    """
    singles = read_feed(spark, feed_dir or data_dir, SINGLE_FEED)
    return inspection.diff_resent_singles(open_catalog(spark, data_dir), singles)
