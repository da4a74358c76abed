"""Ingestion steps as standalone jobs, for tracing how and why a record is accepted or rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.functions.dates import parse_date
from trackloom.functions.scores import parse_score, get_score_error
from trackloom.operators.matching import deduplicate_new_keys
from trackloom.plans import views
from trackloom.plans.ingest.albums import (
    album_validation_error,
    preview_accepted_albums,
)
from trackloom.plans.ingest.delivery import load_file
from trackloom.plans.ingest.ratings import plan_ratings, resolve_ratings
from trackloom.plans.ingest.registry import register
from trackloom.plans.ingest.singles import has_genre, plan_singles
from trackloom.schema import ALBUM_FEED, ARTISTS, RATING_FEED, SINGLE_FEED, USER_FEED
from trackloom.sources.feeds import read_feed
from trackloom.sources.store import CatalogStore, open_catalog

_SONG_KEY = ["artist", "title"]


def singles_with_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incoming singles that have a genre. Ingestion skips the rest."""
    return read_feed(spark, data_dir, SINGLE_FEED).filter(has_genre()).drop("genres")


def parsed_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming single's raw release date and its parsed value, or null if invalid."""
    singles = read_feed(spark, data_dir, SINGLE_FEED)
    return singles.select(
        "seq", "release_date", parse_date("release_date").alias("released")
    )


def single_artist_ids(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Resolve each single with a valid artist name to an existing or new artist id."""
    singles = read_feed(spark, feed_dir or data_dir, SINGLE_FEED)
    artist_registry = register(open_catalog(spark, data_dir), ARTISTS, [singles])
    return artist_registry.resolve(singles, "artist").select(
        "seq", "artist", "artist_id"
    )


def unstored_singles(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """List the incoming singles whose title and artist do not match an existing song."""
    singles = read_feed(spark, feed_dir or data_dir, SINGLE_FEED)
    matched_songs = views.lookup_song_ids(open_catalog(spark, data_dir), singles)
    return singles.join(matched_songs, _SONG_KEY, "anti").select("seq", *_SONG_KEY)


def new_single_rows(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Preview the rows, with their new ids, that loading the singles would insert into `songs`."""
    plan = plan_singles(
        open_catalog(spark, data_dir),
        read_feed(spark, feed_dir or data_dir, SINGLE_FEED),
    )
    return plan.added["songs"].drop("album_id")


def listed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the track lists of the incoming albums into one row per track."""
    albums = read_feed(spark, data_dir, ALBUM_FEED)
    tracks = albums.selectExpr(
        "seq", "artist", "title AS album", "posexplode(tracks) AS (at, title)"
    )
    return tracks.selectExpr("seq", "artist", "album", "at + 1 AS track_no", "title")


def album_title_claims(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Flag each valid album record as new or as a duplicate by artist and title."""
    albums = read_feed(spark, feed_dir or data_dir, ALBUM_FEED)
    new_albums = preview_accepted_albums(
        open_catalog(spark, data_dir), albums
    ).selectExpr("seq", "true AS is_new")
    valid_albums = albums.filter(album_validation_error().isNull()).select(
        "seq", *_SONG_KEY
    )
    return valid_albums.join(new_albums, "seq", "left").fillna(False)


def users_after_sign_ups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Append the accepted sign-ups to a published catalog and return its full `users` table."""
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    load_file(store, feed_dir or data_dir, USER_FEED)
    return store.catalog().users


def unpacked_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incoming ratings with the `song` struct flattened into artist and title columns."""
    ratings = read_feed(spark, data_dir, RATING_FEED)
    return ratings.select("seq", "username", "song.*", "stars", "rating_date")


def parsed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw score with its parsed rating or its rejection reason."""
    return read_feed(spark, data_dir, RATING_FEED).select(
        "seq",
        "stars",
        parse_score("stars").alias("rating"),
        get_score_error("stars").alias("problem"),
    )


def ratings_on_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incoming ratings whose score is an integer from 1 to 5."""
    ratings = unpacked_ratings(spark, data_dir).withColumn(
        "rating", parse_score("stars")
    )
    return ratings.filter(F.isnotnull("rating")).select(
        "seq", "username", *_SONG_KEY, "rating"
    )


def first_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to the first valid score per user and song, without a catalog lookup."""
    return deduplicate_new_keys(
        ratings_on_scale(spark, data_dir).dropna(), ["username", *_SONG_KEY], ["seq"]
    )


def resolved_ratings(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Resolve each incoming rating's user and song ids, leaving null where the catalog has no match."""
    ratings = read_feed(spark, feed_dir or data_dir, RATING_FEED)
    return resolve_ratings(open_catalog(spark, data_dir), ratings).select(
        "seq", "user_id", "song_id"
    )


def rating_rejects(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Preview the distinct rejected keys of the rating feed, regardless of rejection reason."""
    ratings = read_feed(spark, feed_dir or data_dir, RATING_FEED)
    return plan_ratings(open_catalog(spark, data_dir), ratings).reject_set()
