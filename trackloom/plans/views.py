"""Catalog views shared across plan packages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.operators import joins
from trackloom.operators.frames import union_all
from trackloom.operators.matching import lookup_min_by_key, prefilter_by_keys
from trackloom.schema import RATINGS, Table
from trackloom.sources.catalog import Catalog
from trackloom.sources.scratch import materialize


def artist_names(catalog: Catalog) -> DataFrame:
    """Return (artist_id, artist) for each artist."""
    return catalog.artists.selectExpr("id AS artist_id", "name AS artist")


def genre_names(catalog: Catalog) -> DataFrame:
    """Return (genre_id, genre) for each genre."""
    return catalog.genres.selectExpr("id AS genre_id", "name AS genre")


def usernames(catalog: Catalog) -> DataFrame:
    """Return (user_id, username) for each user."""
    return catalog.users.selectExpr("id AS user_id", "username")


def song_titles(catalog: Catalog) -> DataFrame:
    """Return (song_id, title) for each song."""
    return catalog.songs.selectExpr("id AS song_id", "title")


def song_artists(catalog: Catalog) -> DataFrame:
    """Return (song_id, artist_id) for songs with a non-null artist id, including orphaned songs."""
    return catalog.songs.filter("artist_id IS NOT NULL").selectExpr(
        "id AS song_id", "artist_id"
    )


def songs_with_artist_names(catalog: Catalog) -> DataFrame:
    """Return (song_id, title, artist) for songs whose artist exists in the catalog."""
    songs = catalog.songs.join(artist_names(catalog), "artist_id")
    return songs.selectExpr("id AS song_id", "title", "artist")


def prefilter_artist_names(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Return at least the `artist_names` rows that match the `artist` column of `records`.

    A table above the broadcast threshold is prefiltered so the join can avoid shuffling songs.
    """
    artists = artist_names(catalog)
    if artists.count() <= joins.BROADCAST_ROWS:
        return artists
    return materialize(prefilter_by_keys(artists, records, ["artist"]))


def lookup_song_ids(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Return (artist, title, song_id) with the lowest song id for each matched spelling in `records`."""
    songs = catalog.songs.join(prefilter_artist_names(catalog, records), "artist_id")
    return lookup_min_by_key(
        records,
        songs.withColumnRenamed("id", "song_id"),
        ["artist", "title"],
        "song_id",
    )


def album_details(catalog: Catalog) -> DataFrame:
    """Return (album_id, album, artist, genre, release_date), with null for a missing artist or genre."""
    return (
        catalog.albums.join(artist_names(catalog), "artist_id", "left")
        .join(genre_names(catalog), "genre_id", "left")
        .selectExpr(
            "id AS album_id", "name AS album", "artist", "genre", "release_date"
        )
    )


def singles(catalog: Catalog) -> DataFrame:
    """Return songs that do not belong to an album."""
    return catalog.songs.filter("album_id IS NULL")


def released_songs(catalog: Catalog) -> DataFrame:
    """Return (song_id, title, artist_id, kind, album, released) for each song.

    Singles use their own release date. Tracks always use the album's, even if they have their own.
    """
    albums = catalog.albums.selectExpr(
        "id AS album_id", "name AS album", "release_date AS released"
    )
    tracks = catalog.songs.filter("album_id IS NOT NULL").join(
        albums, "album_id", "left"
    )
    song_cols = ["id AS song_id", "title", "artist_id"]
    # Singles bypass the join to avoid skew: their null album ids would all hash to one partition.
    return tracks.selectExpr(*song_cols, "'track' AS kind", "album", "released").union(
        singles(catalog).selectExpr(*song_cols, "'single'", "NULL", "release_date")
    )


def genre_links(catalog: Catalog) -> DataFrame:
    """Return distinct (song_id, genre_id) links whose genre exists in the catalog."""
    links = catalog.song_genres.distinct().join(genre_names(catalog), "genre_id")
    return links.select("song_id", "genre_id")


def scored_ratings(catalog: Catalog) -> DataFrame:
    """Return ratings whose score is within the valid range."""
    return catalog.ratings.filter(RATINGS.check)


def dated_ratings(catalog: Catalog) -> DataFrame:
    """Return ratings with a non-null date, adding a `rating_year` column."""
    ratings = catalog.ratings.filter("rating_date IS NOT NULL")
    return ratings.withColumn("rating_year", F.year("rating_date"))


def rated_pairs(catalog: Catalog) -> DataFrame:
    """Return the distinct (user_id, song_id) pairs that have a rating."""
    return catalog.ratings.select("user_id", "song_id").distinct()


def compare_row_counts(before: Catalog, after: Catalog) -> DataFrame:
    """Return (table_name, rows_before, rows_after) for the seven catalog tables."""
    counts = union_all(
        [before.row_counts("rows_before"), after.row_counts("rows_after")]
    )
    return counts.groupBy("table_name").agg(
        F.max("rows_before").alias("rows_before"),
        F.max("rows_after").alias("rows_after"),
    )


def row_key(table: Table) -> Column:
    """Format a row's primary key as a string: `7`, or `7:12` for a composite key."""
    return F.concat_ws(":", *table.primary_key).alias("row_key")
