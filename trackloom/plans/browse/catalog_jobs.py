"""Catalog queries for drilling down into the figures in a report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.functions.dates import in_year_range
from trackloom.functions.names import collated
from trackloom.operators.frames import count_by
from trackloom.operators.numbering import number_rows
from trackloom.operators.ranking import top_n
from trackloom.plans import views
from trackloom.plans.browse.lookups import find_releases
from trackloom.plans.reports import rankings
from trackloom.sources.store import open_catalog

EXAMPLE_REQUESTS = (
    ("velmora quindle", "LANTERNS OVER QUINDLE CAFE"),
    ("Ostrevane House Ensemble", "Window (Balen Session)"),
    ("The Pemmiwicks", "Zorrowin Snowdrift"),
    ("The Pemmiwicks", "Marmot on the Tramline", "guest"),
)


def stored_table(spark: SparkSession, data_dir: str, table: str = "songs") -> DataFrame:
    """Read one catalog table with its declared schema."""
    return open_catalog(spark, data_dir)[table]


def song_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every song's id and title, reading only those columns."""
    return views.song_titles(open_catalog(spark, data_dir))


def stored_singles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the songs that do not belong to an album."""
    return views.singles(open_catalog(spark, data_dir)).drop("album_id")


def credited_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the songs with the artist name that feeds use to reference them."""
    return views.songs_with_artist_names(open_catalog(spark, data_dir))


def release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's release year, taken from the song or its album, or null if unknown."""
    songs = views.released_songs(open_catalog(spark, data_dir))
    return songs.select("song_id", F.year("released").alias("release_year"))


def song_genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song id and genre name for each row of `song_genres`."""
    catalog = open_catalog(spark, data_dir)
    return catalog.song_genres.join(views.genre_names(catalog), "genre_id").select(
        "song_id", "genre"
    )


def songs_by_key(
    spark: SparkSession,
    data_dir: str,
    genre: str | None = None,
    artist: str | None = None,
    title: str | None = None,
) -> DataFrame:
    """Filter songs by any combination of genre, artist and title, using collated comparison.

    If no filter is given, list the songs in the largest genre.
    """
    catalog = open_catalog(spark, data_dir)
    songs = catalog.songs.withColumnRenamed("id", "song_id")
    use_top_genre = {genre, artist, title} == {None}
    if use_top_genre:
        top_genre = rankings.top_genres(catalog, 1).first()
        genre = top_genre and top_genre.genre
    if use_top_genre or genre is not None:
        songs = songs.join(
            song_genre_names(spark, data_dir).filter(collated("genre") == genre),
            "song_id",
            "semi",
        )
    if artist is not None:
        songs = songs.join(
            views.artist_names(catalog).filter(collated("artist") == artist),
            "artist_id",
            "semi",
        )
    if title is not None:
        songs = songs.filter(collated("title") == title)
    return songs.select("song_id", "title")


def lookup_releases(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[Sequence[str | None]] = EXAMPLE_REQUESTS,
) -> DataFrame:
    """Look up songs and albums by artist and title, with each song's rating count.

    A request is an artist, a title and an optional username that limits the count to that user's ratings.
    Requests are numbered from 1. On the command line, pass them as JSON.
    """
    rows = [
        (request_no, *[*request, None][:3])
        for request_no, request in enumerate(requests, start=1)
    ]
    requests_df = spark.createDataFrame(
        rows, "request_no int, artist string, title string, username string"
    )
    return find_releases(open_catalog(spark, data_dir), requests_df)


def longest_albums(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top `n` albums by stored track count."""
    catalog = open_catalog(spark, data_dir)
    albums = catalog.albums.selectExpr("id AS album_id", "name AS album").join(
        count_by(catalog.songs, "album_id", name="n_tracks"), "album_id"
    )
    return top_n(albums, rankings.ranking_order("n_tracks", ["album"], "album_id"), n)


def artist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct artist names alphabetically, with the id each resolves to during ingestion."""
    artists = views.artist_names(open_catalog(spark, data_dir)).filter(
        "artist IS NOT NULL"
    )
    distinct_names = artists.groupBy(collated("artist")).agg(
        F.min(F.struct("artist_id", "artist")).alias("first"),
        F.count("*").alias("n_rows"),
    )
    return distinct_names.select("first.*", "n_rows").orderBy(collated("artist"))


def artists_by_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artists who have songs by song count, breaking ties alphabetically."""
    catalog = open_catalog(spark, data_dir)
    song_counts = count_by(catalog.songs, "artist_id", name="n_songs")
    order_by = rankings.ranking_order("n_songs", ["artist"], "artist_id")
    return number_rows(
        views.artist_names(catalog).join(song_counts, "artist_id"), order_by, "place"
    ).rows


def artists_with_singles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the artists who have released at least one single."""
    catalog = open_catalog(spark, data_dir)
    artist_ids = views.singles(catalog).select("artist_id").distinct()
    return views.artist_names(catalog).join(artist_ids, "artist_id", "semi")


def artist_ids_in_both_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the artist ids referenced by both a single and an album track, including orphaned ids."""
    songs = open_catalog(spark, data_dir).songs.filter("artist_id IS NOT NULL")
    album_artist_ids = (
        songs.filter("album_id IS NOT NULL").select("artist_id").distinct()
    )
    return album_artist_ids.intersect(
        songs.filter("album_id IS NULL").select("artist_id").distinct()
    )


def singles_per_artist(
    spark: SparkSession, data_dir: str, first_year: int = 2015, last_year: int = 2020
) -> DataFrame:
    """Count singles per artist in a range of years, with no top-n limit."""
    return rankings.singles_per_artist(
        open_catalog(spark, data_dir), (first_year, last_year)
    )


def latest_single_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release date of each artist's latest single."""
    singles = views.singles(open_catalog(spark, data_dir)).dropna(
        subset=["artist_id", "release_date"]
    )
    return singles.groupBy("artist_id").agg(F.max("release_date").alias("latest"))


def dormant_artists(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """List the artists whose latest single was released before a given year."""
    return latest_single_dates(spark, data_dir).filter(F.year("latest") < year)


def ratings_in_years(
    spark: SparkSession, data_dir: str, first_year: int = 2018, last_year: int = 2021
) -> DataFrame:
    """List the ratings given in a range of years."""
    return open_catalog(spark, data_dir).ratings.filter(
        in_year_range("rating_date", first_year, last_year)
    )


def ratings_per_song(
    spark: SparkSession, data_dir: str, first_year: int = 2018, last_year: int = 2021
) -> DataFrame:
    """Count ratings per song in a range of years, with no top-n limit."""
    return rankings.ratings_per_song(
        open_catalog(spark, data_dir), (first_year, last_year)
    )


def rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct (user, song) pairs that have a rating."""
    return views.rated_pairs(open_catalog(spark, data_dir))


def named_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ratings with the title and artist of their song."""
    catalog = open_catalog(spark, data_dir)
    ratings = catalog.ratings.join(views.songs_with_artist_names(catalog), "song_id")
    return ratings.select("user_id", "artist", "title", "rating", "rating_date")
