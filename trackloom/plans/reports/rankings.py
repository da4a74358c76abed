"""The six standard reports, plus top-N charts by year, genre and month.

Rows are aggregated by id before names are joined, so popular songs do not skew the joins.
Year ranges are inclusive. Ties are broken alphabetically by name, then by lowest id, and rankings
are limited to `n` rows even within a tie. Zero counts are omitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackloom.functions.dates import in_year_range
from trackloom.functions.names import collated
from trackloom.operators.frames import count_by
from trackloom.operators.ranking import top_n, top_n_per_group
from trackloom.plans import views
from trackloom.sources.catalog import Catalog

YearRange = tuple[int, int]


def ranking_order(count_col: str, names: list[str], id_col: str) -> list[Column | str]:
    """Return the ranking sort keys: count descending, names alphabetically, then id ascending."""
    return [F.desc(count_col), *map(collated, names), id_col]


def singles_per_artist(catalog: Catalog, years: YearRange) -> DataFrame:
    """Return (artist_id, n_singles, artist) for existing artists with a single released in `years`."""
    singles = views.singles(catalog).filter(in_year_range("release_date", *years))
    counts = count_by(singles, "artist_id", name="n_singles")
    return counts.join(views.artist_names(catalog), "artist_id")


def ratings_per_song(catalog: Catalog, years: YearRange) -> DataFrame:
    """Return (song_id, n_ratings) for ratings dated in `years`, regardless of score."""
    ratings = catalog.ratings.filter(in_year_range("rating_date", *years))
    return count_by(ratings, "song_id", name="n_ratings")


def songs_per_genre(catalog: Catalog) -> DataFrame:
    """Return (genre_id, n_songs, genre) for existing genres with song links, counting every link row."""
    counts = count_by(catalog.song_genres, "genre_id", name="n_songs")
    return counts.join(views.genre_names(catalog), "genre_id")


def prolific_artists(catalog: Catalog, years: YearRange, n: int) -> DataFrame:
    """Return the top `n` artists by number of singles released in `years`."""
    sort_keys = ranking_order("n_singles", ["artist"], "artist_id")
    return top_n(singles_per_artist(catalog, years), sort_keys, n).select(
        "place", "artist", "n_singles"
    )


def last_single_in_year(catalog: Catalog, year: int) -> DataFrame:
    """Return the names of artists whose latest single was released in `year`. Albums are ignored."""
    latest_releases = (
        views.singles(catalog)
        .filter(in_year_range("release_date", year))
        .groupBy("artist_id")
        .agg(F.max("release_date").alias("latest"))
    )
    return _distinct_artist_names(
        catalog, latest_releases.filter(F.year("latest") == year)
    )


def top_genres(catalog: Catalog, n: int) -> DataFrame:
    """Return the top `n` genres by song count, including both singles and album tracks."""
    sort_keys = ranking_order("n_songs", ["genre"], "genre_id")
    return top_n(songs_per_genre(catalog), sort_keys, n).select(
        "place", "genre", "n_songs"
    )


def album_and_single_artists(catalog: Catalog) -> DataFrame:
    """Return the names of artists with both a single and an album track. Empty albums are ignored."""
    has_both = F.expr("any(album_id IS NULL) AND any(album_id IS NOT NULL) AS has_both")
    return _distinct_artist_names(
        catalog, catalog.songs.groupBy("artist_id").agg(has_both).filter("has_both")
    )


def most_rated_songs(catalog: Catalog, years: YearRange, n: int) -> DataFrame:
    """Return the top `n` songs by rating count in `years`."""
    songs = ratings_per_song(catalog, years).join(
        views.songs_with_artist_names(catalog), "song_id"
    )
    sort_keys = ranking_order("n_ratings", ["title", "artist"], "song_id")
    return top_n(songs, sort_keys, n).select("place", "title", "artist", "n_ratings")


def most_engaged_users(catalog: Catalog, years: YearRange, n: int) -> DataFrame:
    """Return the top `n` users by rating count in `years`."""
    users = (
        catalog.ratings.filter(in_year_range("rating_date", *years))
        .groupBy("user_id")
        .agg(F.count("*").alias("n_rated"))
        .join(views.usernames(catalog), "user_id")
    )
    sort_keys = ranking_order("n_rated", ["username"], "user_id")
    return top_n(users, sort_keys, n).select("place", "username", "n_rated")


def _distinct_artist_names(catalog: Catalog, artists: DataFrame) -> DataFrame:
    return (
        views.artist_names(catalog)
        .join(artists, "artist_id")
        .select("artist")
        .distinct()
    )


def prolific_artists_by_year(catalog: Catalog, n: int) -> DataFrame:
    """Return the top `n` artists per year by number of singles released."""
    counts = (
        views.singles(catalog)
        .filter("release_date IS NOT NULL")
        .groupBy(F.year("release_date").alias("release_year"), "artist_id")
        .agg(F.count("*").alias("n_singles"))
        .join(views.artist_names(catalog), "artist_id")
    )
    chart = top_n_per_group(
        counts, "release_year", ranking_order("n_singles", ["artist"], "artist_id"), n
    )
    return chart.select("release_year", "place", "artist_id", "artist", "n_singles")


def most_rated_songs_by_genre(catalog: Catalog, years: YearRange, n: int) -> DataFrame:
    """Return the top `n` songs per genre by rating count in `years`."""
    counts = (
        ratings_per_song(catalog, years)
        .join(views.song_titles(catalog), "song_id")
        .join(catalog.song_genres.distinct(), "song_id")
    )
    return (
        top_n_per_group(
            counts, "genre_id", ranking_order("n_ratings", ["title"], "song_id"), n
        )
        .join(views.genre_names(catalog), "genre_id")
        .select("genre_id", "place", "genre", "song_id", "title", "n_ratings")
    )


def monthly_song_chart(catalog: Catalog, n: int) -> DataFrame:
    """Return each month's `n` most rated songs, with prior-month rank and cumulative months charted."""
    counts = (
        views.dated_ratings(catalog)
        .groupBy(F.trunc("rating_date", "month").alias("chart_month"), "song_id")
        .agg(F.count("*").alias("n_ratings"))
        .join(views.song_titles(catalog), "song_id")
    )
    chart = top_n_per_group(
        counts, "chart_month", ranking_order("n_ratings", ["title"], "song_id"), n
    )
    song_window = Window.partitionBy("song_id").orderBy("chart_month")
    charted_last_month = F.lag("chart_month").over(song_window) == F.add_months(
        "chart_month", -1
    )
    return chart.select(
        "chart_month",
        "place",
        "song_id",
        "title",
        "n_ratings",
        F.when(charted_last_month, F.lag("place").over(song_window)).alias(
            "previous_place"
        ),
        F.count("*").over(song_window).alias("months_charted"),
    )
