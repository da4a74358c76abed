"""Data quality checks and profiling for a delivery, without loading it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackloom.functions.dates import parse_date
from trackloom.functions.names import collated
from trackloom.functions.scores import parse_score, get_score_error
from trackloom.operators.frames import count_by, union_all
from trackloom.operators.joins import skew_join
from trackloom.operators.matching import (
    min_by_collated_key,
    lookup_min_by_key,
    build_match_key,
)
from trackloom.operators.numbering import number_rows
from trackloom.plans.ingest.singles import has_genre
from trackloom.plans.views import artist_names, lookup_song_ids, genre_names
from trackloom.schema import ALBUMS, ARTISTS, GENRES, SONGS, USERS, Table
from trackloom.sources.catalog import Catalog
from trackloom.sources.scratch import materialize

_SONG_KEY = ["artist", "title"]


def count_malformed_values(
    singles: DataFrame, albums: DataFrame, users: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count malformed values by feed, field and problem, scanning each batch once.

    Each value is validated independently, so one record can be counted several times. `first_seq`
    identifies an example record.
    """
    checks_by_feed = {
        "single_feed": (
            singles,
            _names("title", F.array("title"), SONGS),
            _names("artist", F.array("artist"), ARTISTS),
            _names("genre", F.col("genres"), GENRES),
            F.array(_make_finding("genre", F.when(~has_genre(), "no_genre"))),
            _check_date("release_date"),
        ),
        "album_feed": (
            albums,
            _names("title", F.array("title"), ALBUMS),
            _names("artist", F.array("artist"), ARTISTS),
            _names("genre", F.array("genre"), GENRES),
            _names("track", F.col("tracks"), SONGS),
            _check_date("release_date"),
        ),
        "user_feed": (users, _names("username", F.array("username"), USERS)),
        "rating_feed": (
            ratings,
            _names("username", F.array("username"), USERS),
            _names("artist", F.array("song.artist"), ARTISTS),
            _names("title", F.array("song.title"), SONGS),
            _check_value("stars", get_score_error("stars")),
            _check_date("rating_date"),
        ),
    }
    findings = union_all(
        batch.select(
            F.lit(feed).alias("feed"), "seq", F.inline(_filter_failed_checks(checks))
        )
        for feed, (batch, *checks) in checks_by_feed.items()
    )
    return findings.groupBy("feed", "field", "problem").agg(
        F.count("*").alias("n_values"), F.min("seq").alias("first_seq")
    )


def _make_finding(field: str, error: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), error.alias("problem"))


def _names(field: str, names: Column, table: Table) -> Column:
    def check_name(name: Column) -> Column:
        too_long = F.char_length(name) > table.max_chars
        return _make_finding(
            field, F.when(name.isNull(), "missing").when(too_long, "too_long")
        )

    return F.transform(F.coalesce(names, F.array()), check_name)


def _check_value(field: str, error: Column) -> Column:
    return F.array(
        _make_finding(field, F.when(F.isnull(field), "missing").otherwise(error))
    )


def _check_date(field: str) -> Column:
    return _check_value(field, F.when(parse_date(field).isNull(), "bad_date"))


def _filter_failed_checks(checks: list[Column]) -> Column:
    return F.filter(F.concat(*checks), lambda finding: finding["problem"].isNotNull())


def find_artist_spelling_variants(
    singles: DataFrame, albums: DataFrame, ratings: DataFrame
) -> DataFrame:
    """For artists with multiple spellings in the feeds, return each variant and the most frequent one."""
    artist_dfs = [
        singles.select("artist"),
        albums.select("artist"),
        ratings.select("song.artist"),
    ]
    spelling_counts = (
        union_all(artist_dfs)
        .filter("artist IS NOT NULL")
        .groupBy(F.col("artist").alias("spelling"))
        .agg(F.count("*").alias("n_uses"))
    )
    name_window = Window.partitionBy(collated("spelling"))
    most_used = F.min_by("spelling", F.struct(-F.col("n_uses"), "spelling"))
    return spelling_counts.select(
        "spelling",
        most_used.over(name_window).alias("usual_spelling"),
        "n_uses",
        F.count("*").over(name_window).alias("n_spellings"),
    ).filter("n_spellings > 1")


def find_conflicting_scores(ratings: DataFrame) -> DataFrame:
    """Find (user, song) pairs with conflicting valid scores. A load keeps only the first score."""
    key = ["username", *_SONG_KEY]
    valid_ratings = (
        ratings.filter(parse_date("rating_date").isNotNull())
        .select("seq", "username", "song.*", parse_score("stars").alias("rating"))
        .dropna()
    )
    groups = valid_ratings.groupBy(*build_match_key(valid_ratings, key)).agg(
        F.min(F.struct("seq", "rating", *key)).alias("first"),
        F.max(F.struct("seq", "rating")).alias("last"),
        (F.min("rating") < F.max("rating")).alias("differ"),
        F.count("*").alias("n_rows"),
    )
    return groups.filter("differ").selectExpr(
        "first.seq AS first_seq",
        "last.seq AS last_seq",
        *(f"first.{column}" for column in key),
        "first.rating AS first_rating",
        "last.rating AS last_rating",
        "n_rows",
    )


def rank_missing_songs(catalog: Catalog, ratings: DataFrame) -> DataFrame:
    """Rank rated songs that are missing from the catalog by their number of distinct users."""
    incoming = ratings.select("seq", "username", "song.*").dropna(subset=_SONG_KEY)
    unmatched = materialize(
        incoming.join(lookup_song_ids(catalog, incoming), _SONG_KEY, "anti")
    )
    song_keys = unmatched.selectExpr("seq AS first_seq", *_SONG_KEY)
    rating_counts = (
        unmatched.join(
            min_by_collated_key(song_keys, _SONG_KEY, "first_seq"), _SONG_KEY
        )
        .groupBy("first_seq", collated("username").alias("user"))
        .count()
        .groupBy("first_seq")
        .agg(F.sum("count").alias("n_rows"), F.count("user").alias("n_users"))
    )
    artists = lookup_min_by_key(
        unmatched, artist_names(catalog), ["artist"], "artist_id"
    )
    songs = rating_counts.join(song_keys, "first_seq").join(artists, "artist", "left")
    return number_rows(
        songs, [F.desc("n_users"), "first_seq"], "place"
    ).rows.selectExpr(
        "first_seq",
        "place",
        *_SONG_KEY,
        "n_rows",
        "n_users",
        "artist_id IS NOT NULL AS artist_known",
    )


def diff_resent_singles(catalog: Catalog, singles: DataFrame) -> DataFrame:
    """Compare the release date and genres of resent singles with those of the stored songs."""
    resent = materialize(
        singles.join(lookup_song_ids(catalog, singles), _SONG_KEY).select(
            "seq", "song_id", "genres", parse_date("release_date").alias("sent_date")
        )
    )
    genre = collated("genre").alias("genre")
    incoming_genres = (
        resent.select("seq", "song_id", F.explode("genres").alias("genre"))
        .select("seq", "song_id", genre)
        .dropna()
        .distinct()
    )
    stored_genres = (
        catalog.song_genres.distinct()
        .join(resent.select("song_id").distinct(), "song_id", "semi")
        .join(genre_names(catalog), "genre_id")
        .select("song_id", genre, F.lit(True).alias("is_stored"))
        .dropna()
        .distinct()
    )
    incoming_counts = (
        incoming_genres.join(stored_genres, ["song_id", "genre"], "left")
        .groupBy("seq")
        .agg(F.count("*").alias("n_sent"), F.count("is_stored").alias("n_common"))
    )
    stored_counts = count_by(stored_genres, "song_id", name="n_stored")
    songs = catalog.songs.withColumnRenamed("id", "song_id").join(
        stored_counts, "song_id", "left"
    )
    return skew_join(
        resent.join(incoming_counts, "seq", "left"), songs, "song_id"
    ).selectExpr(
        "seq",
        "song_id",
        "album_id IS NOT NULL AS is_track",
        "datediff(sent_date, release_date) AS days_apart",
        "zeroifnull(n_sent) - zeroifnull(n_common) AS n_genres_new",
        "zeroifnull(n_stored) - zeroifnull(n_common) AS n_genres_absent",
    )
