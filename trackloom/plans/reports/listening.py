"""Song rating and listener behavior reports.

Ratings are aggregated before they are joined or sorted. Windows partitioned by user or group run
on daily or monthly aggregates, so partition size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackloom.operators.frames import union_all
from trackloom.operators.ranking import top_n
from trackloom.plans import views
from trackloom.schema import MAX_SCORE, MIN_SCORE, RATINGS
from trackloom.sources.catalog import Catalog

_SCORES = range(MIN_SCORE, MAX_SCORE + 1)


def song_rating_summary(catalog: Catalog) -> DataFrame:
    """Return the rating count, count per score, mean and median for each song.

    The exact median is derived from the five-bucket score histogram, which avoids a sort.
    """
    count_cols = [f"n_{score}" for score in _SCORES]
    song_stats = (
        views.scored_ratings(catalog)
        .groupBy("song_id")
        .agg(
            F.count("*").alias("n_ratings"),
            *(F.expr(f"count_if(rating = {score}) AS n_{score}") for score in _SCORES),
            F.avg("rating").alias("mean_rating"),
        )
    )

    def score_at(position: str) -> Column:
        terms = (
            f"int({' + '.join(count_cols[:i])} < {position})"
            for i in range(1, len(count_cols))
        )
        return F.expr(" + ".join([str(MIN_SCORE), *terms]))

    median = (score_at("(n_ratings + 1) DIV 2") + score_at("n_ratings DIV 2 + 1")) / 2
    return (
        views.song_titles(catalog)
        .join(song_stats.withColumn("median_rating", median), "song_id", "left")
        .fillna(0, ["n_ratings", *count_cols])
    )


def best_rated_albums(catalog: Catalog, n: int, min_ratings: int) -> DataFrame:
    """Return the top `n` albums by mean score, among those with at least `min_ratings` track ratings."""
    album_stats = (
        views.scored_ratings(catalog)
        .groupBy("song_id")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
        .join(catalog.songs.selectExpr("id AS song_id", "album_id"), "song_id")
        .groupBy("album_id")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.count("*").alias("n_tracks_rated"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
        .filter(F.col("n_ratings") >= min_ratings)
        .join(
            catalog.albums.selectExpr("id AS album_id", "name AS album", "artist_id"),
            "album_id",
        )
        .join(views.artist_names(catalog), "artist_id", "left")
    )
    return top_n(
        album_stats, [F.desc("mean_rating"), F.desc("n_ratings"), "album_id"], n
    ).select(
        "place",
        "album_id",
        "album",
        "artist",
        "n_ratings",
        "n_tracks_rated",
        "mean_rating",
    )


def rating_age_profile(catalog: Catalog) -> DataFrame:
    """Summarize the days from release to rating, by release year and song kind.

    `n_early` counts ratings dated before the release. The percentiles are exact.
    """
    group_cols = ["release_year", "kind"]
    age_counts = (
        views.dated_ratings(catalog)
        .groupBy("song_id", "rating_date")
        .count()
        .join(views.released_songs(catalog).filter("released IS NOT NULL"), "song_id")
        .withColumns(
            {
                "release_year": F.year("released"),
                "age": F.datediff("rating_date", "released"),
            }
        )
        .groupBy(*group_cols, "age")
        .agg(F.sum("count").alias("n"))
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = age_counts.select(
        "*",
        F.sum("n").over(group_window.orderBy("age")).alias("n_up_to"),
        F.sum("n").over(group_window).alias("n_ratings"),
    )
    return cumulative_counts.groupBy(*group_cols, "n_ratings").agg(
        F.expr("sum(if(age < 0, n, 0)) AS n_early"),
        F.expr(
            "min(age) FILTER (WHERE n_up_to * 100 >= n_ratings * 50) AS median_days"
        ),
        F.expr("min(age) FILTER (WHERE n_up_to * 100 >= n_ratings * 90) AS p90_days"),
    )


def user_profiles(catalog: Catalog) -> DataFrame:
    """Return each user's activity, mean score, number of artists rated and most rated genre."""
    activity = catalog.ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.expr(f"avg(rating) FILTER (WHERE {RATINGS.check}) AS mean_rating"),
        F.min("rating_date").alias("first_rated"),
        F.max("rating_date").alias("last_rated"),
    )
    user_songs = views.rated_pairs(catalog)
    artist_counts = (
        user_songs.join(views.song_artists(catalog), "song_id")
        .groupBy("user_id")
        .agg(F.count_distinct("artist_id").alias("n_artists"))
    )
    top_genres = (
        user_songs.join(catalog.song_genres.distinct(), "song_id")
        .groupBy("user_id", "genre_id")
        .count()
        .groupBy("user_id")
        .agg(
            F.min_by("genre_id", F.struct(-F.col("count"), "genre_id")).alias(
                "top_genre_id"
            )
        )
    )
    profiles = views.usernames(catalog)
    for metrics in (activity, artist_counts, top_genres):
        profiles = profiles.join(metrics, "user_id", "left")
    return profiles.fillna(0, ["n_ratings", "n_artists"])


def rating_totals_by_genre_year(catalog: Catalog) -> DataFrame:
    """Return rating count, distinct users and mean score by (genre, year), genre, year and overall.

    A cube would overcount ratings of multi-genre songs in the yearly and overall totals. Instead,
    each rating is also included once with a null genre, and only the year is rolled up.
    """
    ratings = views.dated_ratings(catalog).filter(RATINGS.check)
    expanded_ratings = union_all(
        [ratings, ratings.join(catalog.song_genres.distinct(), "song_id")]
    )
    user_totals = expanded_ratings.groupingSets(
        [["user_id", "genre_id", "rating_year"], ["user_id", "genre_id"]],
        "user_id",
        "genre_id",
        "rating_year",
    ).agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    has_genre = F.isnotnull("genre_id")
    has_year = F.isnotnull("rating_year")
    grain = (
        F.when(has_genre & has_year, "genre_year")
        .when(has_genre, "genre")
        .when(has_year, "year")
    )
    totals = user_totals.groupBy("genre_id", "rating_year").agg(
        F.sum("n").alias("n_ratings"),
        F.count("*").alias("n_users"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )
    return totals.select(grain.otherwise("all").alias("grain"), "*")


def user_retention(catalog: Catalog) -> DataFrame:
    """Compute monthly cohort retention, grouping users by the month of their first rating."""
    first_month = F.min("month").over(Window.partitionBy("user_id"))
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort_month"))
    month_offset = F.months_between("month", "cohort_month").cast("int")
    return (
        views.dated_ratings(catalog)
        .select("user_id", F.trunc("rating_date", "month").alias("month"))
        .distinct()
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", month_offset.alias("months_later"))
        .agg(F.count("*").alias("n_users"))
        .withColumn("share", F.col("n_users") / cohort_size)
    )


def rating_streaks(catalog: Catalog) -> DataFrame:
    """Return each user's count of daily rating streaks and longest streak (the earliest on ties)."""
    user_window = Window.partitionBy("user_id")
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_id = F.unix_date("rating_date") - F.row_number().over(
        user_window.orderBy("rating_date")
    )
    streaks = (
        views.dated_ratings(catalog)
        .groupBy("user_id", "rating_date")
        .count()
        .withColumn("run", streak_id)
        .groupBy("user_id", "run")
        .agg(
            F.min("rating_date").alias("streak_start"),
            F.count("*").alias("streak_days"),
            F.sum("count").alias("streak_ratings"),
        )
    )
    longest_streak = F.min_by(
        F.struct("streak_start", "streak_days", "streak_ratings"),
        F.struct(-F.col("streak_days"), "streak_start"),
    )
    return (
        streaks.groupBy("user_id")
        .agg(F.count("*").alias("n_streaks"), longest_streak.alias("longest"))
        .select("user_id", "n_streaks", "longest.*")
    )
