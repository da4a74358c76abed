"""Discovery jobs that run on a directory of catalog tables.

`data_dir` is never modified. Model evaluation jobs publish their output and a `_quality` table
under `out_dir` (by default a new path in the cluster's shared directory) and log the metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackloom.plans.discovery import audiences, genres, offsets, recommendations
from trackloom.sources.scratch import scratch_scope
from trackloom.sources.store import CatalogStore, open_catalog, open_sized_catalog


def co_rated_songs(
    spark: SparkSession, data_dir: str, n: int = 5, min_shared: int = 3
) -> DataFrame:
    """Compute "listeners also rated": the `n` most similar songs for each song.

    Uses the Jaccard similarity of the songs' raters, so popular songs do not dominate every list. A
    pair needs at least `min_shared` raters in common.
    """
    return audiences.co_rated_songs(open_catalog(spark, data_dir), n, min_shared)


def lookalike_users(
    spark: SparkSession, data_dir: str, threshold: float = 0.7, min_songs: int = 10
) -> DataFrame:
    """Flag potential duplicate accounts.

    Returns pairs of users with at least `min_songs` rated songs each and a Jaccard similarity of at
    least `threshold`.
    """
    return audiences.lookalike_users(
        open_catalog(spark, data_dir), threshold, min_songs
    )


def dense_rating_core(
    spark: SparkSession, data_dir: str, min_degree: int = 5
) -> DataFrame:
    """Compute the k-core by iteratively removing users and songs with degree below `min_degree`.

    The result is dense enough to train and compare models on. Returns one row per remaining user and
    song.
    """
    return audiences.dense_core(open_catalog(spark, data_dir), min_degree)


def artist_scenes(
    spark: SparkSession, data_dir: str, min_shared: int = 3, min_percent: int = 8
) -> DataFrame:
    """Group artists into scenes, the connected components of the listener overlap graph.

    Returns every artist with the id and size of their scene.
    """
    return audiences.artist_scenes(
        open_sized_catalog(spark, data_dir), min_shared, min_percent
    )


def artist_centrality(
    spark: SparkSession, data_dir: str, min_shared: int = 3, iterations: int = 20
) -> DataFrame:
    """Compute each artist's PageRank in the listener overlap graph.

    A high score indicates an artist connected to many audiences. Artists with no edges are omitted.
    """
    return audiences.artist_centrality(
        open_sized_catalog(spark, data_dir), min_shared, iterations
    )


def adjusted_song_scores(
    spark: SparkSession, data_dir: str, passes: int = 10, damping: int = 5
) -> DataFrame:
    """Adjust song scores for user rating bias.

    Returns each song's raw mean and a bias-adjusted score that is damped for songs with few ratings.
    """
    return offsets.adjusted_song_scores(
        open_sized_catalog(spark, data_dir), passes, damping
    )


def taste_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 8, min_songs: int = 10
) -> DataFrame:
    """Cluster active users into `n_segments` segments by genre preference.

    Returns each user's `segment` and their `distance` from its centroid. Smaller distances indicate
    more typical members.
    """
    return genres.taste_segments(
        open_sized_catalog(spark, data_dir), n_segments, min_songs
    )


@scratch_scope()
def predict_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_test_day: str = "2022-07-01",
) -> DataFrame:
    """Backtest rating predictions, training on the ratings before `first_test_day`.

    Returns a prediction for every user-song pair rated on or after that day, and reports the RMSE
    alongside a global mean baseline.
    """
    result = offsets.backtest_predictions(
        open_sized_catalog(spark, data_dir), first_test_day
    )
    return result.publish(CatalogStore.at(spark, out_dir), "predicted_ratings")


@scratch_scope()
def recommend_songs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_test_day: str = "2022-07-01",
    n: int = 10,
    min_songs: int = 5,
) -> DataFrame:
    """Recommend `n` unrated songs to each active user based on the ratings before `first_test_day`.

    Reports how many recommendations were rated in the test period, alongside a popularity baseline.
    """
    catalog = open_catalog(spark, data_dir)
    result = recommendations.backtest_recommendations(
        catalog, first_test_day, n, min_songs
    )
    return result.publish(CatalogStore.at(spark, out_dir), "recommended_songs")


@scratch_scope()
def suggest_genres(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_year: int = 2022,
) -> DataFrame:
    """Suggest a genre for each unlabeled song, with a `confidence` score for editorial review.

    Also predicts genres for the singles of `test_year`, with their labels held out, and reports the
    accuracy.
    """
    result = genres.backtest_genre_suggestions(
        open_sized_catalog(spark, data_dir), test_year
    )
    return result.publish(CatalogStore.at(spark, out_dir), "suggested_genres")
