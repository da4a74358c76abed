"""Model ratings as a global mean plus offsets (bias terms) for the song, user and other groups.

Each set of offsets is fitted in turn to the residuals of the others, and is damped towards zero
for groups with few ratings (the baseline predictors of Koren, 2008).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.operators.joins import skew_join
from trackloom.plans import views
from trackloom.plans.discovery.evaluation import EvaluationResult, split_by_date
from trackloom.schema import MAX_SCORE, MIN_SCORE
from trackloom.sources.catalog import Catalog
from trackloom.sources.scratch import materialize

_USER_SONG_KEY = ["user_id", "song_id"]
_PASSES_PER_CHECKPOINT = 3

# Regularization for predictions: the rating count at which a group's offset is half its mean residual.
_ARTIST_DAMPING = 10
_SONG_DAMPING = 3
_USER_DAMPING = 2
_TASTE_DAMPING = 5


def _mean_score(ratings: DataFrame) -> float:
    return ratings.agg(F.avg("rating")).first()[0] or (MIN_SCORE + MAX_SCORE) / 2


def _fit_offsets(residuals: DataFrame, key: str, damping: int) -> DataFrame:
    """Compute the damped mean residual per `key` as `offset`. Each input `residual` sums `n` ratings."""
    return residuals.groupBy(key).agg(
        F.expr(f"sum(residual) / (sum(n) + {damping}) AS offset")
    )


def _fit_nested_offsets(
    residuals: DataFrame, group: str, group_damping: int, damping: int
) -> DataFrame:
    """Add the `offset` of each row's `group`, and an `own_offset` fitted to the remaining residual."""
    joined = skew_join(
        residuals, _fit_offsets(residuals, group, group_damping), group, "left"
    ).fillna(0, "offset")
    return joined.selectExpr(
        "*", f"(residual - n * offset) / (n + {damping}) AS own_offset"
    )


def adjusted_song_scores(catalog: Catalog, passes: int, damping: int) -> DataFrame:
    """Return each song's mean rating and its rating adjusted for user bias.

    User offsets start at zero. Song and user offsets are then fitted alternately.
    """
    ratings = views.scored_ratings(catalog)
    mean = _mean_score(ratings)
    residuals = ratings.select(
        *_USER_SONG_KEY, (F.col("rating") - mean).alias("residual"), F.lit(1).alias("n")
    )
    cardinalities = ratings.agg(
        *(F.approx_count_distinct(key).alias(key) for key in _USER_SONG_KEY)
    ).first()

    def refit_offsets(key: str, fixed_key: str, fixed_offsets: DataFrame) -> DataFrame:
        joined = skew_join(
            residuals, fixed_offsets, fixed_key, lookup_rows=cardinalities[fixed_key]
        )
        return _fit_offsets(
            joined.selectExpr(key, "residual - offset AS residual", "n"), key, damping
        )

    song_offsets = _fit_offsets(residuals, "song_id", damping)
    for iteration in range(1, passes):
        song_offsets = refit_offsets(
            "song_id", "user_id", refit_offsets("user_id", "song_id", song_offsets)
        )
        # Passes within the same query plan reuse the two shuffles of the ratings.
        if iteration % _PASSES_PER_CHECKPOINT == 0:
            song_offsets = materialize(song_offsets)
    raw_scores = ratings.groupBy("song_id").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    adjusted_scores = song_offsets.select(
        "song_id", (F.col("offset") + mean).alias("adjusted_rating")
    )
    return raw_scores.join(adjusted_scores, "song_id")


def predict_scores(catalog: Catalog, pairs: DataFrame) -> DataFrame:
    """Predict a score for each of the distinct (user_id, song_id) `pairs` from the catalog's ratings.

    Uses artist, song, user and user-genre offsets, with each rating split evenly across its song's
    genres. The offsets come from two aggregations of the ratings: by song and by (user, genre).
    Missing offsets default to zero, so every pair gets a prediction.
    """
    ratings = views.scored_ratings(catalog)
    mean = _mean_score(ratings)
    rating_count = F.count("*").alias("n")

    song_residuals = materialize(
        ratings.groupBy("song_id")
        .agg(F.sum(F.col("rating") - mean).alias("residual"), rating_count)
        .join(views.song_artists(catalog), "song_id", "full")
        .fillna(0, ["residual", "n"])
    )
    song_scores = materialize(
        _fit_nested_offsets(
            song_residuals, "artist_id", _ARTIST_DAMPING, _SONG_DAMPING
        ).select("song_id", (F.expr("offset + own_offset") + mean).alias("song_score"))
    )
    weight_expr = "1 / count(*) OVER (PARTITION BY song_id) AS weight"
    genre_weights = materialize(
        catalog.song_genres.distinct().selectExpr("*", weight_expr)
    )
    taste_residuals = materialize(
        ratings.join(
            materialize(
                song_scores.join(genre_weights, "song_id", "left").fillna(1, "weight")
            ),
            "song_id",
        )
        .groupBy("user_id", "genre_id")
        .agg(
            F.expr("sum(weight * (rating - song_score)) AS residual"),
            F.sum("weight").alias("n"),
        )
    )
    taste_offsets = _fit_nested_offsets(
        taste_residuals, "user_id", _USER_DAMPING, _TASTE_DAMPING
    )

    genre_affinity = (
        pairs.join(genre_weights, "song_id")
        .join(taste_offsets, ["user_id", "genre_id"])
        .groupBy(*_USER_SONG_KEY)
        .agg(F.expr("sum(weight * own_offset) AS own_offset"))
    )
    scored = pairs.join(genre_affinity, _USER_SONG_KEY, "left").join(
        song_scores, "song_id", "left"
    )
    scored = skew_join(
        scored,
        _fit_offsets(taste_residuals, "user_id", _USER_DAMPING),
        "user_id",
        "left",
    )
    score = (
        F.coalesce("song_score", F.lit(mean))
        + F.zeroifnull("offset")
        + F.zeroifnull("own_offset")
    )
    clamped_score = F.least(F.greatest(score, F.lit(MIN_SCORE)), F.lit(MAX_SCORE))
    return scored.select(*_USER_SONG_KEY, F.round(clamped_score, 4).alias("predicted"))


def backtest_predictions(catalog: Catalog, first_test_day: str) -> EvaluationResult:
    """Train on the ratings before `first_test_day` and predict those on or after it.

    Reports the root mean squared error of the model and of a global mean baseline.
    """
    train, test = split_by_date(catalog, first_test_day)
    test_ratings = views.scored_ratings(test)
    predictions = materialize(
        predict_scores(train, test_ratings.select(*_USER_SONG_KEY).distinct())
    )
    estimates = {
        "rmse": F.col("predicted"),
        "rmse_of_mean": _mean_score(views.scored_ratings(train)),
    }
    metrics = test_ratings.join(predictions, _USER_SONG_KEY).agg(
        F.count("*").alias("n_tests"),
        *(
            F.sqrt(F.avg((F.col("rating") - estimate) ** 2)).alias(name)
            for name, estimate in estimates.items()
        ),
    )
    return EvaluationResult(predictions, metrics)
