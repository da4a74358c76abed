"""Approximate metrics that shuffle small, mergeable sketches instead of the raw ratings."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.operators.numbering import number_rows
from trackloom.plans import views
from trackloom.sources.catalog import Catalog
from trackloom.sources.scratch import materialize

# A HyperLogLog sketch with 2**k registers has a standard error of about 1.04 / sqrt(2**k).
_ARTIST_PRECISION = 12
_GENRE_PRECISION = 14
_SKETCH_GROUPS = 256


def artist_audience(catalog: Catalog) -> DataFrame:
    """Estimate distinct listeners per artist and year, with all-time totals under a null `rating_year`.

    The all-time estimate merges the yearly sketches. The standard error is about 1.6%.
    """
    yearly_sketches = (
        views.dated_ratings(catalog)
        .join(views.song_artists(catalog), "song_id")
        .groupBy("artist_id", "rating_year")
        .agg(F.hll_sketch_agg("user_id", _ARTIST_PRECISION).alias("sketch"))
    )
    overall_sketches = yearly_sketches.groupBy("artist_id").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return yearly_sketches.unionByName(
        overall_sketches, allowMissingColumns=True
    ).select(
        "artist_id", "rating_year", F.hll_sketch_estimate("sketch").alias("n_listeners")
    )


def estimate_genre_overlap(catalog: Catalog) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of genres with listeners.

    The ratings are scanned once to build one sketch per genre; only the sketches are self-joined.
    Both estimates have a standard error of about 1% of `n_either`.
    """
    sketches = materialize(
        catalog.ratings.join(views.genre_links(catalog), "song_id")
        .groupBy("genre_id")
        .agg(F.hll_sketch_agg("user_id", _GENRE_PRECISION).alias("sketch"))
        .withColumn("n", F.hll_sketch_estimate("sketch"))
    )
    genres = number_rows(sketches, ["genre_id"], "position").rows
    genres_a = genres.toDF("genre_id_a", "sketch_a", "n_a", "position_a")
    genres_b = genres.filter("position > 1").toDF(
        "genre_id_b", "sketch_b", "n_b", "position_b"
    )
    union_estimate = F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b"))
    return (
        genres_b.withColumn(
            "position_a", F.expr("explode(sequence(1, position_b - 1))")
        )
        .join(genres_a, "position_a")
        .withColumn(
            "n_either",
            F.least(F.greatest(union_estimate, "n_a", "n_b"), F.expr("n_a + n_b")),
        )
        .selectExpr(
            "genre_id_a", "genre_id_b", "n_either", "n_a + n_b - n_either AS n_both"
        )
    )


def find_heavy_hitter_songs(catalog: Catalog, min_share: float) -> DataFrame:
    """Return every song with at least `min_share` of all ratings, and none below half that share.

    A single scan builds frequent-items sketches whose count error is under a quarter of
    `min_share`. They are merged in two stages so that no task has to merge every partition's sketch.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = 8 * top_k
    merged_sketch = (
        catalog.ratings.groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(song_id, {max_items_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("n").alias("n"),
        )
    )
    return (
        merged_sketch.selectExpr(
            "n",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (song_id, n_ratings)",
        )
        .filter(F.col("n_ratings") >= F.col("n") * (0.75 * min_share))
        .drop("n")
    )


def engagement_quantiles(catalog: Catalog, percentiles: Sequence[int]) -> DataFrame:
    """Return the rater count and approximate `percentiles` of ratings per user for each year."""
    quantiles = [pct / 100 for pct in percentiles]
    return (
        views.dated_ratings(catalog)
        .groupBy("rating_year", "user_id")
        .count()
        .groupBy("rating_year")
        .agg(
            F.count("*").alias("n_users"),
            F.percentile_approx("count", quantiles).alias("n_ratings"),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select("rating_year", "n_users", F.inline(F.arrays_zip("pct", "n_ratings")))
        .select("rating_year", "pct", "n_users", "n_ratings")
    )
