"""User segmentation by genre preference, and genre prediction for unlabeled songs."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackloom.operators.frames import count_by, union_all
from trackloom.operators.joins import skew_join
from trackloom.operators.numbering import number_rows
from trackloom.plans import views
from trackloom.plans.discovery.evaluation import EvaluationResult
from trackloom.sources.catalog import Catalog
from trackloom.sources.scratch import materialize

_KMEANS_SEED = 7

# Weight of each signal in a genre suggestion. Votes are integers so that sums, and therefore
# ties, do not depend on row order.
_ALBUM_VOTE_WEIGHT = 2_000_000
_ARTIST_VOTE_WEIGHT = 1_000_000
_AUDIENCE_VOTE_WEIGHT = 500_000


def taste_segments(catalog: Catalog, n_segments: int, min_songs: int) -> DataFrame:
    """Cluster users who rated at least `min_songs` genre-labeled songs by their genre shares.

    `distance` is the Euclidean distance from a user's genre shares to their segment's centroid.
    """
    pairs = views.rated_pairs(catalog)
    labeled_pairs = pairs.join(
        materialize(catalog.song_genres.select("song_id").distinct()), "song_id"
    )
    active_users = count_by(labeled_pairs, "user_id", name="n_songs").filter(
        F.col("n_songs") >= min_songs
    )
    genre_shares = materialize(
        pairs.join(catalog.song_genres.distinct(), "song_id")
        .groupBy("user_id", "genre_id")
        .count()
        .join(active_users, "user_id")
        .selectExpr(
            "user_id",
            "n_songs",
            "genre_id",
            "count / sum(count) OVER (PARTITION BY user_id) AS share",
        )
    )
    segments = materialize(
        _cluster_users(materialize(_build_taste_vectors(genre_shares)), n_segments)
    )
    segmented_shares = genre_shares.join(segments, "user_id")
    centroids = (
        segmented_shares.groupBy("segment", "genre_id")
        .agg(F.sum("share").alias("total"))
        .join(segments.groupBy("segment").count(), "segment")
        .selectExpr("segment", "genre_id", "total / count AS centre")
        .withColumn("norm", F.expr("sum(centre * centre) OVER (PARTITION BY segment)"))
    )
    # |x - c|^2 = |c|^2 + sum(x * (x - 2c)), so the sum only needs the user's nonzero genre shares.
    squared_distance = F.expr(
        "greatest(max(norm) + sum(share * (share - 2 * centre)), 0)"
    )
    return (
        segmented_shares.join(materialize(centroids), ["segment", "genre_id"])
        .groupBy("user_id", "n_songs", "segment")
        .agg(F.sqrt(squared_distance).alias("distance"))
    )


def _build_taste_vectors(genre_shares: DataFrame) -> DataFrame:
    """Return (user_id, taste), where `taste` is a JSON-encoded sparse vector of genre shares."""
    genre_index = number_rows(
        genre_shares.select("genre_id").distinct(), ["genre_id"], "slot", after=-1
    )
    entries = F.sort_array(F.collect_list(F.struct("slot", "share"))).alias("entries")
    vector = f"struct(0 AS type, {genre_index.last + 1} AS size, entries.slot AS indices, entries.share AS values)"
    user_entries = (
        genre_shares.join(genre_index.rows, "genre_id").groupBy("user_id").agg(entries)
    )
    return user_entries.selectExpr(
        "user_id", f"to_json(struct({vector} AS features)) AS taste"
    )


def _cluster_users(taste_vectors: DataFrame, n_segments: int) -> DataFrame:
    """Return (user_id, segment) from k-means on the distinct taste vectors, weighted by user count."""
    distinct_vectors = materialize(count_by(taste_vectors, "taste", name="weight"))
    k = min(distinct_vectors.count(), n_segments)
    if k < 2:
        return taste_vectors.select("user_id", F.lit(0).alias("segment"))
    # Spark's k-means fails if it starts with fewer than k distinct centroids. Each init step adds more.
    kmeans = KMeans(
        k=k, initSteps=k, seed=_KMEANS_SEED, weightCol="weight", predictionCol="segment"
    )
    # Parsing JSON is the only way to build a sparse vector without leaving the JVM.
    features = F.from_json("taste", StructType().add("features", VectorUDT()))[
        "features"
    ]
    model = kmeans.fit(distinct_vectors.withColumn("features", features))
    return model.transform(taste_vectors.withColumn("features", features)).select(
        "user_id", "segment"
    )


def suggest_genres(catalog: Catalog, labels: DataFrame, songs: DataFrame) -> DataFrame:
    """Predict (song_id, genre_id, confidence) for `songs` from the (song_id, genre_id) `labels`.

    Takes a weighted vote over the genres of a song's album, its artist's other songs and its raters'
    other rated songs. `confidence` is the top genre's vote share, damped when there are few votes.
    Songs with no signal fall back to the most frequent label.
    """
    targets = catalog.songs.withColumnRenamed("id", "song_id").join(
        songs, "song_id", "semi"
    )
    albums = catalog.albums.join(views.genre_names(catalog), "genre_id", "semi")
    by_album = targets.join(albums.selectExpr("id AS album_id", "genre_id"), "album_id")

    artist_votes = _allocate_votes(
        labels.join(views.song_artists(catalog), "song_id"),
        "artist_id",
        _ARTIST_VOTE_WEIGHT,
    )
    by_artist = skew_join(targets, artist_votes, "artist_id")

    pairs = views.rated_pairs(catalog)
    user_votes = _allocate_votes(
        pairs.join(labels, "song_id"), "user_id", _AUDIENCE_VOTE_WEIGHT
    )
    rater_votes = skew_join(pairs.join(songs, "song_id", "semi"), user_votes, "user_id")
    by_audience = _allocate_votes(
        rater_votes, "song_id", _AUDIENCE_VOTE_WEIGHT, unit=_AUDIENCE_VOTE_WEIGHT
    )

    most_frequent_genre = labels.agg(F.mode("genre_id", deterministic=True)).first()[0]
    fallback = songs.withColumn("genre_id", F.lit(most_frequent_genre).cast("bigint"))

    vote_sources = (
        by_album.withColumn("votes", F.lit(_ALBUM_VOTE_WEIGHT)),
        by_artist,
        by_audience,
        fallback.withColumn("votes", F.lit(1)),
    )
    return (
        union_all(df.select("song_id", "genre_id", "votes") for df in vote_sources)
        .groupBy("song_id", "genre_id")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("song_id")
        .agg(
            F.min_by("genre_id", F.struct(-F.col("votes"), "genre_id")).alias(
                "genre_id"
            ),
            (
                F.max("votes") / F.greatest(F.sum("votes"), F.lit(_ARTIST_VOTE_WEIGHT))
            ).alias("confidence"),
        )
    )


def _allocate_votes(
    df: DataFrame, group_key: str, max_votes: int, unit: int = 1
) -> DataFrame:
    """Split each group's `max_votes` across genres in proportion to `votes` if present, else row count.

    `unit` is a smoothing term added to the denominator, so groups with little data allocate fewer
    votes. Each window partition holds only one row per genre.
    """
    weight = F.sum("votes") if "votes" in df.columns else F.count("*")
    total_weight = F.sum("weight").over(Window.partitionBy(group_key))
    votes = F.floor(F.col("weight") / (total_weight + unit) * max_votes)
    genre_weights = df.groupBy(group_key, "genre_id").agg(weight.alias("weight"))
    return genre_weights.select(group_key, "genre_id", votes.alias("votes"))


def backtest_genre_suggestions(catalog: Catalog, test_year: int) -> EvaluationResult:
    """Predict genres for `unlabeled` songs and for a `test` set of singles from `test_year`.

    Test labels are held out. Reports the share of test songs whose prediction matches a true label.
    """
    labels = materialize(views.genre_links(catalog))
    labeled = labels.select("song_id", F.lit(True).alias("is_labeled")).distinct()
    is_test = F.isnull("album_id") & (F.year("release_date") == test_year)
    role = (
        F.when(F.isnull("is_labeled"), "unlabeled").when(is_test, "test").alias("role")
    )
    songs = catalog.songs.withColumnRenamed("id", "song_id").join(
        labeled, "song_id", "left"
    )
    targets = materialize(songs.select("song_id", role).dropna())

    suggestions = suggest_genres(
        catalog, materialize(labels.join(targets, "song_id", "anti")), targets
    )
    predictions = materialize(targets.join(suggestions, "song_id"))
    ground_truth = labels.withColumn("is_right", F.lit(1))
    test_results = predictions.filter("role = 'test'").join(
        ground_truth, ["song_id", "genre_id"], "left"
    )
    metrics = test_results.agg(
        F.count("*").alias("n_tests"),
        F.avg(F.zeroifnull("is_right")).alias("share_right"),
    )
    return EvaluationResult(predictions, metrics)
