"""Song recommendations based on popularity within each user's community."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.operators.frames import count_by, union_all
from trackloom.operators.graphs import bipartite_communities
from trackloom.operators.joins import skew_join
from trackloom.operators.numbering import number_rows
from trackloom.operators.ranking import top_n_per_group
from trackloom.plans import views
from trackloom.plans.discovery.evaluation import EvaluationResult, split_by_date
from trackloom.sources.catalog import Catalog
from trackloom.sources.scratch import materialize

LIST_SONGS = 256

_USER_SONG_KEY = ["user_id", "song_id"]


class Recommender:
    """Recommends `n` unrated songs to every user who has rated at least `min_songs` songs.

    Uses all ratings from all users, but joins each user only to the candidate songs needed.
    """

    def __init__(self, catalog: Catalog, n: int, min_songs: int) -> None:
        self._n = n
        self._pairs = materialize(views.rated_pairs(catalog))
        songs_per_user = count_by(self._pairs, "user_id", name="n_songs")
        self._users = materialize(songs_per_user.filter(F.col("n_songs") >= min_songs))
        self._audiences = materialize(count_by(self._pairs, "song_id", name="n_raters"))
        # Hash each user's songs into buckets of up to roughly `LIST_SONGS`. Most users need only one.
        bucket = F.pmod(
            F.xxhash64("song_id"), F.ceil(F.col("n_songs") / LIST_SONGS)
        ).alias("part")
        grouped = self._pairs.join(self._users, "user_id").groupBy(
            "user_id", "n_songs", bucket
        )
        null_users = self._users.filter("user_id IS NULL").withColumn("part", F.lit(0))
        self._lists = materialize(
            union_all(
                [grouped.agg(F.collect_list("song_id").alias("rated")), null_users]
            )
        )
        global_chart = self._audiences.selectExpr(
            "0 AS chart", "song_id", "double(n_raters) AS score"
        )
        self._popular = materialize(
            self._walk(global_chart, self._lists.withColumn("chart", F.lit(0)))
        )

    def by_popularity(self) -> DataFrame:
        """Return (user_id, place, song_id, score) for the most popular songs each user has not rated."""
        return self._popular

    def by_taste(self) -> DataFrame:
        """Return (user_id, place, song_id, score) for the top unrated songs in each user's community.

        The integer part of the score is the community's rater count, and the fractional part grows with
        the global rater count. Globally popular songs therefore act as a fallback when the community
        has too few candidates.
        """
        communities = bipartite_communities(self._pairs).toDF("user_id", "chart")
        charts = (
            count_by(
                self._pairs.join(communities, "user_id"), "chart", "song_id", name="n"
            )
            .join(self._audiences, "song_id")
            .selectExpr("chart", "song_id", "n + n_raters / (n_raters + 1) AS score")
        )
        community_recs = materialize(
            self._walk(materialize(charts), self._lists.join(communities, "user_id"))
        )
        fallback_users = self._users.join(
            community_recs.filter(F.col("place") == self._n), "user_id", "anti"
        )
        candidates = community_recs.union(
            self._popular.withColumn("score", F.expr("score / (score + 1)"))
        ).join(
            materialize(fallback_users.selectExpr("user_id AS unfilled")),
            F.expr("user_id <=> unfilled"),
            "semi",
        )
        merged_recs = self._best(
            candidates.groupBy(*_USER_SONG_KEY).agg(F.max("score").alias("score"))
        )
        return community_recs.union(merged_recs.filter("score < 1"))

    def _best(self, candidates: DataFrame) -> DataFrame:
        top_songs = top_n_per_group(
            candidates, "user_id", [F.desc("score"), "song_id"], self._n
        )
        return top_songs.select("user_id", "place", "song_id", "score")

    def _walk(self, charts: DataFrame, rated_lists: DataFrame) -> DataFrame:
        """Return the top `n` unrated songs in each user's chart. Only `n_songs` + `n` need checking."""
        has_short_history = F.col("n_songs") + self._n <= LIST_SONGS
        long_history_recs = self._walk_far(
            charts, materialize(rated_lists.filter(~has_short_history))
        )
        return self._walk_top(charts, rated_lists.filter(has_short_history)).union(
            long_history_recs
        )

    def _walk_top(self, charts: DataFrame, rated_lists: DataFrame) -> DataFrame:
        """Handle short rating histories by filtering an array of top chart entries, one row per user."""
        entries = F.sort_array(F.collect_list(F.struct("place", "song_id", "score")))
        top_songs = top_n_per_group(
            charts, "chart", [F.desc("score"), "song_id"], LIST_SONGS
        )
        candidates_expr = f"slice(entries, 1, int(n_songs) + {self._n})"
        unrated_expr = f"filter({candidates_expr}, entry -> array_contains(rated, entry.song_id) IS NOT TRUE)"
        return (
            rated_lists.join(
                materialize(top_songs.groupBy("chart").agg(entries.alias("entries"))),
                "chart",
            )
            .selectExpr(
                "user_id",
                f"posexplode(slice({unrated_expr}, 1, {self._n})) AS (position, pick)",
            )
            .selectExpr(
                "user_id", "position + 1 AS place", "pick.song_id", "pick.score"
            )
        )

    def _walk_far(self, charts: DataFrame, rated_lists: DataFrame) -> DataFrame:
        """Handle rating histories of any length by exploding to one row per user and candidate song."""
        users = rated_lists.select("user_id", "n_songs", "chart").distinct()
        relevant_charts = charts.join(
            materialize(users.select("chart").distinct()), "chart", "semi"
        )
        ranked = number_rows(
            relevant_charts, ["chart", F.desc("score"), "song_id"], "rank"
        ).rows
        rank_bounds = ranked.groupBy("chart").agg(
            F.min("rank").alias("top"), F.max("rank").alias("bottom")
        )
        candidates = skew_join(users, rank_bounds, "chart").selectExpr(
            "user_id",
            f"explode(sequence(top, least(top + n_songs + {self._n - 1}, bottom))) AS rank",
        )
        rated_pairs = rated_lists.selectExpr("user_id", "explode(rated) AS song_id")
        return self._best(
            candidates.join(ranked, "rank").join(rated_pairs, _USER_SONG_KEY, "anti")
        )


def backtest_recommendations(
    catalog: Catalog, first_test_day: str, n: int, min_songs: int
) -> EvaluationResult:
    """Generate recommendations from the ratings before `first_test_day` and evaluate on the rest.

    Reports hits (recommendations the user later rated) for the model and a popularity baseline.
    """
    train, test = split_by_date(catalog, first_test_day)
    recommender = Recommender(train, n, min_songs)
    taste_recs = materialize(recommender.by_taste())
    all_recs = union_all(
        [taste_recs.withColumn("by_taste", F.lit(True)), recommender.by_popularity()]
    )
    metrics = all_recs.join(views.rated_pairs(test), _USER_SONG_KEY, "semi").agg(
        F.count("by_taste").alias("hits"),
        F.count_if(F.isnull("by_taste")).alias("hits_of_most_rated"),
    )
    return EvaluationResult(taste_recs, metrics)
