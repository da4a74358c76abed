"""Test the models for holdout accuracy, data leakage and edge-case handling."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.builders import make_catalog, iso_date, make_df, collect_rows
from tests.comparison import connect_duckdb
from trackloom.plans.discovery import genres, jobs, offsets
from trackloom.plans.discovery.recommendations import (
    Recommender,
    backtest_recommendations,
)
from trackloom.sources.store import CatalogStore

CUTOFF_DATE = "2022-07-01"
EARLIER = iso_date("2022-06-30")
LATER = iso_date(CUTOFF_DATE)


@pytest.fixture(scope="module")
def data_dir(data_root, pytestconfig):
    return str(data_root / pytestconfig.getoption("--accuracy-tables"))


def run(job, spark, data_dir, out_dir):
    """Run the job and return a DuckDB connection with the sample tables and its output as the `result` view."""
    job(spark, data_dir, str(out_dir)).write.parquet(str(out_dir / "result"))
    connection = connect_duckdb(data_dir)
    connection.read_parquet(str(out_dir / "result" / "*.parquet")).create_view("result")
    return connection


def read_quality_metrics(spark, store_dir, name):
    return tuple(CatalogStore(spark, str(store_dir)).table(f"{name}_quality").first())


def test_prediction_rmse_beats_mean_baseline_by_ten_percent(spark, data_dir, tmp_path):
    metrics = run(jobs.predict_ratings, spark, data_dir, tmp_path).sql(
        f"""
        WITH scored AS (FROM ratings WHERE rating BETWEEN 1 AND 5)
        SELECT count(*), sqrt(avg((rating - predicted) ** 2)),
               sqrt(avg((rating - (SELECT avg(rating) FROM scored WHERE rating_date < '{CUTOFF_DATE}')) ** 2)),
               bool_and(coalesce(predicted BETWEEN 1 AND 5, false)),
               count(DISTINCT (user_id, song_id)) = (SELECT count(*) FROM result)
        FROM scored LEFT JOIN result USING (user_id, song_id) WHERE rating_date >= '{CUTOFF_DATE}'"""
    )
    n_test_rows, rmse, baseline_rmse, all_in_range, one_row_per_pair = (
        metrics.fetchall()[0]
    )
    assert n_test_rows >= 5_000 and all_in_range and one_row_per_pair
    assert rmse <= 0.9 * baseline_rmse
    assert read_quality_metrics(spark, tmp_path, "predicted_ratings") == pytest.approx(
        (n_test_rows, rmse, baseline_rmse)
    )


def test_predictions_handle_cold_start_without_label_leakage(spark):
    def collect_predictions(test_score):
        ratings = [
            (1, 1, 5, EARLIER),
            (1, 1, 5, EARLIER),
            (2, 2, 2, EARLIER),
            (2, 1, 0, EARLIER),
        ]
        ratings += [
            (user, song, test_score, LATER)
            for user, song in [(1, 2), (1, 2), (9, 1), (9, 9)]
        ]
        catalog = make_catalog(
            spark, ratings=[*ratings, (5, 5, 3, None), (6, 6, None, LATER)]
        )
        return sorted(
            collect_rows(offsets.backtest_predictions(catalog, CUTOFF_DATE).rows)
        )

    predictions = collect_predictions(1)
    assert predictions == collect_predictions(5)
    assert [row[:2] for row in predictions] == [(1, 2), (9, 1), (9, 9)]
    assert predictions[1][2] > predictions[2][2] == 4.0


def test_secondary_genre_affects_prediction(spark):
    ratings = [
        (1, 1, 5, EARLIER),
        (1, 2, 1, EARLIER),
        (2, 1, 1, EARLIER),
        (2, 2, 5, EARLIER),
    ]
    catalog = make_catalog(
        spark,
        ratings=ratings,
        song_genres=[(1, 8), (2, 9), (3, 7), (3, 8), (4, 7), (4, 9)],
    )
    pairs = make_df(spark, "user_id bigint, song_id bigint", [(1, 3), (1, 4)])
    predicted = dict(
        collect_rows(offsets.predict_scores(catalog, pairs), "song_id", "predicted")
    )
    assert predicted[3] > 3 > predicted[4]


def test_recommendations_beat_popularity_baseline(spark, data_dir, tmp_path):
    metrics = run(jobs.recommend_songs, spark, data_dir, tmp_path).sql(
        f"""
        WITH train AS (SELECT DISTINCT user_id, song_id FROM ratings WHERE rating_date < '{CUTOFF_DATE}'),
        tests AS (FROM ratings WHERE rating_date >= '{CUTOFF_DATE}'),
        active AS (SELECT user_id, count(*) AS n_songs FROM train GROUP BY 1 HAVING n_songs >= 5),
        chart AS (SELECT song_id, row_number() OVER (ORDER BY count(*) DESC, song_id) AS place
                  FROM train GROUP BY 1),
        popular AS (
            SELECT user_id, unnest(min_by(song_id, place, 10)) AS song_id
            FROM active JOIN chart ON place <= n_songs + 10
            ANTI JOIN train USING (user_id, song_id) GROUP BY 1)
        SELECT (SELECT count(*) FROM result SEMI JOIN tests USING (user_id, song_id)),
               (SELECT count(*) FROM popular SEMI JOIN tests USING (user_id, song_id)),
               (SELECT count(*) FROM active),
               (SELECT count(DISTINCT (user_id, song_id)) FROM result
                ANTI JOIN train USING (user_id, song_id)),
               (SELECT count(*) FROM (FROM result QUALIFY
                    place = row_number() OVER (PARTITION BY user_id ORDER BY score DESC, song_id)))"""
    )
    hits, baseline_hits, n_users, n_unrated, n_correctly_ranked = metrics.fetchall()[0]
    assert n_users >= 1_000 and n_unrated == n_correctly_ranked == 10 * n_users
    assert hits > baseline_hits
    assert read_quality_metrics(spark, tmp_path, "recommended_songs") == (
        hits,
        baseline_hits,
    )


def test_recommends_remaining_unrated_songs_when_fewer_than_n(spark):
    songs_by_user = {1: set(range(30)) - {4, 29}, 2: range(30), 3: range(3), 4: [0]}
    ratings = [
        (user, song, None, EARLIER)
        for user, songs in songs_by_user.items()
        for song in songs
    ]
    recommender = Recommender(make_catalog(spark, ratings=ratings), n=3, min_songs=2)
    expected = [(1, 1, 4), (1, 2, 29), (3, 1, 3), (3, 2, 5), (3, 3, 6)]
    assert sorted(collect_rows(recommender.by_popularity().drop("score"))) == expected

    non_training_ratings = [(3, 29, 5, LATER), (3, 99, 5, LATER), (3, 3, 5, None)]
    backtest = backtest_recommendations(
        make_catalog(spark, ratings=ratings + non_training_ratings),
        CUTOFF_DATE,
        n=3,
        min_songs=2,
    )
    assert sorted(collect_rows(backtest.rows.drop("score"))) == expected


def test_segments_reduce_variance_and_report_centroid_distances(spark, data_dir):
    genre_counts = defaultdict(Counter)
    rated_genres_sql = "SELECT DISTINCT user_id, song_id, genre_id FROM ratings JOIN song_genres USING (song_id)"
    active_users_sql = f"FROM ({rated_genres_sql}) QUALIFY count(DISTINCT song_id) OVER (PARTITION BY user_id) >= 10"
    for user, _, genre in connect_duckdb(data_dir).sql(active_users_sql).fetchall():
        genre_counts[user][genre] += 1
    users, _, segments, distances = map(
        np.array, zip(*collect_rows(jobs.taste_segments(spark, data_dir)))
    )
    assert sorted(users) == sorted(genre_counts) and set(segments) == set(range(8))

    all_genres = set().union(*genre_counts.values())
    vectors = np.array(
        [
            [genre_counts[u][g] / genre_counts[u].total() for g in all_genres]
            for u in users
        ]
    )
    centroids = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in range(8)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(vectors - centroids[segments], axis=1), abs=1e-7
    )
    assert (distances**2).sum() <= 0.8 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_rare_genres_can_define_segments(spark):
    common_ratings = [
        (user, song, 3, None) for user in range(160) for song in range(10)
    ]
    rare_ratings = [
        (user, 100 * (user % 8 + 1) + song, 3, None)
        for user in range(160)
        for song in range(30)
    ]
    song_genres = [(genre % 10, genre) for genre in range(255)] + [
        (song, 1000 + song // 100) for _, song, _, _ in rare_ratings
    ]
    rows = genres.taste_segments(
        make_catalog(
            spark, ratings=common_ratings + rare_ratings, song_genres=song_genres
        ),
        8,
        10,
    ).collect()
    assert (
        len({row.segment for row in rows}) == 8
        and max(row.distance for row in rows) < 1e-6
    )


def test_segmentation_handles_fewer_users_than_segments(spark):
    ratings = [(user, song, None, None) for user in (1, 1, 2) for song in (1, 2, 3)] + [
        (3, 1, 1, None)
    ]
    catalog = make_catalog(
        spark, ratings=ratings, song_genres=[(1, 7), (1, 7), (2, 7), (2, 8)]
    )
    rows = sorted(
        collect_rows(
            genres.taste_segments(catalog, 8, min_songs=2),
            "user_id",
            "n_songs",
            "distance",
        )
    )
    assert rows == [
        (1, 2, pytest.approx(0, abs=1e-7)),
        (2, 2, pytest.approx(0, abs=1e-7)),
    ]
    assert collect_rows(genres.taste_segments(catalog, 8, min_songs=3)) == []


def test_genre_suggestions_meet_holdout_accuracy_threshold(spark, data_dir, tmp_path):
    metrics = run(jobs.suggest_genres, spark, data_dir, tmp_path).sql("""
        SELECT count(*) FILTER (role = 'test'),
               avg(((song_id, genre_id) IN (FROM song_genres))::INT) FILTER (role = 'test'),
               bool_and(coalesce(confidence BETWEEN 0 AND 1 AND genre_id IN (SELECT id FROM genres), false))
        FROM result""")
    n_test_rows, accuracy, all_valid = metrics.fetchall()[0]
    assert n_test_rows >= 100 and accuracy >= 0.5 and all_valid
    assert read_quality_metrics(spark, tmp_path, "suggested_genres") == pytest.approx(
        (n_test_rows, accuracy)
    )


@pytest.mark.parametrize("hidden_genre", [1, 3])
def test_genre_suggestions_use_all_signals_without_label_leakage(spark, hidden_genre):
    artist_by_song = {1: 1, 2: 9, 3: 9, 5: None, 7: None}
    songs = [(song, "t", artist, None, None) for song, artist in artist_by_song.items()]
    catalog = make_catalog(
        spark,
        genres=[(1, "Pop"), (2, "Rock"), (3, "Jazz")],
        albums=[(1, "b", 9, None, 3)],
        songs=[*songs, (4, "t", 1, None, LATER), (6, "t", 9, 1, None)],
        song_genres=[(1, 1), (2, 2), (3, 2), (4, hidden_genre), (5, 404)],
        ratings=[(1, 1, 5, None), (1, 7, None, None), (1, 4, 3, None)],
    )
    suggestions = genres.backtest_genre_suggestions(catalog, 2022).rows
    expected = [
        (4, "test", 1),
        (5, "unlabeled", 2),
        (6, "unlabeled", 3),
        (7, "unlabeled", 1),
    ]
    assert sorted(collect_rows(suggestions.drop("confidence"))) == expected
