"""Tests that jobs scanning all ratings scale their task count with the input to keep task size bounded."""

from functools import partial

import pytest

from tests.builders import iso_date, collect_rows, write_folder
from trackloom import session
from trackloom.plans.discovery import jobs as discovery
from trackloom.plans.reports import jobs as reports

# Job name -> (job function, output column to check, expected values).
JOBS = {
    "artist_centrality": (
        partial(discovery.artist_centrality, iterations=1),
        "score",
        [0.5] * 2,
    ),
    "artist_scenes": (discovery.artist_scenes, "scene_size", [2] * 2),
    "suggest_genres": (discovery.suggest_genres, "genre_id", [1]),
    "taste_segments": (
        partial(discovery.taste_segments, min_songs=9),
        "n_songs",
        [9] * 5,
    ),
    "adjusted_song_scores": (
        partial(discovery.adjusted_song_scores, passes=2),
        "adjusted_rating",
        [4] * 10,
    ),
    "rating_totals_by_genre_year": (
        reports.rating_totals_by_genre_year,
        "n_users",
        [5] * 4,
    ),
    "rating_streaks": (reports.rating_streaks, "streak_days", [2] * 5),
    "predict_ratings": (discovery.predict_ratings, "predicted", [4] * 25),
    "user_profiles": (reports.user_profiles, "n_artists", [2] * 5),
}


@pytest.fixture
def data_dir(tmp_path):
    """Write a catalog where five users each rate ten songs four stars: five on June 30 and five on July 1."""
    dates = [iso_date("2022-06-30"), iso_date("2022-07-01")]
    return write_folder(
        tmp_path,
        artists=[(0, "Even"), (1, "Odd")],
        genres=[(1, "Pop")],
        users=[(user, f"user {user}") for user in range(5)],
        songs=[
            (song, f"song {song}", song % 2, None, iso_date("2020-01-01"))
            for song in range(10)
        ],
        song_genres=[(song, 1) for song in range(9)],
        ratings=[
            (user, song, 4, dates[song // 5]) for user in range(5) for song in range(10)
        ],
    )


@pytest.mark.parametrize("name", JOBS)
def test_task_count_scales_with_rating_count(
    spark, settings, monkeypatch, data_dir, name
):
    job, column, expected = JOBS[name]
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert collect_rows(job(spark, data_dir), column) == pytest.approx(expected)

    job_infos = [
        tracker.getJobInfo(job_id)
        for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
    ]
    stages = [
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= 20


def test_sized_session_inherits_caller_config_without_mutating_it(spark, settings):
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    skew_threshold_key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    settings({"spark.trackloom.collation": "UTF8_BINARY", advisory_size_key: "8KB"})
    original_conf = spark.conf.getAll
    sized_session = session.size_session_for_rows(spark, 300 * session.TASK_ROWS)

    assert sized_session.conf.get("spark.sql.files.minPartitionNum") == "300"
    assert [
        int(sized_session.conf.get(key))
        for key in (advisory_size_key, skew_threshold_key)
    ] == [8_192, session.TASK_SHUFFLE_BYTES]
    assert sized_session.conf.get("spark.trackloom.collation") == "UTF8_BINARY"
    assert spark.conf.getAll == original_conf
    assert session.size_session_for_rows(spark, session.TASK_ROWS) is spark


def test_load_and_report_scales_shuffle_partitions_with_rating_count(
    spark, monkeypatch, data_dir
):
    partition_counts = []

    def record_partition_count(store, *_):
        partition_counts.append(
            store.catalog().ratings.sparkSession.conf.get(
                "spark.sql.shuffle.partitions"
            )
        )

    monkeypatch.setattr(session, "TASK_ROWS", 10)
    monkeypatch.setattr(reports, "deliver", record_partition_count)
    monkeypatch.setattr(reports.publishing, "publish_reports", record_partition_count)
    monkeypatch.setattr(reports.publishing, "published_reports", record_partition_count)
    reports.load_and_report(spark, data_dir)
    assert partition_counts == ["20"] * 3
