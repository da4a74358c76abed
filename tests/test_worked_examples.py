"""Test jobs against hand-computed results on a small dataset with ties, nulls and duplicates."""

from collections import Counter
from functools import partial

import pytest

from tests.builders import collect_multiset, iso_date, collect_rows, write_folder
from trackloom.plans.browse import catalog_jobs
from trackloom.plans.discovery import jobs as discovery
from trackloom.plans.ingest import jobs as ingest
from trackloom.plans.integrity import jobs as integrity
from trackloom.plans.reports import jobs as reports
from trackloom.streaming import jobs as streaming

JAN_1, JAN_11, JAN_31, FEB_1, MAR_1 = (
    iso_date(f"2020-{month_day}")
    for month_day in ("01-01", "01-11", "01-31", "02-01", "03-01")
)
OLD_DATE = iso_date("2019-12-22")

TABLES = {
    "artists": [(1, "Ada"), (2, "abe"), (3, None)],
    "genres": [(1, "Pop"), (2, "Rock"), (3, "Folk")],
    "users": [(1, "ann"), (2, "ben"), (3, "cat")],
    "albums": [(1, "First", 1, JAN_11, 1), (2, "Blank", 2, None, 1)],
    "songs": [
        (1, "Dawn", 1, None, JAN_1),
        (2, "dawn", 2, None, JAN_1),
        (3, "Noon", 1, 1, OLD_DATE),
        (4, "Old", 1, None, OLD_DATE),
    ],
    "song_genres": [(1, 1), (1, 1), (1, 2), (2, 2), (3, 1), (4, 1), (4, 404)],
    "ratings": [
        (1, 1, 5, JAN_31),
        (1, 1, 5, JAN_31),
        (1, 2, 2, FEB_1),
        (2, 1, 9, FEB_1),
        (2, 3, 4, JAN_1),
        (2, 2, 4, None),
    ],
    "single_feed": [
        (1, "DAWN", ["pop", "Jazz"], "ada", "2020-01-03"),
        (2, "New", ["JAZZ", "rock", "jazz"], "Ada", "2020-05-05"),
        (3, "Noon", None, "Ada", "2020-02-30"),
    ],
    "album_feed": [
        (1, "first", "Pop", "Ada", "2021-01-01", ["Eve"]),
        (2, "Second", "Pop", "Ada", "2021-01-01", ["dawn", None, "Eve", "EVE"]),
    ],
    "rating_feed": [
        (1, "ann", ("abe", "Gone"), "4", "2020-03-01"),
        (2, "ANN", ("abe", "gone"), "04", "2020-03-01"),
        (3, "ann", ("abe", "GONE"), "2", "2020-02-01"),
        (4, None, ("Zed", "Lost"), "4.5", "2020-3-1"),
        (5, "eve", ("Zed", "Lost"), "6", "2020-03-01"),
    ],
    "removal_feed": [
        (1, "artist", "ADA", None),
        (2, "album", "First", "abe"),
        (3, "user", "Ann", None),
        (4, "user", "ann", None),
        (5, "USER", "ben", None),
        (6, "user", "cat", None),
    ],
}

REQUESTS = [
    ("ADA", "dawn"),
    ("Ada", "Dawn", "Ben"),
    ("Ada", "Noon", "nobody"),
    ("Ada", "first"),
    ("Ada", None),
]

EXPECTED_RESULTS = {
    ingest.album_track_outcomes: [
        (1, 1, "Eve", "album_rejected"),
        (2, 1, "dawn", "already_stored"),
        (2, 2, None, "invalid"),
        (2, 3, "Eve", "added"),
        (2, 4, "EVE", "repeated"),
    ],
    ingest.link_single_genres: [(2, 1, "Jazz", True), (2, 2, "Rock", False)],
    ingest.screen_feeds: [
        ("single_feed", "genre", "no_genre", 1, 3),
        ("single_feed", "release_date", "bad_date", 1, 3),
        ("album_feed", "track", "missing", 1, 2),
        ("rating_feed", "username", "missing", 1, 4),
        ("rating_feed", "stars", "not_integer", 1, 4),
        ("rating_feed", "stars", "out_of_range", 1, 5),
        ("rating_feed", "rating_date", "bad_date", 1, 4),
    ],
    ingest.name_variants: [("ada", "Ada", 1, 2), ("Ada", "Ada", 4, 2)],
    ingest.conflicting_ratings: [(1, 3, "ann", "abe", "Gone", 4, 2, 3)],
    ingest.missing_songs: [
        (1, 1, "abe", "Gone", 3, 1, True),
        (4, 2, "Zed", "Lost", 2, 1, False),
    ],
    ingest.reconcile_singles: [(1, 1, False, 2, 1, 1), (3, 3, True, None, 0, 1)],
    integrity.unused_entries: [
        ("artists", 3, None),
        ("genres", 3, "Folk"),
        ("albums", 2, "Blank"),
        ("songs", 4, "Old"),
        ("users", 3, "cat"),
    ],
    integrity.removal_impact: [
        (1, "artist", 1, 3, 4),
        (2, "album", 0, 0, 0),
        (3, "user", 1, 0, 3),
        (4, "user", 1, 0, 3),
        (6, "user", 1, 0, 0),
    ],
    integrity.delete_users: [(1, "ann", 3, 3), (3, "cat", 6, 0)],
    reports.prolific_artists_by_year: [
        (2019, 1, 1, "Ada", 1),
        (2020, 1, 2, "abe", 1),
        (2020, 2, 1, "Ada", 1),
    ],
    reports.most_rated_songs_by_genre: [
        (1, 1, "Pop", 1, "Dawn", 3),
        (1, 2, "Pop", 3, "Noon", 1),
        (2, 1, "Rock", 1, "Dawn", 3),
        (2, 2, "Rock", 2, "dawn", 1),
    ],
    reports.monthly_song_chart: [
        (JAN_1, 1, 1, "Dawn", 2, None, 1),
        (JAN_1, 2, 3, "Noon", 1, None, 1),
        (FEB_1, 1, 1, "Dawn", 1, 1, 2),
        (FEB_1, 2, 2, "dawn", 1, None, 1),
    ],
    reports.song_directory: [
        (1, "Dawn", "single", "Ada", None, JAN_1, ["Pop", "Rock"]),
        (2, "dawn", "single", "abe", None, JAN_1, ["Rock"]),
        (3, "Noon", "track", "Ada", "First", JAN_11, ["Pop"]),
        (4, "Old", "single", "Ada", None, OLD_DATE, ["Pop"]),
    ],
    reports.artist_discography: [
        (1, "Ada", 2, 1, 1, OLD_DATE, JAN_11, 10),
        (2, "abe", 1, 1, 0, JAN_1, JAN_1, None),
        (3, None, 0, 0, 0, None, None, None),
    ],
    reports.genre_trends: [
        (2019, 1, "Pop", 1, 1.0, 1),
        (2020, 1, "Pop", 2, 2 / 3, 1),
        (2020, 2, "Rock", 2, 2 / 3, 2),
    ],
    reports.genre_pairs: [(1, 2, "Pop", "Rock", 1, 1 / 4)],
    reports.rating_age_profile: [
        (2020, "single", 4, 0, 30, 31),
        (2020, "track", 1, 1, -10, -10),
    ],
    partial(reports.best_rated_albums, min_ratings=1): [
        (1, 1, "First", "Ada", 1, 1, 4.0)
    ],
    reports.user_profiles: [
        (1, "ann", 3, 4.0, JAN_31, FEB_1, 2, 2),
        (2, "ben", 3, 4.0, JAN_1, FEB_1, 2, 1),
        (3, "cat", 0, None, None, None, 0, None),
    ],
    reports.rating_totals_by_genre_year: [
        ("genre_year", 1, 2020, 3, 2, 14 / 3),
        ("genre_year", 2, 2020, 3, 1, 4.0),
        ("genre", 1, None, 3, 2, 14 / 3),
        ("genre", 2, None, 3, 1, 4.0),
        ("year", None, 2020, 4, 2, 4.0),
        ("all", None, None, 4, 2, 4.0),
    ],
    reports.user_retention: [(JAN_1, 0, 2, 1.0), (JAN_1, 1, 2, 1.0)],
    reports.rating_streaks: [(1, 1, JAN_31, 2, 3), (2, 2, JAN_1, 1, 1)],
    partial(discovery.adjusted_song_scores, passes=1): [
        (1, 2, 5.0, 4 + 2 / 7),
        (2, 2, 3.0, 4 - 2 / 7),
        (3, 1, 4.0, 4.0),
    ],
    streaming.stream_daily_submissions: [
        (MAR_1, 3, 1, 1, 4.0),
        (FEB_1, 1, 0, 0, 2.0),
        (None, 1, 1, 1, None),
    ],
    partial(catalog_jobs.songs_by_key, artist="ABE", title="Dáwn"): [(2, "dawn")],
    partial(catalog_jobs.lookup_releases, requests=REQUESTS): [
        (1, "single", 1, "Ada", "Dawn", 3),
        (2, "single", 1, "Ada", "Dawn", 1),
        (3, "track", 3, "Ada", "Noon", 0),
        (4, "album", 1, "Ada", "First", None),
        (5, "missing", None, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize(
    "job", EXPECTED_RESULTS, ids=lambda job: getattr(job, "func", job).__name__
)
def test_job_returns_expected_rows(spark, data_dir, job):
    def normalize_rows(rows):
        return sorted(
            repr(
                [
                    round(value, 9) if isinstance(value, float) else value
                    for value in row
                ]
            )
            for row in rows
        )

    assert normalize_rows(collect_rows(job(spark, data_dir))) == normalize_rows(
        EXPECTED_RESULTS[job]
    )


def test_audit_catalog_counts_each_violation_once(spark, data_dir):
    scorecard = integrity.audit_catalog(spark, data_dir).collect()
    assert len(scorecard) == 25 and sorted(
        row[:4] for row in scorecard if not row.passed
    ) == [
        ("audit_foreign_keys", "song_genres", 7, 1),
        ("audit_not_null", "albums", 2, 1),
        ("audit_not_null", "artists", 3, 1),
        ("audit_not_null", "ratings", 6, 1),
        ("audit_rating_range", "ratings", 6, 1),
        ("audit_single_or_track", "songs", 4, 1),
        ("audit_unique", "ratings", 6, 1),
        ("audit_unique", "song_genres", 7, 1),
    ]


@pytest.mark.parametrize("names", [("οδοσ", "οδοσα"), ("ΟΔΟΣ", "ΟΔΟΣΑ")])
def test_final_sigma_does_not_increase_edit_distance(spark, tmp_path, names):
    similar_df = reports.similar_artist_names(
        spark, write_folder(tmp_path, artists=list(enumerate(names)))
    )
    assert collect_multiset(similar_df) == Counter([(0, 1, *names)])
