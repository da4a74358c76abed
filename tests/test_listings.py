"""Test catalog and feed listing jobs on a small synthetic dataset against hand-computed results."""

from collections import Counter

import pytest

from tests.builders import collect_multiset, iso_date, collect_rows, write_folder
from trackloom.plans.browse import catalog_jobs, feed_jobs

END_2017, START_2018, END_2019 = map(
    iso_date, ("2017-12-31", "2018-01-01", "2019-12-31")
)
START_2020, END_2021, START_2022 = map(
    iso_date, ("2020-01-01", "2021-12-31", "2022-01-01")
)

TABLES = {
    "artists": [(1, "Bo"), (2, "ada"), (3, "ADÁ"), (4, None)],
    "genres": [(1, "Pop"), (2, "Rock")],
    "users": [(1, "ann"), (2, "ANN"), (3, "ben")],
    "albums": [
        (1, "Zoo", 1, END_2021, 1),
        (2, "arc", 2, None, 1),
        (3, "Blank", 1, END_2019, 1),
    ],
    "songs": [
        (1, "Dawn", 1, None, START_2020),
        (2, "Dusk", 2, None, END_2019),
        (3, "Noon", 1, 1, END_2017),
        (4, "Eve", 2, 2, None),
        (5, "dusk", 3, None, None),
        (6, "Lost", 404, None, START_2022),
        (7, None, None, 404, None),
    ],
    "song_genres": [(1, 1), (1, 1), (2, 2), (2, 404)],
    "ratings": [
        (1, 1, 5, START_2018),
        (1, 1, 5, START_2018),
        (3, 1, 9, END_2021),
        (3, 2, 2, END_2017),
        (3, 6, 3, START_2022),
        (9, 404, None, None),
    ],
    "single_feed": [
        (1, "DAWN", ["Pop"], "bo", "2023-01-05"),
        (2, "Mist", [], "Cy", "2023-02-30"),
        (3, "Mist", ["Jazz"], "CY", "2023-03-01"),
        (4, "mist", ["Pop"], "Cy", "2023-04-01"),
        (5, "Dawn", None, None, "2023-6-5"),
    ],
    "album_feed": [
        (1, "ZOO", "Pop", "Bo", "2023-01-01", ["Owl", None, "Owl"]),
        (2, "Zoo", "Pop", "Ada", "2023-01-01", []),
        (3, "zoo", "Pop", "ADÁ", "2023-01-01", ["Elk"]),
        (4, "Sea", "Pop", "Bo", "2023", None),
    ],
    "user_feed": [(1, "Ánn"), (2, "cat"), (3, "CAT"), (4, None)],
    "rating_feed": [
        (1, "Ann", ("Ada", "DUSK"), "6", "2023-01-01"),
        (2, "Ann", ("Ada", "DUSK"), " +04 ", "2023-01-02"),
        (3, "Ann", ("Ada", "DUSK"), "2", "2023-01-01"),
        (4, "ben", ("Bo", "Dawn "), "4.5", None),
        (5, None, None, "1", "2023-01-01"),
    ],
}

# Maps each job to the columns to compare and the expected rows, in any order.
EXPECTED_RESULTS = {
    catalog_jobs.stored_table: ("*", TABLES["songs"]),
    catalog_jobs.song_titles: ("song_id title", [song[:2] for song in TABLES["songs"]]),
    catalog_jobs.stored_singles: ("id", [1, 2, 5, 6]),
    catalog_jobs.credited_songs: (
        "song_id artist",
        [(1, "Bo"), (2, "ada"), (3, "Bo"), (4, "ada"), (5, "ADÁ")],
    ),
    catalog_jobs.release_years: (
        "song_id release_year",
        [(1, 2020), (2, 2019), (3, 2021), (4, None), (5, None), (6, 2022), (7, None)],
    ),
    catalog_jobs.song_genre_names: (
        "song_id genre",
        [(1, "Pop"), (1, "Pop"), (2, "Rock")],
    ),
    catalog_jobs.artists_with_singles: ("artist_id", [1, 2, 3]),
    catalog_jobs.artist_ids_in_both_formats: ("artist_id", [1, 2]),
    catalog_jobs.singles_per_artist: ("artist n_singles", [("Bo", 1), ("ada", 1)]),
    catalog_jobs.latest_single_dates: (
        "artist_id latest",
        [(1, START_2020), (2, END_2019), (404, START_2022)],
    ),
    catalog_jobs.dormant_artists: ("artist_id", [2]),
    catalog_jobs.ratings_in_years: ("rating_date", [START_2018, START_2018, END_2021]),
    catalog_jobs.ratings_per_song: ("song_id n_ratings", [(1, 3)]),
    catalog_jobs.rated_pairs: (
        "user_id song_id",
        [(1, 1), (3, 1), (3, 2), (3, 6), (9, 404)],
    ),
    catalog_jobs.named_ratings: (
        "user_id artist title rating",
        [
            (1, "Bo", "Dawn", 5),
            (1, "Bo", "Dawn", 5),
            (3, "Bo", "Dawn", 9),
            (3, "ada", "Dusk", 2),
        ],
    ),
    feed_jobs.singles_with_genre: ("seq", [1, 3, 4]),
    feed_jobs.parsed_release_dates: (
        "seq released",
        [
            (1, iso_date("2023-01-05")),
            (2, None),
            (3, iso_date("2023-03-01")),
            (4, iso_date("2023-04-01")),
            (5, None),
        ],
    ),
    # New IDs start above IDs that appear only in dangling foreign keys: artist 404, song 404 and user 9.
    feed_jobs.single_artist_ids: (
        "seq artist_id",
        [(1, 1), (2, 405), (3, 405), (4, 405)],
    ),
    feed_jobs.new_single_rows: (
        "id title artist_id release_date",
        [(405, "Mist", 405, iso_date("2023-03-01"))],
    ),
    feed_jobs.users_after_sign_ups: ("id username", [*TABLES["users"], (10, "cat")]),
    feed_jobs.unstored_singles: ("seq", [2, 3, 4, 5]),
    feed_jobs.listed_tracks: (
        "seq track_no title",
        [(1, 1, "Owl"), (1, 2, None), (1, 3, "Owl"), (3, 1, "Elk")],
    ),
    feed_jobs.album_title_claims: ("seq is_new", [(1, False), (2, True), (3, False)]),
    feed_jobs.unpacked_ratings: (
        "artist title",
        [
            ("Ada", "DUSK"),
            ("Ada", "DUSK"),
            ("Ada", "DUSK"),
            ("Bo", "Dawn "),
            (None, None),
        ],
    ),
    feed_jobs.parsed_scores: (
        "seq rating problem",
        [
            (1, None, "out_of_range"),
            (2, 4, None),
            (3, 2, None),
            (4, None, "not_integer"),
            (5, 1, None),
        ],
    ),
    feed_jobs.ratings_on_scale: ("seq rating", [(2, 4), (3, 2), (5, 1)]),
    feed_jobs.first_ratings: ("seq rating", [(2, 4)]),
    feed_jobs.resolved_ratings: (
        "seq user_id song_id",
        [(1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 3, None), (5, None, None)],
    ),
    feed_jobs.rating_rejects: (
        "username artist title n_rows",
        [("Ann", "Ada", "DUSK", 2), ("ben", "Bo", "Dawn ", 1), (None, None, None, 1)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("listings"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=lambda job: job.__name__)
def test_listing_returns_expected_rows(spark, folder, job):
    columns, expected_rows = EXPECTED_RESULTS[job]
    assert collect_multiset(job(spark, folder), *columns.split()) == Counter(
        expected_rows
    )


def test_rankings_break_ties_alphabetically_ignoring_case(spark, folder):
    artists = catalog_jobs.artists_by_songs(spark, folder).orderBy("place")
    assert collect_rows(artists, "place", "artist", "n_songs") == [
        (1, "ada", 2),
        (2, "Bo", 2),
        (3, "ADÁ", 1),
    ]
    albums = catalog_jobs.longest_albums(spark, folder).orderBy("place")
    assert collect_rows(albums, "place", "album", "n_tracks") == [
        (1, "arc", 1),
        (2, "Zoo", 1),
    ]
    assert collect_rows(catalog_jobs.longest_albums(spark, folder, n=1), "album") == [
        "arc"
    ]


def test_artist_index_deduplicates_names_keeping_min_id(spark, folder):
    assert collect_rows(catalog_jobs.artist_index(spark, folder)) == [
        (2, "ada", 2),
        (1, "Bo", 1),
    ]
