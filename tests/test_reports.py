"""Tests for the standard reports and derived tables, checked against hand-computed results."""

import pytest

from tests import small_catalog
from tests.builders import make_catalog, iso_date, make_df, collect_rows, make_store
from trackloom.plans.ingest.delivery import load_records
from trackloom.plans.integrity.removals import plan_removal
from trackloom.plans.reports import listening, publishing, rankings, releases
from trackloom.schema import ALBUM_FEED, RATING_FEED
from trackloom.sources.store import CatalogStore


@pytest.fixture(scope="module")
def catalog(spark):
    return make_catalog(spark, **small_catalog.TABLES)


def test_prolific_artists_counts_only_singles(catalog):
    ranked_df = rankings.prolific_artists(catalog, (2019, 2020), 10)
    assert collect_rows(ranked_df) == [(1, "Ada", 2), (2, "Bo", 1), (3, "Cy", 1)]


def test_last_single_in_year_excludes_artists_with_later_single_but_not_later_album(
    catalog,
):
    assert sorted(collect_rows(rankings.last_single_in_year(catalog, 2020))) == [
        "Ada",
        "Bo",
    ]


def test_top_genres_truncates_ties_at_limit(catalog):
    assert collect_rows(rankings.top_genres(catalog, 2)) == [
        (1, "Jazz", 4),
        (2, "Pop", 3),
    ]


def test_album_and_single_artists_ignores_albums_without_tracks(catalog):
    assert collect_rows(rankings.album_and_single_artists(catalog)) == ["Ada"]


def test_songs_with_same_title_are_ranked_separately_with_artist_tiebreaker(catalog):
    ranked_df = rankings.most_rated_songs(catalog, (2020, 2021), 10)
    assert collect_rows(ranked_df) == [
        (1, "Dawn", "Ada", 2),
        (2, "Dawn", "Bo", 2),
        (3, "Eve", "Ada", 1),
    ]


def test_most_engaged_users_filters_by_rating_date(catalog):
    ranked_df = rankings.most_engaged_users(catalog, (2020, 2021), 10)
    assert collect_rows(ranked_df) == [(1, "u1", 2), (2, "u2", 2), (3, "u3", 1)]


@pytest.mark.parametrize(
    "report",
    [rankings.prolific_artists, rankings.most_rated_songs, rankings.most_engaged_users],
)
def test_reversed_year_range_returns_no_rows(catalog, report):
    assert collect_rows(report(catalog, (2021, 2019), 10)) == []


def test_ties_are_broken_alphabetically_then_by_lowest_id(spark):
    users = list(enumerate(["Zed", "émile", "bo", "EMILE", None, "Fay"]))
    catalog = make_catalog(
        spark,
        users=users,
        ratings=[(user_id, 1, 3, iso_date("2020-01-01")) for user_id, _ in users],
    )
    ranked_df = rankings.most_engaged_users(catalog, (2020, 2020), 5)
    assert collect_rows(ranked_df, "username") == [None, "bo", "émile", "EMILE", "Fay"]


def test_median_rating_is_interpolated_for_even_count(spark):
    songs = [
        (1, "Even", 1, None, None),
        (2, "Odd", 1, None, None),
        (3, "Unrated", 1, None, None),
    ]
    scores = [(1, 1), (1, 2), (1, 5), (1, 5), (1, 9), (2, 1), (2, 1), (2, 4), (3, None)]
    catalog = make_catalog(
        spark, songs=songs, ratings=[(1, song, score, None) for song, score in scores]
    )
    summary_df = listening.song_rating_summary(catalog)
    assert dict(collect_rows(summary_df, "title", "median_rating")) == {
        "Even": 3.5,
        "Odd": 1.0,
        "Unrated": None,
    }


def test_exported_albums_round_trip_through_another_catalog(spark, catalog):
    exported_df = releases.album_records(catalog)
    target_store = CatalogStore.create(spark)
    load_records(target_store, ALBUM_FEED, exported_df)
    assert sorted(
        collect_rows(releases.album_records(target_store.catalog()))
    ) == sorted(collect_rows(exported_df))


def test_publish_reports_overwrites_previous_reports(spark, tmp_path):
    store = make_store(spark, tmp_path, **small_catalog.TABLES)
    publishing.publish_reports(store, (2019, 2020), 10)
    publishing.publish_reports(store, (2021, 2021), 1)
    assert sorted(collect_rows(publishing.published_reports(store))) == [
        ("album_and_single_artists", None, "Ada", None, None),
        ("last_single_in_year", None, "Cy", None, None),
        ("most_engaged_users", 1, "u2", None, 2),
        ("most_rated_songs", 1, "Dawn", "Ada", 1),
        ("prolific_artists", 1, "Cy", None, 1),
        ("top_genres", 1, "Jazz", None, 4),
    ]


def test_song_totals_reflect_loads_and_removals(spark, tmp_path):
    def refresh_totals():
        publishing.refresh_song_totals(store)
        return {
            (song, year): metrics
            for song, year, *metrics in collect_rows(
                store.table(publishing.SONG_TOTALS)
            )
        }

    store = make_store(spark, tmp_path, **small_catalog.TABLES)
    initial_totals = refresh_totals()
    records = [
        (1, "u3", ("Ada", "Dawn"), "4", "2020-05-05"),
        (2, "u3", ("Ada", "Dusk"), "4", "2023-01-01"),
    ]
    load_records(store, RATING_FEED, make_df(spark, "rating_feed", records))
    assert (
        refresh_totals()
        == refresh_totals()
        == initial_totals | {(1, 2020): [2, 1], (2, 2023): [1, 1]}
    )

    plan_removal(
        store.catalog(), make_df(spark, "removal_feed", [(1, "user", "u3", None)])
    ).hide(store)
    assert refresh_totals() == {
        (song, year): [1, 0] for song in (1, 3) for year in (2020, 2021)
    }
