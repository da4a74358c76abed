"""Tests comparing sketch-based estimates with exact results."""

from collections import Counter

import pytest

from tests.builders import make_catalog, iso_date, collect_rows
from tests.comparison import connect_duckdb
from trackloom.plans.reports import estimates, jobs, sql


@pytest.fixture(scope="module")
def data_dir(data_root, pytestconfig):
    return str(data_root / pytestconfig.getoption("--accuracy-tables"))


def query_exact_rows(data_dir, query):
    return connect_duckdb(data_dir).sql(query).fetchall()


def test_most_audience_estimates_are_within_five_percent(spark, data_dir):
    exact = {
        (artist, year): n
        for artist, year, n in query_exact_rows(data_dir, sql.EXACT_ARTIST_AUDIENCE)
    }
    rows = collect_rows(jobs.approx_artist_audience(spark, data_dir))
    assert Counter(row[:2] for row in rows) == Counter(exact.keys())
    errors = [
        (abs(n - exact[artist, year]), exact[artist, year]) for artist, year, n in rows
    ]
    assert all(error <= max(0.2 * n, 3) for error, n in errors)
    assert sum(error <= max(0.05 * n, 1) for error, n in errors) >= 0.95 * len(errors)


def test_genre_overlap_error_is_within_eight_percent_of_union_size(spark, data_dir):
    exact = sorted(query_exact_rows(data_dir, sql.EXACT_GENRE_OVERLAP))
    for actual, expected in zip(
        sorted(collect_rows(jobs.approx_genre_overlap(spark, data_dir))),
        exact,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], abs=max(0.08 * expected[2], 2))
        assert actual[3] >= 0


def test_heavy_hitters_include_all_frequent_songs_and_no_rare_songs(spark, data_dir):
    exact = dict(
        query_exact_rows(data_dir, "SELECT song_id, count(*) FROM ratings GROUP BY 1")
    )
    total = sum(exact.values())
    reported = dict(collect_rows(jobs.approx_heavy_songs(spark, data_dir)))
    assert {song for song, n in exact.items() if n >= 0.002 * total} <= set(reported)
    assert all(
        exact[song] >= 0.001 * total >= abs(n - exact[song])
        for song, n in reported.items()
    )


def test_finds_heavy_hitters_when_sketch_exceeds_capacity(spark):
    song_id_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1250 = 1 THEN -2 ELSE id END AS song_id"
    catalog = make_catalog(spark).replacing(
        ratings=spark.range(0, 500_000, 1, 7).selectExpr(song_id_expr)
    )
    assert dict(collect_rows(estimates.find_heavy_hitter_songs(catalog, 0.002))) == {
        -1: pytest.approx(1000, abs=250)
    }


def test_engagement_percentiles_are_within_rank_error_bound(spark, data_dir):
    per_user_sql = "SELECT year(rating_date) AS y, count(*) AS n FROM ratings WHERE y > 0 GROUP BY y, user_id"
    exact = dict(
        query_exact_rows(
            data_dir, f"SELECT y, list(n ORDER BY n) FROM ({per_user_sql}) GROUP BY y"
        )
    )
    rows = collect_rows(jobs.approx_engagement_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == [
        (year, pct) for year in sorted(exact) for pct in (50, 90, 99)
    ]
    for year, pct, n_users, n_ratings in rows:
        assert n_users == len(exact[year])
        ranks = [rank for rank, n in enumerate(exact[year], start=1) if n == n_ratings]
        assert (
            min(abs(rank - pct / 100 * n_users) for rank in ranks)
            <= 0.005 * n_users + 1
        )


def test_small_cardinalities_are_exact_despite_duplicates_and_nulls(spark):
    catalog = make_catalog(
        spark,
        genres=[(1, "Pop"), (2, None), (3, "Apart"), (4, "Unheard")],
        songs=[
            (1, "a", 7, None, None),
            (2, "b", 7, None, None),
            (3, "c", None, None, None),
        ],
        song_genres=[(1, 1), (1, 1), (2, 2), (3, 3), (3, 99)],
        ratings=[
            *[(1, 1, 5, iso_date("2020-01-01"))] * 2,
            (1, 2, None, iso_date("2021-01-01")),
            (2, 2, 9, None),
            (3, 3, 1, iso_date("2021-01-01")),
        ],
    )
    assert set(collect_rows(estimates.artist_audience(catalog))) == {
        (7, 2020, 1),
        (7, 2021, 1),
        (7, None, 1),
    }
    assert sorted(collect_rows(estimates.estimate_genre_overlap(catalog))) == [
        (1, 2, 2, 1),
        (1, 3, 2, 0),
        (2, 3, 3, 0),
    ]
