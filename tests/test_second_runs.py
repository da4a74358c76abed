"""Tests that consecutive jobs on one catalog keep IDs unique and process each input exactly once."""

import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests import small_catalog
from tests.builders import (
    collect_multiset,
    iso_date,
    make_df,
    collect_rows,
    make_store,
    write_folder,
)
from trackloom.plans.ingest import delivery
from trackloom.plans.ingest import jobs as ingest
from trackloom.plans.ingest.recovery import SimulatedCrash, FaultInjectingStore
from trackloom.plans.integrity import audits, maintenance, reloading, removals, repair
from trackloom.plans.integrity import jobs as integrity
from trackloom.plans.reports import jobs as reports
from trackloom.schema import ALBUM_FEED, USER_FEED
from trackloom.sources.store import PENDING_REMOVALS, CatalogStore
from trackloom.streaming import jobs as streaming

LAST_ROWS = [(1, "user", "u9", None), (2, "artist", "Zed", None)]


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize("way", ["stream", "batch", "merge"])
def test_highest_ids_are_not_reused_after_removal(spark, tmp_path, way):
    artist, user = ("ADA", "U1") if way == "merge" else ("Zed", "u9")
    max_id_rows = {
        "artists": [(20, artist)],
        "users": [(20, user)],
        "albums": [(20, "First", 20, None, 2)],
    }
    store = make_store(
        spark,
        tmp_path,
        **small_catalog.with_extra_rows(
            **max_id_rows, songs=[(20, "Noon", 20, 20, None)]
        ),
    )
    requests_df = make_df(spark, "removal_feed", LAST_ROWS)
    if way == "stream":
        removals.plan_removal(store.catalog(), requests_df).hide(store)
        removals.erase_users(
            store, make_df(spark, "removal_feed", [(1, "user", "u1", None)])
        )
        assert set(collect_rows(store.table(PENDING_REMOVALS), "table_name")) == {
            "artists",
            "albums",
            "songs",
        }
    elif way == "batch":
        removals.apply_requests(store, requests_df)
    else:
        repair.merge_twins(store)

    delivery.load_records(store, USER_FEED, make_df(spark, "user_feed", [(1, "New")]))
    delivery.load_records(
        store,
        ALBUM_FEED,
        make_df(spark, "album_feed", [(1, "New", "Pop", "New", "2023-01-01", ["New"])]),
    )
    maintenance.compact(store)
    for table in ("users", "artists", "albums", "songs"):
        assert [
            row[:2] for row in collect_rows(store.table(table).filter("id >= 10"))
        ] == [(21, "New")]


def test_overwritten_feed_with_same_size_and_mtime_is_loaded(spark, tmp_path):
    store, sizes = CatalogStore.create(spark), set()
    for name in ("ann", "ben"):
        feed_dir = write_folder(tmp_path, user_feed=[(1, name)])
        os.utime(tmp_path / "user_feed.parquet", (0, 0))
        sizes.add((tmp_path / "user_feed.parquet").stat().st_size)
        delivery.deliver(store, feed_dir, [USER_FEED])
    assert len(sizes) == 1 and sorted(collect_rows(store.catalog().users)) == [
        (1, "ann"),
        (2, "ben"),
    ]


def test_retried_load_does_not_duplicate_rejects(spark, tmp_path, out_dir):
    data_dir = write_folder(
        tmp_path, users=[(1, "u1")], user_feed=[(1, "u1"), (2, "new")]
    )
    for _ in range(2):
        ingest.load_users(spark, data_dir, out_dir)
    assert collect_rows(
        CatalogStore(spark, out_dir).table("user_feed_rejects"), "username"
    ) == ["u1"]


def test_second_feed_is_fully_streamed_after_restart_with_different_batch_count(
    spark, tmp_path, out_dir, monkeypatch
):
    first_feed_dir, second_feed_dir = (
        write_folder(tmp_path / names, user_feed=list(enumerate(names)))
        for names in ("ab", "cdeaf")
    )
    streaming.stream_load_users(spark, first_feed_dir, out_dir, n_batches=1)
    original_commit = CatalogStore.commit

    def failing_commit(self, **changes):
        if changes["batch"] == ("stream-user_feed", 2):
            raise ConnectionError("made up for the test")
        original_commit(self, **changes)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CatalogStore, "commit", failing_commit)
        streaming.stream_load_users(spark, second_feed_dir, out_dir, n_batches=3)
    users_df = streaming.stream_load_users(spark, second_feed_dir, out_dir, n_batches=2)
    assert sorted(collect_rows(users_df)) == list(zip("abcdef", range(1, 7)))
    assert collect_rows(
        CatalogStore(spark, out_dir).table("user_feed_rejected_rows"), "username"
    ) == ["a"]

    maintenance.clear(CatalogStore(spark, out_dir))
    assert sorted(
        collect_rows(streaming.stream_load_users(spark, first_feed_dir, out_dir, 1))
    ) == [("a", 7), ("b", 8)]


def test_published_views_reflect_catalog_changes(spark, tmp_path, out_dir):
    songs = small_catalog.TABLES["songs"][:1]
    out_of_range_ratings = [(1, 1, 9, iso_date("2020-01-01"))]
    steps = [
        ({}, True, 9, [2, 1, 2]),
        ({"songs": songs, "ratings": out_of_range_ratings}, False, 1, [1]),
    ]
    for overrides, passed, n_songs, n_singles in steps:
        data_dir = write_folder(
            tmp_path / str(n_songs), **small_catalog.TABLES | overrides
        )
        audit_df = integrity.audit_catalog(spark, data_dir, out_dir).filter(
            "audit = 'audit_rating_range'"
        )
        assert collect_rows(audit_df, "passed") == [passed]
        assert reports.song_directory(spark, data_dir, out_dir).count() == n_songs
        latest_df = streaming.stream_latest_single(
            spark, data_dir, out_dir, n_batches=1
        )
        assert collect_rows(latest_df.orderBy("artist_id"), "n_singles") == n_singles


def test_removed_entities_reload_with_new_ids_and_no_history_even_after_crash(
    spark, tmp_path, out_dir
):
    data_dir = write_folder(
        tmp_path,
        **small_catalog.TABLES,
        removal_feed=[
            (1, "user", "u3", None),
            (2, "artist", "Eli", None),
            (3, "genre", "Soul", None),
        ],
        album_feed=[(1, "SOLO", "soul", "Éli", "2023-01-01", ["only", "More"])],
        user_feed=[(1, "U3"), (2, "u1")],
        rating_feed=[(1, "u3", ("Eli", "Only"), "4", "2023-02-02")],
    )
    with pytest.raises(SimulatedCrash):
        reloading.remove_then_load(
            FaultInjectingStore(
                CatalogStore.based_on(spark, data_dir, out_dir), "users", 3
            ),
            data_dir,
        )
    expected = [
        ("artists", "Éli", None, 6, 5, None),
        ("genres", "soul", None, 7, 6, None),
        ("users", "U3", None, 4, 3, 1),
        ("albums", "SOLO", "Éli", 6, 4, None),
        ("songs", "only", "Éli", 10, 9, 1),
        ("songs", "More", "Éli", 11, None, 0),
    ]
    for _ in range(2):
        assert collect_multiset(
            integrity.load_after_removals(spark, data_dir, out_dir)
        ) == Counter(expected)


def test_reset_catalog_reloads_previous_delivery_with_new_ids(spark, tmp_path, out_dir):
    feeds = {
        "single_feed": [(1, "Dawn", ["Pop"], "Ada", "2019-01-01")],
        "user_feed": [(1, "u1"), (2, "u4")],
    }
    data_dir = write_folder(tmp_path, **small_catalog.TABLES, **feeds)
    ingest.load_all_feeds(spark, data_dir, out_dir)
    assert sorted(
        collect_rows(integrity.reset_and_reload(spark, data_dir, out_dir))
    ) == [
        ("albums", 5, 0, 0, None),
        ("artists", 5, 0, 1, 6),
        ("genres", 6, 0, 1, 7),
        ("ratings", 6, 0, 0, None),
        ("song_genres", 10, 0, 1, None),
        ("songs", 9, 0, 1, 10),
        ("users", 4, 0, 2, 5),
    ]
    store = CatalogStore(spark, out_dir)
    assert (
        collect_rows(audits.find_constraint_violations(store.catalog()))
        == collect_rows(store.table("user_feed_rejects"))
        == []
    )


def test_totals_subtract_removed_ratings_once_and_add_new_ratings(
    spark, tmp_path, out_dir
):
    data_dir = write_folder(
        tmp_path,
        **small_catalog.with_extra_rows(
            ratings=[(1, 3, 9, iso_date("2020-07-01")), (1, 2, 3, None)]
        ),
        rating_feed=[
            (1, "u1", ("Cy", "Rain"), "4", "2022-05-05"),
            (2, "u3", ("Ada", "Dawn"), "4", "2020-05-05"),
        ],
        removal_feed=[(1, "user", "u1", None), (2, "song", "Dawn", "Bo")],
        next_rating_feed=[
            (1, "u1", ("Cy", "Mist"), "4", "2024-01-01"),
            (2, "u2", ("Cy", "Mist"), "4", "2021-01-01"),
        ],
    )
    expected = [
        (1, 2020, 2, 1, 0, 1),
        (1, 2021, 1, 0, 0, 1),
        (3, 2020, 2, 2, 0, 0),
        (3, 2021, 1, 1, 0, 0),
        (4, 2021, 0, 0, 1, 1),
        (5, 2022, 2, 1, 0, 1),
        (7, 2020, 1, 0, 0, 1),
    ]
    for _ in range(2):
        assert (
            sorted(
                collect_rows(
                    reports.refresh_totals_after_removals(spark, data_dir, out_dir)
                )
            )
            == expected
        )
    assert (
        collect_rows(CatalogStore(spark, out_dir).table("song_totals"), "n_ratings")
        == [1] * 5
    )
