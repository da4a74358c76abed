"""Tests that streams commit after every micro-batch and apply replayed batches exactly once."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests import small_catalog
from tests.builders import iso_date, make_df, collect_rows, make_store
from trackloom.schema import USER_FEED
from trackloom.sources.files import Files
from trackloom.sources.store import CatalogStore
from trackloom.streaming import live_tables
from trackloom.streaming.changes import (
    load_stream,
    rejected_rows_table_name,
    removal_stream,
)
from trackloom.streaming.replay import replay, read_inbox_stream


@pytest.fixture
def store(spark, tmp_path):
    return make_store(spark, tmp_path, **small_catalog.TABLES)


@pytest.fixture(params=["before its commit", "after its commit"])
def replay_with_crash(request, store, monkeypatch):
    """Return a replay function that crashes the stream in its first micro-batch, then restarts it."""
    original_commit = CatalogStore.commit

    def failing_commit(self, **changes):
        if request.param == "after its commit":
            original_commit(self, **changes)
        raise ConnectionError("made up for the test")

    def crash_and_restart(batches, build_writer):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(CatalogStore, "commit", failing_commit)
            replay(store, "input", batches, build_writer)
        replay(store, "input", batches, build_writer)

    return crash_and_restart


def test_load_stream_processes_records_exactly_once_after_crash(
    spark, store, replay_with_crash
):
    batches = [[(1, "new"), (2, "U1")], [], [(3, "NEW"), (4, None), (5, "newer")]]
    replay_with_crash(
        [make_df(spark, "user_feed", rows) for rows in batches],
        partial(load_stream, feed=USER_FEED),
    )
    assert sorted(collect_rows(store.added_rows("users"))) == [(4, "new"), (5, "newer")]
    rejected = sorted(collect_rows(store.table(rejected_rows_table_name(USER_FEED))))
    assert rejected == [
        (2, "U1", "duplicate"),
        (3, "NEW", "duplicate"),
        (4, None, "invalid"),
    ]


def test_yearly_chart_retains_counts_for_songs_outside_top_n(
    spark, store, replay_with_crash
):
    batches = [
        make_df(
            spark, "ratings", [(1, song, 3, iso_date("2020-01-01")) for song in songs]
        )
        for songs in ([1, 1, 1, 2, 2, 404, 404, 404, 404], [2, 2, 3])
    ]
    replay_with_crash(batches, partial(live_tables.yearly_chart, n=1))
    assert collect_rows(store.table(live_tables.YEARLY_CHART)) == [
        (2020, 1, 2, "Dusk", "Ada", 4)
    ]


def test_older_single_increments_count_without_replacing_latest(
    spark, store, monkeypatch
):
    dated_track = (2, "Track", 7, 1, iso_date("2022-01-01"))
    newer_df = make_df(
        spark, "songs", [(1, "New", 7, None, iso_date("2021-01-01")), dated_track]
    )
    older_df = make_df(spark, "songs", [(3, "Old", 7, None, iso_date("2001-01-01"))])
    oldest_df = make_df(
        spark, "songs", [(4, "Oldest", 7, None, iso_date("1999-01-01"))]
    )
    monkeypatch.setattr(live_tables, "BATCHES_PER_REWRITE", 2)
    for n_singles, n_folders, songs_df in [
        (1, 1, newer_df),
        (2, 2, older_df),
        (3, 1, oldest_df),
    ]:
        replay(store, "songs", [songs_df], live_tables.latest_singles)
        assert collect_rows(live_tables.current_latest_singles(store)) == [
            (7, n_singles, 1, "New", iso_date("2021-01-01"))
        ]
        assert len(store.folders(live_tables.LATEST_SINGLES)) == n_folders
    assert "RocksDB" in Files(spark, store.root).read_text(
        f"{store.root}/streams/latest_singles/offsets/0"
    )


def test_removals_are_visible_after_each_batch(spark, store):
    first_df = make_df(
        spark,
        "removal_feed",
        [(2, "album", "First", "Ada"), (3, "genre", "Folk", None)],
    )
    second_df = make_df(
        spark, "removal_feed", [(1, "artist", "ada", None), (4, "song", "Eve", "Ada")]
    )
    steps = [([first_df], [1, 2, 3, 4, 5, 8, 9], 5), ([second_df], [3, 4, 5, 9], 3)]
    for batches, song_ids, n_ratings in steps:
        replay(store, "requests", batches, removal_stream)
        catalog = store.catalog()
        assert (sorted(collect_rows(catalog.songs, "id")), catalog.ratings.count()) == (
            song_ids,
            n_ratings,
        )
    assert store.catalog().genres.count() == 6


def test_large_input_is_split_into_bounded_ordered_micro_batches(spark, store):
    signups_df = spark.range(0, 6, 1, 3).selectExpr(
        "id AS seq", "if(id < 2, 'name', 'NAME') || id % 4 AS username"
    )
    replay(
        store, "input", [signups_df], partial(load_stream, feed=USER_FEED), max_bytes=1
    )
    assert store.last_batch("stream-user_feed") == 2
    assert sorted(collect_rows(store.added_rows("users"))) == [
        (4, "name0"),
        (5, "name1"),
        (6, "NAME2"),
        (7, "NAME3"),
    ]


def test_concurrent_streams_do_not_create_duplicate_users(spark, store, tmp_path):
    inboxes = {"web": [(1, "ann"), (2, "both")], "app": [(1, "both"), (2, "ben")]}
    for name, rows in inboxes.items():
        make_df(spark, "user_feed", rows).write.parquet(str(tmp_path / name))
    queries = [
        load_stream(
            store,
            read_inbox_stream(spark, str(tmp_path / name), USER_FEED.columns),
            USER_FEED,
            name,
        )
        .trigger(availableNow=True)
        .start()
        for name in inboxes
    ]
    for query in queries:
        query.awaitTermination()
    store.refresh()
    ids, names = zip(*collect_rows(store.added_rows("users")))
    assert (sorted(ids), sorted(names)) == ([4, 5, 6], ["ann", "ben", "both"])


def test_top_counts_with_ties_keeps_only_chart_candidates(spark):
    counts_2020 = [(2020, song, n) for song, n in enumerate([9, 5, 3, 3, 2, 1])]
    counts_df = make_df(
        spark,
        "rating_year bigint, song_id bigint, n_ratings bigint",
        [*counts_2020, (2021, 5, 1)],
    )
    stored_songs_df = spark.range(1, 6).toDF("song_id")
    top_counts_df = live_tables._top_counts_with_ties(counts_df, stored_songs_df, 2)
    assert sorted(map(tuple, top_counts_df.collect())) == [
        *counts_2020[:4],
        (2021, 5, 1),
    ]
