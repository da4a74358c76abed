"""Test the four feed loaders on hand-computed cases and on random feeds against a row-by-row reference."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tests import small_catalog
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    collect_multiset,
    make_catalog,
    iso_date,
    make_df,
    collect_rows,
    make_store,
    get_row_counts,
    write_folder,
)
from tests.row_by_row import ReferenceCatalog
from trackloom.functions.names import COLLATION_SETTING
from trackloom.plans.ingest import delivery
from trackloom.plans.ingest.albums import plan_albums
from trackloom.plans.ingest.load import rejects_table
from trackloom.plans.ingest.ratings import plan_ratings
from trackloom.plans.ingest.recovery import (
    SimulatedCrash,
    FaultInjectingStore,
    load_with_restart,
)
from trackloom.plans.ingest.singles import plan_singles
from trackloom.plans.ingest.users import plan_users
from trackloom.plans.integrity import audits
from trackloom.schema import (
    ALBUM_FEED,
    LOAD_FEEDS,
    RATING_FEED,
    SINGLE_FEED,
    TABLES,
    USER_FEED,
)
from trackloom.sources.feeds import conform_to_schema, feed_from_records, read_feed
from trackloom.sources.store import CatalogStore

parametrize_feeds = pytest.mark.parametrize(
    "feed", LOAD_FEEDS, ids=lambda feed: feed.name
)


def collect_statuses(load) -> list[str]:
    return collect_rows(load.outcome.orderBy("seq"), "status")


@pytest.fixture(scope="module")
def delivered(spark):
    """Load the small test feeds into a new catalog and return the store and load results by feed name."""
    store = CatalogStore.create(spark)
    feed_rows = small_catalog.FEED_ROWS
    return store, {
        f.name: delivery.load_records(
            store, f, make_df(spark, f.name, feed_rows[f.name])
        )
        for f in LOAD_FEEDS
    }


@parametrize_feeds
def test_records_have_expected_statuses(delivered, feed):
    _, loads = delivered
    assert collect_statuses(loads[feed.name]) == [
        status for _, status in small_catalog.FEED_CASES[feed.name]
    ]


@pytest.mark.parametrize("table", TABLES)
def test_rows_are_stored_with_ids_in_arrival_order(delivered, table):
    store, _ = delivered
    assert collect_multiset(store.catalog()[table]) == Counter(
        small_catalog.TABLES[table]
    )


def test_reject_tables_contain_distinct_raw_keys(delivered):
    store, _ = delivered
    rejects = [
        set(collect_rows(store.table(rejects_table(feed)).drop("source", "version")))
        for feed in LOAD_FEEDS
    ]
    assert rejects == [
        {("Dawn", "Ada", 1), ("DAWN", "adá", 1)},
        {("First", "Ada", 1)},
        {("u1", 1), ("U2", 1)},
        {
            ("u1", "Ada", "Dawn", 2),
            ("u2", "Ada", "Dawn", 1),
            ("u9", "Zed", "Gone", 1),
            ("u1", "Bo", "Dusk", 1),
            ("u3", "Ada", "Noon", 1),
        },
    ]


@parametrize_feeds
def test_reloading_feed_is_idempotent(spark, delivered, feed):
    store, _ = delivered
    feed_df = make_df(spark, feed.name, small_catalog.FEED_ROWS[feed.name])
    second_load = delivery.PLANNERS_BY_FEED[feed.name](store.catalog(), feed_df)
    assert "accepted" not in collect_statuses(second_load)
    assert all(df.isEmpty() for df in second_load.added.values())


def test_random_feed_loads_match_row_by_row_reference(spark):
    feeds = generate_edge_case_tables(seed=11)
    reference = ReferenceCatalog()
    store = CatalogStore.create(spark)
    for feed in LOAD_FEEDS:
        expected = [
            getattr(reference, feed.name)(*record)
            for _, *record in sorted(feeds[feed.name])
        ]
        shuffled_df = make_df(spark, feed.name, feeds[feed.name]).repartition(3)
        assert (
            collect_statuses(delivery.load_records(store, feed, shuffled_df))
            == expected
        )
        assert {"accepted", "duplicate", "invalid"} <= set(expected)

    row_counts = get_row_counts(store.catalog())
    del row_counts["song_genres"]
    assert row_counts == {table: reference.count(table) for table in row_counts}
    assert collect_rows(audits.find_constraint_violations(store.catalog())) == []
    assert collect_rows(audits.find_load_rule_violations(store.catalog())) == []


def test_titles_are_deduplicated_across_duplicate_artist_rows(spark):
    catalog = make_catalog(
        spark, artists=[(8, "ADA"), (3, "Ada")], songs=[(1, "Dawn", 8, None, None)]
    )
    singles = [
        ("dawn", ("Pop",), "ada", "2020-01-01"),
        ("Dusk", ("Pop",), "ADA", iso_date("2020-01-02")),
    ]
    load = plan_singles(catalog, feed_from_records(spark, SINGLE_FEED, singles))
    assert collect_statuses(load) == ["duplicate", "accepted"]
    assert collect_rows(load.added["songs"]) == [
        (2, "Dusk", 3, None, iso_date("2020-01-02"))
    ]


def test_new_user_does_not_reuse_id_from_orphaned_ratings(spark):
    catalog = make_catalog(spark, users=[(1, "u1")], ratings=[(2, 1, 5, None)])
    load = plan_users(catalog, feed_from_records(spark, USER_FEED, ["u2"]))
    assert collect_rows(load.added["users"]) == [(3, "u2")]


@pytest.mark.parametrize(
    ("collation", "n_tracks"), [("UNICODE_CI_AI", 1), ("UTF8_BINARY", 2)]
)
def test_collation_determines_whether_track_duplicates_single(
    spark, settings, collation, n_tracks
):
    settings({COLLATION_SETTING: collation})
    album_df = make_df(
        spark,
        "album_feed",
        [(1, "Third", "Pop", "Ada", "2024-01-01", ["dawn", "Night"])],
    )
    load = plan_albums(make_catalog(spark, **small_catalog.TABLES), album_df)
    assert collect_rows(load.outcome, "n_tracks") == [n_tracks]


def test_numeric_scores_are_truncated_to_integers(spark):
    scores = [float("nan"), float("inf"), None, 1e30, 0.9, -1.0, 5.9, 4.0]
    records = [
        (seq, "u3", ("Ada", "Dawn"), stars, iso_date("2020-01-01"))
        for seq, stars in enumerate(scores)
    ]
    schema = f"seq bigint, username string, song {RATING_FEED.columns['song']}, stars double, rating_date date"
    load = plan_ratings(
        make_catalog(spark, **small_catalog.TABLES), make_df(spark, schema, records)
    )
    assert collect_statuses(load) == [
        *["not_integer"] * 3,
        *["out_of_range"] * 3,
        "accepted",
        "duplicate",
    ]
    assert collect_rows(load.added["ratings"]) == [(3, 1, 5, iso_date("2020-01-01"))]


def test_feed_files_support_typed_scores_and_dates(spark, tmp_path):
    song_expr = "struct('Dawn' AS title, 'Ada' AS artist) AS song"
    source_df = spark.sql(
        f"SELECT 1L seq, 'u1' username, {song_expr}, 4.9BD stars, DATE '2020-01-02' rating_date"
    )
    source_df.write.parquet(str(tmp_path / "rating_feed.parquet"))
    for batch in (
        read_feed(spark, str(tmp_path), RATING_FEED),
        conform_to_schema(source_df, RATING_FEED),
    ):
        assert collect_rows(batch) == [(1, "u1", ("Ada", "Dawn"), "4", "2020-01-02")]


def test_in_memory_records_support_mixed_types(spark):
    scores = {
        4: "4",
        5.9: "5",
        True: "1",
        Decimal("2.5"): "2",
        "4.5": "4.5",
        float("nan"): "nan",
        None: None,
    }
    records = [
        ("u1", ("Ada", "Dawn"), stars, datetime(2020, 1, 2, 3)) for stars in scores
    ]
    batch = feed_from_records(spark, RATING_FEED, records).orderBy("seq")
    assert collect_rows(batch, "stars", "rating_date") == [
        (text, "2020-01-02") for text in scores.values()
    ]


def test_interrupted_delivery_resumes_on_rerun(spark, tmp_path):
    feed_dir = write_folder(tmp_path, **small_catalog.FEED_ROWS)
    store = CatalogStore.create(spark)
    with pytest.raises(SimulatedCrash):
        delivery.deliver(FaultInjectingStore(store, "songs", after_commits=1), feed_dir)
    store.refresh()
    assert (store.catalog().songs.count(), store.catalog().albums.count()) == (5, 0)

    delivery_name = delivery.deliver(store, feed_dir)
    completed_version = store.version
    delivery.deliver(store, feed_dir)
    assert store.version == completed_version
    for table, rows in small_catalog.TABLES.items():
        assert collect_multiset(store.catalog()[table]) == Counter(rows)
    assert delivery.read_delivery_rejects(store, delivery_name).count() == 10


def test_restart_after_partial_write_does_not_duplicate_albums(spark, tmp_path):
    albums = [
        (1, "Third", "Pop", "Ada", "2024-01-01", ["Night"]),
        (2, "first", "Pop", "Bo", "2024-01-01", []),
    ]
    store = make_store(spark, tmp_path, **small_catalog.TABLES)
    store = load_with_restart(
        store, ALBUM_FEED, [make_df(spark, "album_feed", albums)], "drill", "songs"
    )
    assert len(list((tmp_path / "store" / "albums").iterdir())) == 2
    assert collect_rows(store.added_rows("songs")) == [(10, "Night", 1, 6, None)]
    assert collect_rows(store.table(rejects_table(ALBUM_FEED)), "title") == ["first"]


def test_ratings_are_deferred_until_user_and_song_exist(spark, tmp_path):
    store = make_store(spark, tmp_path, **small_catalog.TABLES)
    records = [
        (1, "late", ("Ada", "Dawn"), "9", "2023-01-01"),
        (2, "late", ("Ada", "Dawn"), "2", "2023-01-01"),
        (3, "late", ("Ada", "Never"), "2", "2023-01-01"),
        (4, "u1", ("Ada", "Dusk"), "2", "2023-01-01"),
    ]
    delivery.load_or_hold_ratings(store, make_df(spark, "rating_feed", records))
    delivery.load_records(store, USER_FEED, make_df(spark, "user_feed", [(1, "Late")]))
    assert sorted(collect_rows(delivery.retry_held_ratings(store))) == [
        (1, "unknown_user", "out_of_range", None),
        (2, "unknown_user", "accepted", 2),
        (3, "unknown_user", "unknown_song", None),
    ]
    assert collect_rows(
        store.table(delivery.DEFERRED_RATINGS), *RATING_FEED.columns
    ) == [records[2]]
    assert store.added_rows("ratings").count() == 2
