"""Tests for audits, repairs and removals on a small catalog with injected constraint violations."""

from collections import Counter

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
from trackloom.plans.ingest.delivery import deliver, load_records
from trackloom.plans.integrity import audits, maintenance, removals, repair
from trackloom.schema import TABLES, USER_FEED
from trackloom.sources.store import CatalogStore

INITIAL_ROW_COUNTS = {table: len(rows) for table, rows in small_catalog.TABLES.items()}


@pytest.fixture
def store(spark, tmp_path):
    return make_store(spark, tmp_path, **small_catalog.TABLES)


def make_removal_feed(spark, *records):
    return make_df(
        spark, "removal_feed", [(seq, *record) for seq, record in enumerate(records)]
    )


def count_deleted_rows(store) -> dict[str, int]:
    counts = get_row_counts(store.catalog())
    return {
        table: INITIAL_ROW_COUNTS[table] - counts[table]
        for table in TABLES
        if counts[table] != INITIAL_ROW_COUNTS[table]
    }


def test_reports_each_constraint_violation_once(spark):
    invalid_tables = small_catalog.with_extra_rows(
        artists=[(10, "ADA"), (11, None), (12, None)],
        users=[(4, "x" * 51), (5, "x" * 50)],
        songs=[(10, "Dated", 1, 1, iso_date("2021-04-01"))],
        ratings=[
            (1, 2, 3, None),
            (1, 999, 3, iso_date("2020-01-01")),
            (1, 4, 6, iso_date("2020-01-01")),
        ],
    )
    assert sorted(
        collect_rows(
            audits.find_constraint_violations(make_catalog(spark, **invalid_tables))
        )
    ) == [
        ("audit_foreign_keys", "ratings", "song_id", "1:999"),
        ("audit_lengths", "users", "max_chars", "4"),
        ("audit_not_null", "artists", "name", "11"),
        ("audit_not_null", "artists", "name", "12"),
        ("audit_not_null", "ratings", "rating_date", "1:2"),
        ("audit_rating_range", "ratings", "rating", "1:4"),
        ("audit_single_or_track", "songs", "both", "10"),
        ("audit_unique", "artists", "name", "1"),
    ]


@pytest.mark.parametrize(
    ("record", "expected"),
    [
        (
            ("artist", "adá", None),
            {"artists": 1, "albums": 2, "songs": 5, "song_genres": 6, "ratings": 3},
        ),
        (
            ("album", "FIRST", "Ada"),
            {"albums": 1, "songs": 2, "song_genres": 2, "ratings": 1},
        ),
        (("song", "Dawn", "Bo"), {"songs": 1, "song_genres": 1, "ratings": 2}),
        (("user", "U1", "ignored"), {"users": 1, "ratings": 2}),
    ],
    ids=removals.CASCADING_KINDS,
)
def test_removal_cascades_and_is_idempotent(spark, store, record, expected):
    batch = make_removal_feed(
        spark, record, record, (record[0], None, None), ("playlist", "Ada", "Ada")
    )
    assert (
        collect_multiset(removals.remove(store, batch, record[0]), "table_name")
        == expected
    )
    assert collect_rows(removals.remove(store, batch, record[0])) == []
    assert count_deleted_rows(store) == expected


def test_overlapping_cascades_count_each_row_once(spark, store):
    batch = make_removal_feed(spark, ("user", "u1", None), ("song", "Dawn", "Bo"))
    removed = (
        removals.plan_removal(store.catalog(), batch)
        .removed_rows()
        .filter("table_name = 'ratings'")
    )
    assert sorted(collect_rows(removed, "row_key", "n_rows")) == [
        ("1:1", 1),
        ("1:3", 1),
        ("2:3", 1),
    ]


def test_genre_removal_is_blocked_only_when_referenced_by_album(spark, store):
    batch = make_removal_feed(spark, ("genre", "jazz", None), ("genre", "Folk", None))
    outcomes = removals.remove_genres(store, batch)
    assert sorted(collect_rows(outcomes)) == [
        (4, "Folk", "removed", 0, 0),
        (5, "Jazz", "blocked", 1, 0),
    ]
    assert collect_rows(store.table(removals.BLOCKED_GENRES), "genre") == ["Jazz"]
    assert count_deleted_rows(store) == {"genres": 1}


def test_album_removed_in_same_batch_does_not_block_genre_removal(spark, store):
    batch = make_removal_feed(
        spark, ("genre", "Rock", None), ("album", "Second", "Ada"), ("USER", "u1", None)
    )
    removals.apply_requests(store, batch)
    assert count_deleted_rows(store) == {
        "genres": 1,
        "albums": 1,
        "songs": 1,
        "song_genres": 3,
    }
    assert collect_rows(store.table(removals.UNKNOWN_REQUESTS), "kind") == ["USER"]
    assert collect_rows(audits.find_dangling_references(store.catalog())) == []


def test_soft_delete_hides_rows_immediately_and_ids_are_not_reused(spark, store):
    removals.plan_removal(
        store.catalog(), make_removal_feed(spark, ("user", "u3", None)), ["user"]
    ).hide(store)
    assert count_deleted_rows(store) == {"users": 1, "ratings": 2}
    load_records(store, USER_FEED, make_df(spark, "user_feed", [(1, "u3")]))
    maintenance.compact(store)
    assert sorted(collect_rows(store.table("users"))) == [
        (1, "u1"),
        (2, "u2"),
        (4, "u3"),
    ]
    assert store.table("ratings").count() == 4


def test_clear_empties_catalog_and_allows_reloading_deliveries(spark, store, tmp_path):
    feed_dir = write_folder(tmp_path / "feeds", user_feed=[(1, "u4")])
    deliver(store, feed_dir, [USER_FEED])
    maintenance.clear(store)
    assert count_deleted_rows(store) == INITIAL_ROW_COUNTS
    deliver(store, feed_dir, [USER_FEED])
    assert collect_rows(store.catalog().users, "username") == ["u4"]


def test_import_loads_or_quarantines_every_row_and_passes_audits(spark):
    tables = {
        name: rows
        for name, rows in generate_edge_case_tables(seed=2).items()
        if name in TABLES
    }
    tables["ratings"] += tables["ratings"][::3]
    store = CatalogStore.at(spark)
    repair.import_checked(make_catalog(spark, **tables), store)
    for name, rows in tables.items():
        imported = collect_multiset(store.table(name))
        quarantined = collect_multiset(
            store.table(repair.quarantine_table_name(name)).drop("outcome")
        )
        assert imported
        assert imported + quarantined == Counter(rows)
        assert not TABLES[name].has_id or store.catalog().last_id(name) >= max(
            row[0] for row in rows
        )
    assert collect_rows(audits.find_constraint_violations(store.catalog())) == []


def test_merging_duplicates_cascades_to_children_and_keeps_earliest_rating(
    spark, tmp_path
):
    tables_with_duplicates = small_catalog.with_extra_rows(
        artists=[(10, "ADA")],
        genres=[(10, "pop")],
        users=[(10, "U1")],
        albums=[(10, "first", 10, None, 10)],
        songs=[(10, "dawn", 10, 10, None), (11, "Extra", 10, 10, None)],
        song_genres=[(10, 10), (11, 10)],
        ratings=[(10, 10, 2, iso_date("2019-06-01")), (1, 10, 1, None)],
    )
    store = make_store(spark, tmp_path, **tables_with_duplicates)
    merged = {
        ("artists", 10, 1),
        ("genres", 10, 2),
        ("users", 10, 1),
        ("albums", 10, 1),
        ("songs", 10, 1),
    }
    assert set(collect_rows(repair.merge_twins(store))) == merged

    expected = small_catalog.with_extra_rows(
        songs=[(11, "Extra", 1, 1, None)], song_genres=[(11, 2)]
    )
    expected["ratings"][0] = (1, 1, 2, iso_date("2019-06-01"))
    assert {t: collect_multiset(store.catalog()[t]) for t in TABLES} == {
        t: Counter(rows) for t, rows in expected.items()
    }
    assert collect_rows(repair.merge_twins(store)) == []


def test_link_album_genres_backfills_tracks_and_is_idempotent(spark, tmp_path):
    store = make_store(
        spark,
        tmp_path,
        **small_catalog.with_extra_rows(songs=[(10, "Bare", 1, 2, None)])
    )
    assert collect_rows(repair.link_album_genres(store)) == [(10, 3)]
    assert collect_rows(repair.link_album_genres(store)) == []
