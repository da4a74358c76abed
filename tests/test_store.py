"""Tests for catalog store commits and scratch storage of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests import small_catalog
from tests.builders import make_df, collect_rows, make_store, get_row_counts
from trackloom.operators.parallel import run_concurrently
from trackloom.plans.ingest.recovery import SimulatedCrash, FaultInjectingStore
from trackloom.schema import TABLES
from trackloom.sources.catalog import Catalog
from trackloom.sources.scratch import materialize, scratch_scope, get_shared_folder
from trackloom.sources.store import Batch, CatalogStore, CommitConflict, open_catalog


@pytest.fixture
def store(spark, tmp_path):
    return make_store(spark, tmp_path, **small_catalog.TABLES)


def is_on_disk(rows) -> bool:
    return all(Path(urlparse(file).path).exists() for file in rows.inputFiles())


def test_create_initializes_typed_tables_and_seeds_genre_once(spark, tmp_path):
    CatalogStore.create(spark, str(tmp_path))
    catalog = CatalogStore.create(spark, str(tmp_path)).catalog()
    assert {name: dict(catalog[name].dtypes) for name in TABLES} == {
        name: table.columns for name, table in TABLES.items()
    }
    assert get_row_counts(catalog) == dict.fromkeys(TABLES, 0) | {"genres": 1}
    assert collect_rows(catalog.genres) == [(1, "Unknown")]


def test_snapshot_is_isolated_from_later_commits(spark, store):
    snapshot = store.catalog()
    store.commit(
        append={"users": make_df(spark, "users", [(4, "u4")])}, last_ids={"users": 4}
    )
    assert snapshot.users.count() == 3
    reopened = CatalogStore(spark, store.root)
    assert (reopened.catalog().users.count(), reopened.catalog().last_id("users")) == (
        4,
        4,
    )
    assert collect_rows(reopened.added_rows("users")) == [(4, "u4")]
    assert collect_rows(reopened.added_rows("songs")) == []


def test_multi_table_commit_is_atomic_on_crash(spark, store):
    rows = {
        "artists": make_df(spark, "artists", [(6, "Fay")]),
        "song_genres": make_df(spark, "song_genres", []),
    }
    with pytest.raises(SimulatedCrash):
        FaultInjectingStore(store, "song_genres").commit(
            append=rows, batch=Batch("nightly")
        )
    store.refresh()
    assert list(Path(urlparse(store.root).path).glob("artists/*/*.parquet"))
    assert store.catalog().artists.count() == 5
    assert not store.has_applied(Batch("nightly"))

    assert store.superseded_folders() == []
    store.commit(append=rows, batch=Batch("nightly"))
    assert len(store.superseded_folders()) == 1
    assert store.catalog().artists.count() == 6


def test_stale_writer_raises_commit_conflict(spark, store):
    stale_store = CatalogStore(spark, store.root)
    store.commit(append={"users": make_df(spark, "users", [(4, "first")])})
    with pytest.raises(CommitConflict):
        stale_store.commit(append={"users": make_df(spark, "users", [(4, "second")])})
    stale_store.refresh()
    assert collect_rows(stale_store.added_rows("users")) == [(4, "first")]


def test_commit_rejects_schema_mismatch(spark, store):
    with pytest.raises(ValueError, match="users needs the columns"):
        store.commit(append={"users": make_df(spark, "artists", [(4, "u4")])})


def test_superseded_folders_are_listed_but_not_deleted(spark, store):
    store.commit(replace={"users": make_df(spark, "users", [(1, "a")])})
    old_folders = store.folders("users")
    old_df = store.table("users")
    store.commit(replace={"users": make_df(spark, "users", [(1, "b")])})
    assert store.superseded_folders() == old_folders
    assert collect_rows(old_df) == [(1, "a")]
    with pytest.raises(ValueError, match="rewritten"):
        store.added_rows("users")


def test_missing_tables_default_to_empty_but_folder_without_tables_raises(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        CatalogStore.based_on(spark, str(tmp_path))
    make_df(spark, "users", [(1, "u1")]).write.parquet(str(tmp_path / "users.parquet"))
    catalog = CatalogStore.based_on(spark, str(tmp_path)).catalog()
    assert get_row_counts(catalog) == dict.fromkeys(TABLES, 0) | {"users": 1}


def test_store_can_be_branched_and_exported_as_plain_tables(spark, store, tmp_path):
    store.commit(append={"users": make_df(spark, "users", [(4, "u4")])})
    branch = CatalogStore.based_on(spark, store.root)
    branch.commit(append={"users": make_df(spark, "users", [(5, "u5")])})
    branch.catalog().write(str(tmp_path / "plain"))
    locations = [store.root, branch.root, str(tmp_path / "plain")]
    assert [open_catalog(spark, location).users.count() for location in locations] == [
        4,
        5,
        5,
    ]


def test_source_tables_are_conformed_to_declared_schema(spark):
    source_df = spark.sql(
        "SELECT 'u1' AS username, 'ignored' AS note, CAST(7 AS INT) AS id"
    )
    users_df = Catalog.from_source({"users": source_df}.get).users
    assert (dict(users_df.dtypes), collect_rows(users_df)) == (
        TABLES["users"].columns,
        [(7, "u1")],
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dfs = run_concurrently(
            lambda: materialize(spark.range(1)), lambda: materialize(spark.range(2))
        )
        assert all(map(is_on_disk, scoped_dfs))
    assert not any(map(is_on_disk, scoped_dfs))
    assert is_on_disk(unscoped_df)
    assert urlparse(unscoped_df.inputFiles()[0]).path.startswith(
        urlparse(get_shared_folder(spark)).path
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
