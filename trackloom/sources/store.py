"""A versioned Parquet catalog store with atomic commits.

A load touches up to five tables and Parquet has no multi-table transactions. Each commit therefore
writes its rows to new directories and then adds one small version manifest listing the directories
of each table. A job that fails midway publishes nothing, and no file is ever overwritten.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from copy import copy, deepcopy
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.operators.frames import create_empty_df
from trackloom.operators.parallel import run_concurrently
from trackloom.schema import DEPENDENCY_LEVELS, SEED_GENRE, TABLES, to_ddl
from trackloom.session import size_session_for_rows
from trackloom.sources.catalog import Catalog, table_path
from trackloom.sources.files import Files
from trackloom.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

# Tombstones (table_name, id) for soft-deleted rows whose files have not been rewritten yet.
PENDING_REMOVALS = "pending_removals"
SOFT_DELETE_TABLES = ("artists", "albums", "songs", "users")


class CommitConflict(Exception):
    """Another writer committed first. Nothing was published; replan the change on the new version."""


class Batch(NamedTuple):
    """Identifies a unit of input that is applied exactly once. Batch numbers increase per source."""

    source: str
    number: int = 0


@dataclass
class _Version:
    folders: dict[str, list[str]] = field(default_factory=dict)
    columns: dict[str, dict[str, str]] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)


class CatalogStore:
    """Versioned storage under `root` for a catalog and its derived tables, such as rejects and reports.

    A commit raises `CommitConflict` if another writer committed since the store was opened or refreshed.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = Files(spark, root)
        self.root = self._files.qualified(root)
        self.refresh()

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Initialize a catalog containing only the seed genre, unless `root` already has one."""
        store = cls.at(spark, root)
        if not store.version:
            tables = {
                name: create_empty_df(spark, table.columns)
                for name, table in TABLES.items()
            }
            tables["genres"] = spark.range(1, 2, 1, 1).withColumn(
                "name", F.lit(SEED_GENRE)
            )
            last_ids = {name: 0 for name, table in TABLES.items() if table.has_id}
            store.commit(replace=tables, last_ids={**last_ids, "genres": 1})
        return store

    @classmethod
    def based_on(
        cls, spark: SparkSession, source_dir: str, root: str | None = None
    ) -> Self:
        """Create a shallow clone of the catalog in `source_dir`, unless `root` already has a catalog.

        `source_dir` holds unversioned tables or another store. Its files are never copied or modified,
        and must stay in place until a removal or `compact` has rewritten them.
        """
        store = cls.at(spark, root)
        if not store.version:
            base = CatalogStore(spark, source_dir)
            store._publish(
                base._catalog_alone() if base.version else base._plain_tables()
            )
        return store

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Open `root` without initializing it, defaulting to a new path in the checkpoint directory."""
        return cls(spark, root or new_scratch_path(spark, "catalog"))

    def refresh(self) -> None:
        """Load the latest version, picking up commits from other writers."""
        self.version = self._files.count(f"{self.root}/versions/*.json")
        self._state = self._read_version(self.version) if self.version else _Version()

    def as_of(self, version: int) -> Self:
        """Return a snapshot of the store at an earlier version, for time travel reads."""
        snapshot = copy(self)
        snapshot.version, snapshot._state = version, self._read_version(version)
        return snapshot

    def folders(self, name: str) -> list[str]:
        """List the Parquet directories of a table, for readers that do not use this library."""
        return list(self._state.folders.get(name, ()))

    def table(self, name: str) -> DataFrame:
        """Read any published table without applying soft deletes. Use `catalog` for catalog tables."""
        return self._read(name, self.folders(name))

    def has_only_grown(self, name: str, since_version: int) -> bool:
        """Return whether a table is guaranteed to have been append-only after `since_version`."""
        old_folders_by_table = self._read_version(since_version).folders
        old_folders = old_folders_by_table.get(name, [])
        tombstones_changed = old_folders_by_table.get(
            PENDING_REMOVALS, []
        ) != self.folders(PENDING_REMOVALS)
        return (
            self.folders(name)[: len(old_folders)] == old_folders
            and not tombstones_changed
        )

    def added_rows(self, name: str, since_version: int = 1) -> DataFrame:
        """Return the rows appended to a table after `since_version`, without scanning older data."""
        if not self.has_only_grown(name, since_version):
            raise ValueError(f"{name} was rewritten after version {since_version}")
        n_old_folders = len(self._read_version(since_version).folders.get(name, []))
        return self._read(name, self.folders(name)[n_old_folders:])

    def catalog(self) -> Catalog:
        """Return a snapshot of the catalog with soft deletes applied. Later commits do not affect it."""
        snapshot = copy(self)
        catalog = Catalog(snapshot.table, self._state.last_ids.get)
        if not self.folders(PENDING_REMOVALS):
            return catalog
        tombstones_df = self.table(PENDING_REMOVALS)
        return catalog.without(
            {
                name: tombstones_df.filter(F.col("table_name") == name)
                for name in SOFT_DELETE_TABLES
            }
        )

    def last_batch(self, source: str) -> int:
        """Return the last committed batch number for `source`, or -1 if there is none."""
        return self._state.last_batches.get(source, -1)

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether `batch`, or a later batch from the same source, has been committed."""
        return batch is not None and self.last_batch(batch.source) >= batch.number

    def forget_batches(self) -> None:
        """Publish a version with the batch history cleared, so that any batch can be reloaded."""
        state = deepcopy(self._state)
        state.last_batches.clear()
        self._publish(state)

    def commit(
        self,
        *,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        drop: Sequence[str] = (),
        last_ids: Mapping[str, int] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Write tables, parents before children, and then publish them atomically.

        Args:
            append: Rows to append, by table.
            replace: Rows that overwrite the existing contents, by table.
            drop: Derived tables to drop from the new version.
            last_ids: The highest id assigned so far, by table.
            batch: The input batch to mark as applied.
        """
        append, replace = append or {}, replace or {}
        dfs = {**append, **replace}
        state = deepcopy(self._state)
        for name, folder in self._write_folders(dfs).items():
            state.folders[name] = (
                [folder] if name in replace else [*self.folders(name), folder]
            )
            state.columns[name] = dict(dfs[name].dtypes)
        for name in drop:
            state.folders.pop(name, None)
            state.columns.pop(name, None)
        for name, last_id in (last_ids or {}).items():
            state.last_ids[name] = max(last_id, state.last_ids.get(name, last_id))
        if batch:
            state.last_batches[batch.source] = batch.number
        self._publish(state)

    def write_folder(self, name: str, df: DataFrame) -> str:
        """Stage a table's rows in a new directory, invisible to readers until a manifest lists it."""
        if name in TABLES and df.dtypes != list(TABLES[name].columns.items()):
            raise ValueError(f"{name} needs the columns {to_ddl(TABLES[name].columns)}")
        folder = f"{self.root}/{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        # Sort ratings by date so that reports can skip other years using Parquet min/max statistics.
        (
            df.sortWithinPartitions("rating_date") if name == "ratings" else df
        ).write.parquet(folder)
        return folder

    def superseded_folders(self) -> list[str]:
        """List obsolete directories from earlier versions and interrupted jobs, for a retention job."""
        all_folders = self._files.paths(f"{self.root}/*/{'[0-9]' * 8}-*")
        candidates = {
            folder
            for folder in all_folders
            if int(folder.rpartition("/")[2][:8]) <= self.version
        }
        return sorted(candidates.difference(*self._state.folders.values()))

    def _write_folders(self, dfs: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write catalog tables in dependency order, and derived tables concurrently with them."""
        folders = {}

        def write(name: str) -> None:
            folders[name] = self.write_folder(name, dfs[name])

        def write_catalog() -> None:
            for level in DEPENDENCY_LEVELS:
                run_concurrently(
                    *(
                        partial(write, table.name)
                        for table in level
                        if table.name in dfs
                    )
                )

        run_concurrently(
            write_catalog, *(partial(write, name) for name in dfs if name not in TABLES)
        )
        return folders

    def _catalog_alone(self) -> _Version:
        """Return this version's manifest without its derived tables and batch history."""
        names = [
            name for name in self._state.columns if name in (*TABLES, PENDING_REMOVALS)
        ]
        columns = {name: self._state.columns[name] for name in names}
        return _Version(
            {name: self.folders(name) for name in names}, columns, self._state.last_ids
        )

    def _plain_tables(self) -> _Version:
        """Build a manifest from the `NAME.parquet` files in `root`. A missing table starts empty."""
        paths = {name: table_path(self.root, name) for name in TABLES}
        folders = {
            name: [path] for name, path in paths.items() if self._files.exists(path)
        }
        if not folders:
            raise FileNotFoundError(f"{self.root} holds no catalog table")
        if missing := [name for name in TABLES if name not in folders]:
            logger.warning(
                "Starting without rows in %s: not found in %s",
                ", ".join(missing),
                self.root,
            )
        return _Version(
            folders, {name: table.columns for name, table in TABLES.items()}
        )

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        if name not in self._state.columns:
            raise LookupError(f"{self.root} has no table {name}")
        return self.spark.read.schema(to_ddl(self._state.columns[name])).parquet(
            *folders
        )

    def _version_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:08d}.json"

    def _read_version(self, version: int) -> _Version:
        return _Version(
            **json.loads(self._files.read_text(self._version_path(version)))
        )

    def _publish(self, state: _Version) -> None:
        try:
            self._files.create_text(
                self._version_path(self.version + 1), json.dumps(asdict(state))
            )
        except FileExistsError as error:
            raise CommitConflict(
                f"{self.root} has moved on from version {self.version}"
            ) from error
        self.version, self._state = self.version + 1, state


def open_catalog(spark: SparkSession, location: str) -> Catalog:
    """Open the latest version of the store at `location`, falling back to unversioned tables."""
    store = CatalogStore(spark, location)
    return store.catalog() if store.version else Catalog.read(spark, location)


def open_sized_catalog(spark: SparkSession, location: str) -> Catalog:
    """Open the catalog in a session tuned by `size_session_for_rows` to aggregate and join all ratings."""
    return open_catalog(
        size_session_for_rows(spark, open_catalog(spark, location).ratings.count()),
        location,
    )
