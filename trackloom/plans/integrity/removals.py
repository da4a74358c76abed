"""Cascading deletes for removal requests that identify rows by name.

Deletes cascade from artists to albums and songs, from albums to tracks, from songs to genre links
and ratings, from users to ratings, and from genres to genre links. A genre referenced by an album
cannot be deleted. This module resolves the ids to delete; `Catalog.without` filters the tables.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.operators.frames import count_by, union_all
from trackloom.operators.joins import skew_join
from trackloom.operators.matching import min_by_collated_key, find_matching_rows
from trackloom.operators.parallel import run_concurrently
from trackloom.plans.integrity.maintenance import rewrite_tables
from trackloom.plans.views import prefilter_artist_names, row_key
from trackloom.schema import ALBUMS, ARTISTS, GENRES, SONGS, TABLES, USERS, Table
from trackloom.sources.catalog import Catalog
from trackloom.sources.scratch import materialize, scratch_scope
from trackloom.sources.store import PENDING_REMOVALS, Batch, CatalogStore

TABLE_BY_KIND = {
    "artist": ARTISTS,
    "album": ALBUMS,
    "song": SONGS,
    "user": USERS,
    "genre": GENRES,
}
CASCADING_KINDS = ("artist", "album", "song", "user")

BLOCKED_GENRES = "blocked_genres"
UNKNOWN_REQUESTS = "unknown_requests"


def find_requested_rows(catalog: Catalog, requests: DataFrame, kind: str) -> DataFrame:
    """Return (id, name, first_seq) for each catalog row that matches a request of `kind`."""
    table = TABLE_BY_KIND[kind]
    kind_requests = requests.filter(F.col("kind") == kind).withColumnRenamed(
        "seq", "first_seq"
    )
    df = catalog[table.name].withColumnRenamed(table.text, "name")
    join_keys = ["name"]
    if "artist_id" in table.columns:
        df = df.join(prefilter_artist_names(catalog, kind_requests), "artist_id")
        join_keys = ["artist", "name"]
    return find_matching_rows(df, kind_requests, join_keys, "first_seq").select(
        "id", "name", "first_seq"
    )


@dataclass(frozen=True)
class RemovalPlan:
    """Rows to delete from `catalog`. `ids` maps table names to DataFrames with an `id` column."""

    catalog: Catalog
    ids: dict[str, DataFrame]

    def surviving_tables(self) -> dict[str, DataFrame]:
        """Return the remaining rows of every table that the removal can affect."""
        remaining = self.catalog.without(self.ids)
        return {table.name: remaining[table.name] for table in self._reached_tables()}

    def removed_rows(self) -> DataFrame:
        """Return (table_name, row_key, n_rows) for deleted rows, counting each once if cascades overlap."""
        return union_all(
            self._removed_keys(table).select(
                F.lit(table.name).alias("table_name"), row_key(table), "n_rows"
            )
            for table in self._reached_tables()
        )

    def lost_rows(self, table: Table) -> DataFrame:
        """Return each row deleted from `table` once. `table` must be one of the affected tables."""
        remaining = self.catalog[table.name]
        deleted_dfs = []
        for column, owner in table.owners.items():
            if owner in self.ids:
                ids = self.ids[owner].selectExpr(f"id AS {column}")
                deleted_dfs.append(remaining.join(ids, column, "semi"))
                remaining = remaining.join(ids, column, "anti")
        return union_all(deleted_dfs)

    def hide(self, store: CatalogStore, batch: Batch | None = None) -> None:
        """Commit the removal as a soft delete, deferring table rewrites to `compact`."""
        ids = union_all(
            df.select(F.lit(table_name).alias("table_name"), "id")
            for table_name, df in self.ids.items()
        )
        store.commit(
            append={PENDING_REMOVALS: ids},
            last_ids=self.catalog.last_ids(),
            batch=batch,
        )

    def _reached_tables(self) -> list[Table]:
        return [
            table
            for table in TABLES.values()
            if self.ids.keys() & table.owners.values()
        ]

    def _removed_keys(self, table: Table) -> DataFrame:
        if table.has_id:
            return self.ids[table.name].selectExpr("id", "1L AS n_rows")
        return count_by(self.lost_rows(table), *table.primary_key, name="n_rows")


def plan_removal(
    catalog: Catalog, requests: DataFrame, kinds: Collection[str] = CASCADING_KINDS
) -> RemovalPlan:
    """Resolve requests of the given `kinds` (artist, album, song or user) to all ids in their cascades."""
    if unsupported_kinds := set(kinds) - set(CASCADING_KINDS):
        raise ValueError(
            f"No cascade starts from a request of kind {', '.join(sorted(unsupported_kinds))}"
        )

    def resolve_cascade(*cascade_order: str) -> dict[str, DataFrame]:
        ids: dict[str, DataFrame] = {}
        for kind in cascade_order:
            table = TABLE_BY_KIND[kind]
            affected_dfs = [
                catalog[table.name].join(
                    ids[parent].selectExpr(f"id AS {column}"), column, "semi"
                )
                for column, parent in table.parents.items()
                if parent in ids
            ]
            if kind in kinds:
                affected_dfs.append(find_requested_rows(catalog, requests, kind))
            if affected_dfs:
                ids[table.name] = materialize(
                    union_all(df.select("id") for df in affected_dfs).distinct()
                )
        return ids

    music_ids, user_ids = run_concurrently(
        partial(resolve_cascade, "artist", "album", "song"),
        partial(resolve_cascade, "user"),
    )
    return RemovalPlan(catalog, {**music_ids, **user_ids})


def evaluate_genre_removals(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Label each requested genre `blocked` if an album references it, or `removed` otherwise."""
    requested_genres = find_requested_rows(catalog, requests, "genre").selectExpr(
        "id AS genre_id", "name AS genre"
    )
    album_counts = count_by(catalog.albums, "genre_id", name="n_albums")
    link_counts = count_by(catalog.song_genres, "genre_id", name="n_links")
    outcomes = (
        requested_genres.join(album_counts, "genre_id", "left")
        .join(link_counts, "genre_id", "left")
        .selectExpr(
            "genre_id",
            "genre",
            "if(n_albums IS NULL, 'removed', 'blocked') AS outcome",
            "zeroifnull(n_albums) AS n_albums",
            "if(n_albums IS NULL, zeroifnull(n_links), 0) AS n_links_removed",
        )
    )
    return materialize(outcomes)


def remove(store: CatalogStore, requests: DataFrame, kind: str) -> DataFrame:
    """Apply the artist, album or song removal requests and return the plan's `removed_rows`."""
    plan = plan_removal(store.catalog(), requests, [kind])
    rewrite_tables(store, plan.surviving_tables())
    return plan.removed_rows()


def erase_users(store: CatalogStore, requests: DataFrame) -> DataFrame:
    """Apply the user removal requests and return one audit record per deleted account."""
    catalog = store.catalog()
    users = materialize(find_requested_rows(catalog, requests, "user"))
    rewrite_tables(store, RemovalPlan(catalog, {"users": users}).surviving_tables())
    erased_users = users.selectExpr("id AS user_id", "name AS username", "first_seq")
    rating_counts = (
        catalog.ratings.join(erased_users, "user_id", "semi").groupBy("user_id").count()
    )
    return erased_users.join(rating_counts, "user_id", "left").selectExpr(
        *erased_users.columns, "zeroifnull(count) AS n_ratings"
    )


def remove_genres(store: CatalogStore, requests: DataFrame) -> DataFrame:
    """Delete requested genres that no album references and return the `evaluate_genre_removals` result."""
    catalog = store.catalog()
    outcomes = evaluate_genre_removals(catalog, requests)
    rewrite_tables(store, _genre_removal_tables(RemovalPlan(catalog, {}), outcomes))
    return outcomes


@scratch_scope()
def apply_requests(
    store: CatalogStore, requests: DataFrame, batch: Batch | None = None
) -> None:
    """Apply a batch of mixed removal requests in a single commit.

    Genres are evaluated last, so only the remaining albums can block their removal. Also publishes
    `blocked_genres`, and `unknown_requests` for requests with a null or unrecognized kind.
    """
    catalog = store.catalog()
    plan = plan_removal(catalog, requests)
    genre_outcomes = evaluate_genre_removals(catalog.without(plan.ids), requests)
    unknown_requests = requests.filter(
        F.isnull("kind") | ~F.col("kind").isin(*TABLE_BY_KIND)
    )
    rewrite_tables(
        store,
        {
            **_genre_removal_tables(plan, genre_outcomes),
            UNKNOWN_REQUESTS: unknown_requests,
        },
        batch,
    )


def _genre_removal_tables(
    plan: RemovalPlan, outcomes: DataFrame
) -> dict[str, DataFrame]:
    genre_ids = outcomes.filter("outcome = 'removed'").selectExpr("genre_id AS id")
    tables = RemovalPlan(
        plan.catalog, {**plan.ids, "genres": genre_ids}
    ).surviving_tables()
    return {**tables, BLOCKED_GENRES: outcomes.filter("outcome = 'blocked'")}


def compute_request_impact(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Count the matched rows, songs and ratings that each request would delete in isolation.

    Duplicate requests are evaluated once, keyed by their lowest `seq` (`first_seq`).
    """
    matches = materialize(
        union_all(
            find_requested_rows(catalog, requests, kind).selectExpr(
                "first_seq", f"id AS {kind}_id"
            )
            for kind in CASCADING_KINDS
        )
    )

    def get_matched_ids(column: str) -> DataFrame:
        return matches.select("first_seq", column).dropna()

    albums = catalog.albums.selectExpr("id AS album_id", "artist_id")
    songs = catalog.songs.selectExpr("id AS song_id", "artist_id", "album_id")
    affected_albums = union_all(
        [
            get_matched_ids("album_id"),
            albums.join(get_matched_ids("artist_id"), "artist_id"),
        ]
    )
    affected_songs = union_all(
        [
            get_matched_ids("song_id"),
            songs.join(get_matched_ids("artist_id"), "artist_id"),
            songs.join(affected_albums.drop("artist_id"), "album_id"),
        ]
    )

    def add_rating_counts(df: DataFrame, join_key: str) -> DataFrame:
        df = materialize(df)
        affected_ratings = skew_join(
            catalog.ratings, df.select(join_key).distinct(), join_key, "semi"
        )
        counts = count_by(affected_ratings, join_key, name="n_ratings")
        return df.join(counts, join_key, "left")

    metric_columns = ["n_matched", "n_songs", "n_ratings"]
    metric_dfs = [
        matches.selectExpr("first_seq", "1 AS n_matched"),
        add_rating_counts(
            affected_songs.selectExpr(
                "first_seq", "song_id", "1 AS n_songs"
            ).distinct(),
            "song_id",
        ),
        add_rating_counts(get_matched_ids("user_id"), "user_id"),
    ]
    impact = (
        union_all(metric_dfs)
        .groupBy("first_seq")
        .agg(*(F.sum(c).alias(c) for c in metric_columns))
    )

    cascading_requests = requests.filter(
        F.col("kind").isin(*CASCADING_KINDS)
    ).withColumn(
        "artist",
        F.when(F.col("kind").isin("album", "song"), F.col("artist")).otherwise(""),
    )
    join_keys = ["kind", "artist", "name"]
    first_seq_by_key = min_by_collated_key(
        cascading_requests.withColumnRenamed("seq", "first_seq"), join_keys, "first_seq"
    )
    impact_by_key = first_seq_by_key.join(impact, "first_seq")
    return (
        cascading_requests.join(impact_by_key, join_keys, "left")
        .select("seq", "kind", *metric_columns)
        .fillna(0)
    )
