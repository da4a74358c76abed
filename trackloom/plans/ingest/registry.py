"""Look up artists and genres by name, and create those missing from the catalog."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackloom.functions.names import collated, is_valid_name
from trackloom.operators.frames import union_all
from trackloom.operators.numbering import number_rows
from trackloom.operators.parallel import run_concurrently
from trackloom.schema import ARTISTS, GENRES, Table
from trackloom.sources.catalog import Catalog
from trackloom.sources.scratch import materialize
from trackloom.sources.store import CatalogStore


@dataclass(frozen=True)
class NameRegistry:
    """A name-to-id lookup for the entries of one table that a batch references.

    Attributes:
        spellings: (spelling, id, name, is_new, is_sent) for every incoming or stored spelling of
            these entries. `name` is the canonical spelling. Joins to this lookup need no collation.
        stored_ids: (own_id, id) for every stored row of these entries. The two ids differ where a
            row duplicates a stored name.
        last_id: The highest id in use, new entries included.
    """

    spellings: DataFrame
    stored_ids: DataFrame
    last_id: int

    def added(self) -> DataFrame:
        """Return the (id, name) rows to append to the table."""
        return self.spellings.filter("is_new AND spelling = name").select("id", "name")

    def resolve(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows of `df` with a valid name in `column`, adding its id as `<column>_id`."""
        ids = self.spellings.selectExpr(f"spelling AS {column}", f"id AS {column}_id")
        return df.join(ids, column)


def extract_incoming_names(table: Table, releases: Sequence[DataFrame]) -> DataFrame:
    """Return (spelling, arrival) for the valid artist or genre names in batches of singles and albums.

    Includes records that fail other validation checks. Batches arrive in the order given.
    """

    def extract_batch_names(batch_index: int, batch: DataFrame) -> DataFrame:
        genres_expr = "genres" if "genres" in batch.columns else "array(genre)"
        names_expr = genres_expr if table is GENRES else "array(artist)"
        exploded = batch.selectExpr(
            "seq", f"posexplode({names_expr}) AS (position, spelling)"
        )
        return exploded.selectExpr(
            "spelling", f"struct({batch_index} AS turn, seq, position) AS arrival"
        )

    incoming = union_all(
        extract_batch_names(batch_index, batch)
        for batch_index, batch in enumerate(releases)
    )
    return incoming.filter(is_valid_name("spelling", table.max_chars))


def resolve_names(
    catalog: Catalog, table: Table, releases: Sequence[DataFrame]
) -> DataFrame:
    """Resolve each incoming name to its entry in `table`, with one row per incoming or stored spelling.

    A stored name resolves to its lowest `stored_id` and that row's `name`. A new name has a null
    `stored_id` and uses the spelling that arrived first.

    Returns:
        (spelling, stored_id, name, first_arrival, is_sent)
    """
    stored = (
        catalog[table.name]
        .filter("name IS NOT NULL")
        .selectExpr("name AS spelling", "id")
    )
    spellings = (
        union_all([stored, extract_incoming_names(table, releases)])
        .groupBy("spelling")
        .agg(F.min("id").alias("id"), F.min("arrival").alias("arrival"))
    )
    name_window = Window.partitionBy(collated("spelling"))
    precedence = F.struct(F.isnull("id"), "id", "arrival")
    return spellings.select(
        "spelling",
        F.min("id").over(name_window).alias("stored_id"),
        F.min_by("spelling", precedence).over(name_window).alias("name"),
        F.min("arrival").over(name_window).alias("first_arrival"),
        F.isnotnull("arrival").alias("is_sent"),
    ).filter("first_arrival IS NOT NULL")


def register(
    catalog: Catalog, table: Table, releases: Sequence[DataFrame]
) -> NameRegistry:
    """Build a registry from `resolve_names`, assigning ids to new names in arrival order."""
    entries, last_id = run_concurrently(
        lambda: materialize(resolve_names(catalog, table, releases)),
        lambda: catalog.last_id(table.name),
    )
    new_names = entries.filter("stored_id IS NULL AND spelling = name").select(
        "name", "first_arrival"
    )
    stored = (
        catalog[table.name]
        .selectExpr("id AS own_id", "name AS spelling")
        .join(entries, "spelling")
    )
    new_ids, stored_ids = run_concurrently(
        lambda: number_rows(new_names, ["first_arrival"], "new_id", last_id),
        lambda: materialize(stored.selectExpr("own_id", "stored_id AS id")),
    )
    resolved = entries.join(new_ids.rows, "name", "left").selectExpr(
        "spelling",
        "coalesce(stored_id, new_id) AS id",
        "name",
        "stored_id IS NULL AS is_new",
        "is_sent",
    )
    return NameRegistry(materialize(resolved), stored_ids, new_ids.last)


def build_name_registries(catalog: Catalog, *releases: DataFrame) -> list[NameRegistry]:
    """Build the artist and genre registries for batches of singles and albums."""
    return run_concurrently(
        *(partial(register, catalog, table, releases) for table in (ARTISTS, GENRES))
    )


def publish_names(store: CatalogStore, *releases: DataFrame) -> dict[str, NameRegistry]:
    """Commit only the new artists and genres in `releases` to the store."""
    registries = dict(
        zip(("artists", "genres"), build_name_registries(store.catalog(), *releases))
    )
    store.commit(
        append={table: registry.added() for table, registry in registries.items()},
        last_ids={table: registry.last_id for table, registry in registries.items()},
    )
    return registries


def get_existing_titles(
    catalog: Catalog, table: Table, artists: NameRegistry
) -> DataFrame:
    """Return (artist_id, title) for the stored songs or albums of the artists in a batch.

    If an artist is stored twice, the titles of both rows are returned under the lower id.
    """
    titles = catalog[table.name].selectExpr(
        "artist_id AS own_id", f"{table.text} AS title"
    )
    return titles.join(artists.stored_ids, "own_id").selectExpr(
        "id AS artist_id", "title"
    )
