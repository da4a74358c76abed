"""Repair catalog integrity by quarantining invalid rows or merging duplicates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.operators.frames import union_all
from trackloom.operators.matching import find_duplicate_rows
from trackloom.operators.parallel import run_concurrently
from trackloom.plans.integrity.maintenance import rewrite_tables
from trackloom.plans.views import genre_names
from trackloom.schema import DEPENDENCY_LEVELS, RATINGS, SONG_GENRES, TABLES, Table
from trackloom.sources.catalog import Catalog
from trackloom.sources.scratch import materialize, scratch_scope
from trackloom.sources.store import PENDING_REMOVALS, CatalogStore

MERGED_IDS = "merged_ids"


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for rows rejected while importing `table`."""
    return f"{table}_quarantine"


@scratch_scope()
def import_checked(unchecked: Catalog, store: CatalogStore) -> DataFrame:
    """Publish the rows that satisfy all declared constraints and quarantine the rest.

    A quarantined row gets the first applicable `outcome`: `missing_value`, `too_long`,
    `failed_check`, `orphan` or `duplicate`. Parent tables are validated first, so the children of
    a rejected row become orphans. Returns the written row counts by table and outcome.
    """
    kept: dict[str, DataFrame] = {}
    rejected: dict[str, DataFrame] = {}
    for level in DEPENDENCY_LEVELS:
        splits = run_concurrently(
            *(
                partial(_split_valid_and_rejected, unchecked, table, kept)
                for table in level
            )
        )
        for table, split in zip(level, splits):
            kept[table.name], rejected[quarantine_table_name(table.name)] = split
    # Quarantined rows may be corrected and reimported, so their ids stay reserved.
    high_water_marks = [
        unchecked.last_ids(),
        *([store.catalog().last_ids()] if store.folders("artists") else []),
    ]
    last_ids = {
        name: max(ids[name] for ids in high_water_marks) for name in high_water_marks[0]
    }
    store.commit(
        replace={**kept, **rejected}, drop=[PENDING_REMOVALS], last_ids=last_ids
    )

    def count_outcomes(table_name: str) -> DataFrame:
        kept_counts = store.table(table_name).selectExpr(
            "'kept' AS outcome", "count(*) AS n_rows"
        )
        rejected_counts = (
            store.table(quarantine_table_name(table_name)).groupBy("outcome").count()
        )
        return kept_counts.union(rejected_counts).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    return union_all(map(count_outcomes, TABLES)).filter("n_rows > 0")


def _split_valid_and_rejected(
    unchecked: Catalog, table: Table, kept: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split a table into valid and rejected rows, given the validated parent tables in `kept`."""
    # Identical rows need a surrogate id to distinguish them. It is stable only once materialized.
    row_id = F.monotonically_increasing_id()
    validated = materialize(
        _validate_rows(unchecked[table.name], table, kept).withColumn("tag", row_id)
    )
    valid_rows = validated.filter("outcome IS NULL")
    key_columns = list(table.unique or table.primary_key)
    order_by = ("rating_date", "rating") if table is RATINGS else table.primary_key
    duplicates = find_duplicate_rows(
        valid_rows, key_columns, order_by, "tag"
    ).withColumn("outcome", F.lit("duplicate"))
    rejected_rows = union_all([validated.filter("outcome IS NOT NULL"), duplicates])
    return (
        valid_rows.join(duplicates, "tag", "anti").select(*table.columns),
        rejected_rows.select(*table.columns, "outcome"),
    )


def _validate_rows(
    df: DataFrame, table: Table, kept: dict[str, DataFrame]
) -> DataFrame:
    violation = F.when(
        F.expr(" OR ".join(f"{c} IS NULL" for c in table.required)), "missing_value"
    )
    if table.text:
        violation = violation.when(
            F.char_length(table.text) > table.max_chars, "too_long"
        )
    if table.check:
        violation = violation.when(~F.expr(table.check), "failed_check")
    for column, parent in table.parents.items():
        # Join on the row's own id when an optional foreign key is null, to avoid null-key skew.
        join_key = (
            F.coalesce(column, "id") if column in table.optional else F.col(column)
        )
        parent_ids = kept[parent].selectExpr(f"id AS in_{parent}")
        df = df.join(parent_ids, join_key == F.col(f"in_{parent}"), "left")
        violation = violation.when(
            F.isnotnull(column) & F.isnull(f"in_{parent}"), "orphan"
        )
    return df.select(*table.columns, violation.alias("outcome"))


@scratch_scope()
def merge_twins(store: CatalogStore) -> DataFrame:
    """Deduplicate rows by natural key, keeping the lowest id, and publish the result.

    Parents are merged first, which can create duplicates among their children. Foreign keys are
    remapped to the retained row, and only the earliest rating per user and song is kept. Returns one
    (table_name, old_id, kept_id) row per merged duplicate, also published as `merged_ids`.
    """
    catalog = store.catalog()
    id_mappings: dict[str, DataFrame] = {}

    def remap_foreign_keys(table: Table) -> DataFrame:
        df = catalog[table.name]
        for column, parent in table.parents.items():
            if parent in id_mappings:
                df = df.join(
                    id_mappings[parent].withColumnRenamed("id", column), column, "left"
                )
                df = df.withColumn(column, F.coalesce("kept_id", column)).drop(
                    "kept_id"
                )
        return df.select(*table.columns)

    def build_id_mapping(table: Table) -> DataFrame:
        duplicates = find_duplicate_rows(
            remap_foreign_keys(table), list(table.unique), [], "id"
        )
        return duplicates.selectExpr("id", "first_id AS kept_id")

    for table_names in (("artists", "genres", "users"), ("albums", "songs")):
        id_mappings.update(
            zip(
                table_names,
                run_concurrently(
                    *(partial(build_id_mapping, TABLES[name]) for name in table_names)
                ),
            )
        )

    merged = {
        name: remap_foreign_keys(TABLES[name]).join(mapping, "id", "anti")
        for name, mapping in id_mappings.items()
    }
    merged["song_genres"] = remap_foreign_keys(SONG_GENRES).distinct()
    merged["ratings"] = _deduplicate_ratings(remap_foreign_keys(RATINGS))
    merged[MERGED_IDS] = union_all(
        mapping.selectExpr(f"'{name}' AS table_name", "id AS old_id", "kept_id")
        for name, mapping in id_mappings.items()
    )
    rewrite_tables(store, merged)
    return store.table(MERGED_IDS)


def _deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Keep one rating per user and song, by earliest date and then lowest score, with nulls last.

    The date and score are packed into one integer so Spark can take the minimum without a sort.
    """
    null_date_sentinel = 2**31
    null_rating_sentinel = 256
    packed_expr = f"shiftleft(coalesce(unix_date(rating_date), {null_date_sentinel}), 9) + coalesce(rating + 128, {null_rating_sentinel})"
    return (
        ratings.groupBy(*RATINGS.primary_key)
        .agg(F.expr(f"min({packed_expr}) AS first"))
        .selectExpr(
            *RATINGS.primary_key,
            f"tinyint(nullif(first & 511, {null_rating_sentinel}) - 128) AS rating",
            f"date_from_unix_date(int(nullif(shiftright(first, 9), {null_date_sentinel}))) AS rating_date",
        )
    )


def link_album_genres(store: CatalogStore) -> DataFrame:
    """Backfill the link from each track to its album's genre, if that genre exists. Return the new links."""
    catalog, version = store.catalog(), store.version
    albums = catalog.albums.join(genre_names(catalog), "genre_id", "semi")
    expected_links = catalog.songs.join(
        albums.selectExpr("id AS album_id", "genre_id"), "album_id"
    )
    join_keys = list(SONG_GENRES.primary_key)
    missing_links = expected_links.selectExpr("id AS song_id", "genre_id").join(
        catalog.song_genres.distinct(), join_keys, "anti"
    )
    store.commit(append={"song_genres": missing_links})
    return store.added_rows("song_genres", since_version=version)
