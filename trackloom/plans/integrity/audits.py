"""Data quality audits for the catalog. Each returns the violating rows, or none if the catalog is valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.operators.frames import union_all
from trackloom.operators.matching import build_match_key
from trackloom.operators.parallel import run_concurrently
from trackloom.plans.views import row_key
from trackloom.schema import RATINGS, SONGS, TABLES, Table, get_referencing_columns
from trackloom.sources.catalog import Catalog
from trackloom.sources.scratch import materialize

_NAMED_TABLES = [table for table in TABLES.values() if table.text]
_CHILD_TABLES = [table for table in TABLES.values() if table.parents]

# Tables checked by each constraint audit.
AUDITED_TABLES = {
    "audit_not_null": list(TABLES.values()),
    "audit_unique": list(TABLES.values()),
    "audit_foreign_keys": _CHILD_TABLES,
    "audit_single_or_track": [SONGS],
    "audit_rating_range": [RATINGS],
    "audit_lengths": _NAMED_TABLES,
}


def _table_name_column(table: Table) -> Column:
    return F.lit(table.name).alias("table_name")


def find_missing_values(catalog: Catalog) -> DataFrame:
    """Return (table_name, rule, row_key) per null in a required column. `rule` is the column name."""

    def find_nulls(table: Table) -> DataFrame:
        null_checks = ", ".join(
            f"if({column} IS NULL, '{column}', NULL)" for column in table.required
        )
        rule = F.expr(f"explode(array_compact(array({null_checks}))) AS rule")
        invalid_rows = catalog[table.name].filter(
            " OR ".join(f"{c} IS NULL" for c in table.required)
        )
        return invalid_rows.select(_table_name_column(table), rule, row_key(table))

    return union_all(map(find_nulls, TABLES.values()))


def find_duplicate_keys(catalog: Catalog) -> DataFrame:
    """Return each duplicated primary or unique key with its count, `n_rows`. Keys with nulls are ignored."""

    def find_duplicates(table: Table, key: tuple[str, ...]) -> DataFrame:
        df = catalog[table.name].dropna(subset=key)
        n_rows = F.count("*").alias("n_rows")
        if key == table.primary_key:
            key_counts = df.groupBy(*key).agg(n_rows)
        else:
            key_counts = df.groupBy(*build_match_key(df, key)).agg(
                F.min("id").alias("id"), n_rows
            )
        rule = F.lit(",".join(key)).alias("rule")
        return key_counts.filter("n_rows > 1").select(
            _table_name_column(table), rule, row_key(table), "n_rows"
        )

    return union_all(
        find_duplicates(table, key)
        for table in TABLES.values()
        for key in (table.primary_key, table.unique)
        if key
    )


def find_dangling_references(catalog: Catalog) -> DataFrame:
    """Return one row per non-null foreign key with no parent row, including the `missing_id`.

    Missing ids are computed first from the distinct foreign keys. There are usually few enough
    that the orphaned rows can then be selected without shuffling any child table.
    """

    def unpivot_foreign_keys(table: Table) -> DataFrame:
        stack_args = ", ".join(
            f"'{column}', '{parent}', {column}"
            for column, parent in table.parents.items()
        )
        stack_expr = F.expr(
            f"stack({len(table.parents)}, {stack_args}) AS (rule, parent, missing_id)"
        )
        return catalog[table.name].select(
            _table_name_column(table), row_key(table), stack_expr
        )

    references = union_all(map(unpivot_foreign_keys, _CHILD_TABLES))
    parent_ids = union_all(
        catalog[table.name].selectExpr(
            f"'{table.name}' AS parent", "id AS missing_id", "1 AS found"
        )
        for table in _NAMED_TABLES
    )
    ids = (
        union_all([references, parent_ids])
        .groupBy("parent", "missing_id")
        .agg(F.max("found").alias("found"))
    )
    missing_ids = materialize(ids.filter("found IS NULL").drop("found"))
    return references.join(missing_ids, ["parent", "missing_id"], "semi").select(
        "table_name", "rule", "row_key", "missing_id"
    )


def find_album_or_date_violations(catalog: Catalog) -> DataFrame:
    """Return songs that have `both` an album and their own release date, or `neither`."""
    return catalog.songs.filter(f"NOT ({SONGS.check})").selectExpr(
        "id AS song_id",
        "if(album_id IS NULL, 'neither', 'both') AS problem",
        "album_id",
        "release_date",
    )


def find_out_of_range_ratings(catalog: Catalog) -> DataFrame:
    """Return ratings with an out-of-range score. Null scores are reported as missing values instead."""
    return catalog.ratings.filter(f"NOT ({RATINGS.check})")


def find_overlong_names(catalog: Catalog) -> DataFrame:
    """Find names and titles that exceed their table's length limit, measured in code points."""
    return union_all(
        catalog[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            "id AS row_id",
            f"char_length({table.text}) AS n_chars",
            f"{table.max_chars} AS max_chars",
        )
        for table in _NAMED_TABLES
    ).filter("n_chars > max_chars")


def find_constraint_violations(catalog: Catalog) -> DataFrame:
    """Return all violations of declared constraints as (audit, table_name, rule, row_key)."""
    duplicate_keys, dangling_references = run_concurrently(
        lambda: materialize(find_duplicate_keys(catalog)),
        lambda: find_dangling_references(catalog),
    )
    violations_by_audit = {
        "audit_not_null": find_missing_values(catalog),
        "audit_unique": duplicate_keys,
        "audit_foreign_keys": dangling_references,
        "audit_single_or_track": find_album_or_date_violations(catalog).selectExpr(
            "'songs' AS table_name", "problem AS rule", "string(song_id) AS row_key"
        ),
        "audit_rating_range": find_out_of_range_ratings(catalog).select(
            _table_name_column(RATINGS), F.lit("rating").alias("rule"), row_key(RATINGS)
        ),
        "audit_lengths": find_overlong_names(catalog).selectExpr(
            "table_name", "'max_chars' AS rule", "string(row_id) AS row_key"
        ),
    }
    return union_all(
        df.select(F.lit(audit).alias("audit"), "table_name", "rule", "row_key")
        for audit, df in violations_by_audit.items()
    )


def build_scorecard(catalog: Catalog, violations: DataFrame) -> DataFrame:
    """Count `find_constraint_violations` results per audit and table, including valid and empty tables."""
    audits_by_table = {
        name: [audit for audit, tables in AUDITED_TABLES.items() if table in tables]
        for name, table in TABLES.items()
    }
    audit_map = F.map_from_arrays(
        F.lit(list(audits_by_table)), F.lit(list(audits_by_table.values()))
    )
    return (
        catalog.row_counts("n_checked")
        .withColumn("audit", F.explode(audit_map[F.col("table_name")]))
        .join(
            violations.groupBy("audit", "table_name").count(),
            ["audit", "table_name"],
            "left",
        )
        .selectExpr(
            "audit",
            "table_name",
            "n_checked",
            "zeroifnull(count) AS n_violations",
            "count IS NULL AS passed",
        )
    )


def find_load_rule_violations(catalog: Catalog) -> DataFrame:
    """Return (song_id, rule) for violations of load invariants that no declared constraint covers.

    Every song must have a genre (`no_genre`), and a track must have its album's genre
    (`album_genre_missing`) and its album's artist (`other_artist`).
    """
    songs = catalog.songs.withColumnRenamed("id", "song_id")
    albums = catalog.albums.selectExpr(
        "id AS album_id", "artist_id AS album_artist_id", "genre_id"
    )
    tracks = songs.join(albums, "album_id")
    violations_by_rule = {
        "no_genre": songs.join(
            catalog.song_genres.select("song_id").distinct(), "song_id", "anti"
        ),
        "album_genre_missing": tracks.filter("genre_id IS NOT NULL").join(
            catalog.song_genres.distinct(), ["song_id", "genre_id"], "anti"
        ),
        "other_artist": tracks.filter("artist_id != album_artist_id"),
    }
    return union_all(
        df.select("song_id", F.lit(rule).alias("rule"))
        for rule, df in violations_by_rule.items()
    )


def find_unused_rows(catalog: Catalog) -> DataFrame:
    """Return (table_name, row_id, name) for unreferenced artists, genres, users, albums and songs.

    A genre link counts as a reference to the genre only. A song is unused unless it has a rating.
    """

    def find_unreferenced(table: Table) -> DataFrame:
        foreign_keys = (
            fk
            for fk in get_referencing_columns(table.name)
            if fk != ("song_genres", "song_id")
        )
        referenced_ids = union_all(
            catalog[child].selectExpr(f"{column} AS id")
            for child, column in foreign_keys
        )
        unused = catalog[table.name].join(referenced_ids.distinct(), "id", "anti")
        return unused.select(
            _table_name_column(table),
            F.col("id").alias("row_id"),
            F.col(table.text).alias("name"),
        )

    return union_all(map(find_unreferenced, _NAMED_TABLES))
