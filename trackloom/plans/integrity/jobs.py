"""Audit, repair and removal jobs for the catalog in `data_dir`.

Feeds are read from `feed_dir`, which defaults to `data_dir`. `data_dir` is never modified. Jobs that
write publish their catalog to `out_dir`, or to a new location in the cluster's shared directory.
Rerunning a job with the same `out_dir` continues from the catalog published there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackloom.plans.integrity import audits, maintenance, reloading, removals, repair
from trackloom.plans.views import compare_row_counts
from trackloom.schema import REMOVAL_FEED
from trackloom.sources.feeds import read_feed
from trackloom.sources.scratch import scratch_scope
from trackloom.sources.store import CatalogStore, open_catalog


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that required columns contain no nulls.

    Returns one row per null, with the table, the column and the key of the row to fix.
    """
    return audits.find_missing_values(open_catalog(spark, data_dir))


def audit_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for duplicate ids, names, titles, links and ratings.

    Returns one row per duplicated key. Use `merge_duplicates` to repair them.
    """
    return audits.find_duplicate_keys(open_catalog(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every foreign key references an existing row.

    Reports drop rows whose name lookup fails, so orphans would otherwise go unnoticed. Returns one row
    per dangling reference.
    """
    return audits.find_dangling_references(open_catalog(spark, data_dir))


def audit_single_or_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each song has either an album or its own release date.

    Returns songs with both (ambiguous release) or neither (unknown release).
    """
    return audits.find_album_or_date_violations(open_catalog(spark, data_dir))


def audit_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every stored score is between 1 and 5.

    Returns the out-of-range ratings as stored. They are included in counts but excluded from averages.
    """
    return audits.find_out_of_range_ratings(open_catalog(spark, data_dir))


def audit_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no name or title exceeds its table's length limit.

    Loads reject such values, so any violation was written outside a load. Returns one row per value
    with its length and the limit.
    """
    return audits.find_overlong_names(open_catalog(spark, data_dir))


def audit_loader_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the invariants that loads guarantee for every song they add.

    Returns one row per song and violation: no genre, missing album genre, or album artist mismatch.
    """
    return audits.find_load_rule_violations(open_catalog(spark, data_dir))


def unused_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unreferenced rows that are candidates for cleanup.

    Rejected records can leave unused artists and genres, and removals can leave empty albums. Songs
    and users without ratings are also listed.
    """
    return audits.find_unused_rows(open_catalog(spark, data_dir))


@scratch_scope()
def audit_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all six constraint audits as a data quality gate before the catalog is used.

    Publishes the results to the `violations` table. Returns one row per audit and table with a
    `passed` flag.
    """
    catalog = open_catalog(spark, data_dir)
    store = CatalogStore.at(spark, out_dir)
    store.commit(replace={"violations": audits.find_constraint_violations(catalog)})
    return audits.build_scorecard(catalog, store.table("violations"))


def import_checked_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import unvalidated tables, keeping only the rows that satisfy the catalog's constraints.

    Invalid rows are published to `NAME_quarantine` with the reason, so no data is lost. Returns row
    counts per table and outcome.
    """
    return repair.import_checked(
        open_catalog(spark, data_dir), CatalogStore.at(spark, out_dir)
    )


def merge_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge duplicate artists, genres, users, albums and songs.

    Their songs, links and ratings are reassigned to the surviving row. Returns each merged id with its
    surviving id.
    """
    return repair.merge_twins(CatalogStore.based_on(spark, data_dir, out_dir))


def link_album_genres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link every track to its album's genre and return the new links. Existing links are unchanged."""
    return repair.link_album_genres(CatalogStore.based_on(spark, data_dir, out_dir))


def clear_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Truncate a working copy of the catalog so that it can be loaded from scratch.

    The working copy references the source files, so no rows are written. Returns each table's row count
    before and after, both read from the published catalog.
    """
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    before = store.catalog()
    maintenance.clear(store)
    return compare_row_counts(before, store.catalog())


def delete_artists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Delete the artists in the removal feed, cascading to all their albums and songs.

    Returns the key of every deleted artist, album, song, link and rating as an audit trail.
    """
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    return removals.remove(
        store, read_feed(spark, feed_dir or data_dir, REMOVAL_FEED), "artist"
    )


def delete_albums(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Delete the albums in the removal feed, cascading to their tracks. Singles are kept.

    Returns the key of every deleted album, song, link and rating as an audit trail.
    """
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    return removals.remove(
        store, read_feed(spark, feed_dir or data_dir, REMOVAL_FEED), "album"
    )


def delete_songs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Delete the singles and tracks in the removal feed. Their albums are kept.

    Returns the key of every deleted song, link and rating as an audit trail.
    """
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    return removals.remove(
        store, read_feed(spark, feed_dir or data_dir, REMOVAL_FEED), "song"
    )


def delete_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Delete the users in the removal feed, cascading to their ratings.

    Returns one row per deleted user with the originating request and the number of ratings.
    """
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    return removals.erase_users(
        store, read_feed(spark, feed_dir or data_dir, REMOVAL_FEED)
    )


def delete_genres(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Delete the genres in the removal feed, unless an album references them.

    Songs are unlinked but kept. Returns one row per requested genre, marked `removed` or `blocked`.
    """
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    return removals.remove_genres(
        store, read_feed(spark, feed_dir or data_dir, REMOVAL_FEED)
    )


def apply_removals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Apply the entire removal feed in one atomic commit.

    Blocked genres and requests of unknown kind are published in the same commit. Returns each table's
    row count before and after.
    """
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    before = store.catalog()
    removals.apply_requests(store, read_feed(spark, feed_dir or data_dir, REMOVAL_FEED))
    return compare_row_counts(before, store.catalog()).selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_removed",
        "rows_after",
    )


def load_after_removals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Ingest all five feeds, removals first, so that deleted entries can be reloaded as new rows.

    Returns every added artist, genre, user, album and song with its new id, the `former_id` of any
    removed row with the same natural key, and its rating count.
    """
    return reloading.remove_then_load(
        CatalogStore.based_on(spark, data_dir, out_dir), feed_dir or data_dir
    )


def reset_and_reload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Truncate the catalog and reload it from a delivery without reusing ids.

    Returns each table's initial, post-truncation and final row counts, and its lowest new id.
    """
    return reloading.clear_then_load(
        CatalogStore.based_on(spark, data_dir, out_dir), feed_dir or data_dir
    )


def removal_impact(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Preview the removal feed without applying it, since one request can cascade to many rows.

    Returns one row per request with the entries it matches and the songs and ratings it would delete.
    """
    requests = read_feed(spark, feed_dir or data_dir, REMOVAL_FEED)
    return removals.compute_request_impact(open_catalog(spark, data_dir), requests)
