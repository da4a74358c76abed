"""Reports and aggregates materialized as tables alongside the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.operators.frames import count_by, union_all
from trackloom.plans.integrity.maintenance import rewrite_tables
from trackloom.plans.integrity.removals import plan_removal
from trackloom.plans.reports import rankings
from trackloom.plans.views import dated_ratings
from trackloom.schema import RATINGS
from trackloom.sources.scratch import scratch_scope
from trackloom.sources.store import Batch, CatalogStore

SONG_TOTALS = "song_totals"
REMOVED_RATING_COUNTS = "lost_ratings"
_SONG_YEAR_KEY = ["song_id", "rating_year"]

# Select expressions that map each standard report to the combined schema.
_REPORT_PROJECTIONS = {
    "prolific_artists": ("place", "artist AS name", "n_singles AS total"),
    "last_single_in_year": ("artist AS name",),
    "top_genres": ("place", "genre AS name", "n_songs AS total"),
    "album_and_single_artists": ("artist AS name",),
    "most_rated_songs": ("place", "title AS name", "artist", "n_ratings AS total"),
    "most_engaged_users": ("place", "username AS name", "n_rated AS total"),
}


def publish_reports(store: CatalogStore, years: rankings.YearRange, n: int) -> None:
    """Overwrite the six standard reports from a single catalog snapshot.

    `last_single_in_year` uses the end year of `years`.
    """
    catalog = store.catalog()
    store.commit(
        replace={
            "prolific_artists": rankings.prolific_artists(catalog, years, n),
            "last_single_in_year": rankings.last_single_in_year(catalog, years[1]),
            "top_genres": rankings.top_genres(catalog, n),
            "album_and_single_artists": rankings.album_and_single_artists(catalog),
            "most_rated_songs": rankings.most_rated_songs(catalog, years, n),
            "most_engaged_users": rankings.most_engaged_users(catalog, years, n),
        }
    )


def published_reports(store: CatalogStore) -> DataFrame:
    """Return the union of the six published reports as (report, place, name, artist, total)."""
    return union_all(
        store.table(report).selectExpr(f"'{report}' AS report", *columns)
        for report, columns in _REPORT_PROJECTIONS.items()
    ).select("report", "place", "name", "artist", "total")


def refresh_song_totals(store: CatalogStore) -> None:
    """Incrementally refresh `song_totals`, the rating count per song and year.

    Only ratings appended since the last refresh are read, and `n_added` records their count.
    Late-arriving ratings count toward the year of their rating date. Ratings deleted by
    `remove_counted` are subtracted, and totals that reach zero are dropped. The first refresh, or
    one after any other rewrite of the ratings, falls back to a full recompute.
    """
    base_version = store.last_batch(SONG_TOTALS)
    if base_version == store.version:
        return
    catalog, decrements = store.catalog(), []
    if base_version > 0 and store.as_of(base_version + 1).folders(
        REMOVED_RATING_COUNTS
    ) != store.as_of(base_version).folders(REMOVED_RATING_COUNTS):
        base_version += 1
        decrements = [
            store.as_of(base_version)
            .table(REMOVED_RATING_COUNTS)
            .selectExpr(*_SONG_YEAR_KEY, "-n_removed AS n_ratings")
        ]
    if base_version > 0 and store.has_only_grown("ratings", base_version):
        new_ratings = dated_ratings(
            catalog.replacing(ratings=store.added_rows("ratings", base_version))
        )
        increments = new_ratings.selectExpr(
            *_SONG_YEAR_KEY, "1 AS n_ratings", "1 AS n_added"
        )
        counts = union_all(
            [store.table(SONG_TOTALS).drop("n_added"), *decrements, increments]
        )
    else:
        counts = dated_ratings(catalog).selectExpr(
            *_SONG_YEAR_KEY, "1 AS n_ratings", "0 AS n_added"
        )
    totals = _sum_by_song_year(counts, "n_ratings", "n_added").filter("n_ratings > 0")
    store.commit(
        replace={SONG_TOTALS: totals}, batch=Batch(SONG_TOTALS, store.version + 1)
    )


@scratch_scope()
def remove_counted(store: CatalogStore, requests: DataFrame, source: str) -> None:
    """Refresh the totals, then apply artist, album, song and user deletions as a batch of `source`.

    The deletion commit also writes `lost_ratings`, the deleted rating counts by song and year, for
    the next refresh to subtract.
    """
    refresh_song_totals(store)
    removal = plan_removal(store.catalog(), requests)
    removed_ratings = dated_ratings(
        removal.catalog.replacing(ratings=removal.lost_rows(RATINGS))
    )
    tables = {
        **removal.surviving_tables(),
        REMOVED_RATING_COUNTS: count_by(
            removed_ratings, *_SONG_YEAR_KEY, name="n_removed"
        ),
    }
    rewrite_tables(store, tables, Batch(source, store.version + 1))


def compare_totals_after_removal(store: CatalogStore, source: str) -> DataFrame:
    """Compare current song totals with those before the last `remove_counted` batch of `source`.

    Returns the previous, removed, most recently added and current rating counts per song and year.
    """
    snapshot = store.as_of(store.last_batch(source))
    totals_before = snapshot.table(SONG_TOTALS).selectExpr(
        *_SONG_YEAR_KEY, "n_ratings AS n_before"
    )
    counts = union_all(
        [totals_before, snapshot.table(REMOVED_RATING_COUNTS), store.table(SONG_TOTALS)]
    )
    return _sum_by_song_year(counts, "n_before", "n_removed", "n_added", "n_ratings")


def _sum_by_song_year(counts: DataFrame, *columns: str) -> DataFrame:
    return counts.groupBy(*_SONG_YEAR_KEY).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in columns)
    )
