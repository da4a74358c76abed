"""Report jobs for the catalog in `data_dir`. Feeds are read from `feed_dir` (default: `data_dir`).

`data_dir` is never modified. Jobs that write output publish their tables under `out_dir`, which
defaults to a new path in the cluster's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackloom.plans.ingest.delivery import deliver
from trackloom.plans.reports import estimates, listening, publishing, rankings, releases
from trackloom.schema import ALBUM_FEED, NEXT_RATING_FEED, RATING_FEED, REMOVAL_FEED
from trackloom.session import size_session_for_rows
from trackloom.sources.catalog import table_path
from trackloom.sources.feeds import compute_delivery_name, read_feed
from trackloom.sources.scratch import new_scratch_path, scratch_scope
from trackloom.sources.store import (
    Batch,
    CatalogStore,
    open_catalog,
    open_sized_catalog,
)


def prolific_artists(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2015,
    last_year: int = 2020,
    n: int = 100,
) -> DataFrame:
    """List the `n` artists with the most singles from `first_year` to `last_year`.

    Album tracks are excluded. Ties are broken alphabetically.
    """
    return rankings.prolific_artists(
        open_catalog(spark, data_dir), (first_year, last_year), n
    )


def last_single_in_year(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """List the artists whose latest single was released in `year`.

    Albums are ignored, so this shows who stopped releasing singles that year.
    """
    return rankings.last_single_in_year(open_catalog(spark, data_dir), year)


def top_genres(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """List the `n` genres with the most songs in the catalog.

    A song counts in each of its genres. Ties are broken alphabetically.
    """
    return rankings.top_genres(open_catalog(spark, data_dir), n)


def album_and_single_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the artists with at least one single and one album track."""
    return rankings.album_and_single_artists(open_catalog(spark, data_dir))


def most_rated_songs(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2018,
    last_year: int = 2021,
    n: int = 100,
) -> DataFrame:
    """List the `n` songs rated most often from `first_year` to `last_year`.

    Songs are ranked by rating count, regardless of score.
    """
    return rankings.most_rated_songs(
        open_catalog(spark, data_dir), (first_year, last_year), n
    )


def most_engaged_users(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2018,
    last_year: int = 2021,
    n: int = 100,
) -> DataFrame:
    """List the `n` users with the most ratings from `first_year` to `last_year`."""
    return rankings.most_engaged_users(
        open_catalog(spark, data_dir), (first_year, last_year), n
    )


def load_and_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    first_year: int = 2021,
    last_year: int = 2023,
    n: int = 10,
) -> DataFrame:
    """Run the scheduled pipeline: ingest a delivery, then overwrite the six standard reports.

    Returns the union of all six reports, read back from the published output.
    """
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    store = CatalogStore(
        size_session_for_rows(spark, store.catalog().ratings.count()), store.root
    )
    deliver(store, feed_dir or data_dir)
    publishing.publish_reports(store, (first_year, last_year), n)
    return publishing.published_reports(store)


def refresh_song_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Load the rating feed and incrementally update the rating counts per song and year.

    Returns the full `song_totals` table, with each row marked `inserted`, `updated` or `unchanged`.
    """
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    publishing.refresh_song_totals(store)
    deliver(store, feed_dir or data_dir, [RATING_FEED])
    publishing.refresh_song_totals(store)
    return store.table(publishing.SONG_TOTALS).selectExpr(
        "*",
        "CASE n_added WHEN 0 THEN 'unchanged' WHEN n_ratings THEN 'inserted' ELSE 'updated' END"
        " AS action",
    )


def refresh_totals_after_removals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Maintain the rating counts per song and year across a load, the removal feed and the next load.

    After one full aggregation, only inserted and deleted ratings are counted. Returns each total before
    the removals, the number of ratings removed and added since, and the current total.
    """
    store = CatalogStore.based_on(spark, data_dir, out_dir)
    feed_dir = feed_dir or data_dir
    delivery_name = compute_delivery_name(
        spark, feed_dir, [RATING_FEED, REMOVAL_FEED, NEXT_RATING_FEED]
    )
    removal_batch_name = f"{REMOVAL_FEED.name}-{delivery_name}"
    if not store.has_applied(Batch(removal_batch_name)):
        publishing.refresh_song_totals(store)
        deliver(store, feed_dir, [RATING_FEED], delivery_name)
        publishing.remove_counted(
            store, read_feed(spark, feed_dir, REMOVAL_FEED), removal_batch_name
        )
    deliver(store, feed_dir, [NEXT_RATING_FEED], delivery_name)
    publishing.refresh_song_totals(store)
    return publishing.compare_totals_after_removal(store, removal_batch_name)


def prolific_artists_by_year(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """List the `n` artists with the most singles per release year, in one pass."""
    return rankings.prolific_artists_by_year(open_catalog(spark, data_dir), n)


def most_rated_songs_by_genre(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2018,
    last_year: int = 2021,
    n: int = 10,
) -> DataFrame:
    """List the `n` most rated songs within each genre, so that small genres get a chart too.

    Counts ratings from `first_year` to `last_year`. A song is ranked in each of its genres.
    """
    catalog = open_catalog(spark, data_dir)
    return rankings.most_rated_songs_by_genre(catalog, (first_year, last_year), n)


def monthly_song_chart(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """List the top `n` songs by rating count for each month.

    Each entry includes its previous month's rank and cumulative months on the chart, to distinguish
    new entries from long-running hits.
    """
    return rankings.monthly_song_chart(open_catalog(spark, data_dir), n)


def song_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Denormalize the catalog into one table that a search page can read without joins.

    Publishes and returns `song_directory`: one row per song, with ids resolved to names.
    """
    store = CatalogStore.at(spark, out_dir)
    store.commit(
        replace={
            "song_directory": releases.song_directory(open_catalog(spark, data_dir))
        }
    )
    return store.table("song_directory")


@scratch_scope()
def export_album_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the albums as an album feed without ids, for loading into another catalog.

    Writes `album_feed.parquet` in `out_dir` and returns the feed read back from that path. The output
    path must not already exist.
    """
    out_dir = out_dir or new_scratch_path(spark, "export")
    records = releases.album_records(open_catalog(spark, data_dir))
    records.write.parquet(table_path(out_dir, ALBUM_FEED.name))
    return read_feed(spark, out_dir, ALBUM_FEED)


def artist_discography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's discography for an artist page.

    Returns the counts of singles, albums and tracks, the first and last release, and the longest gap
    between consecutive releases.
    """
    return releases.discographies(open_catalog(spark, data_dir))


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre trends among new releases.

    Returns one row per year and genre with its song count, its share of that year's songs and the
    year-over-year change.
    """
    return releases.genre_trends(open_catalog(spark, data_dir))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure genre co-occurrence to find related genres and merge candidates.

    Returns one row per genre pair with a song in common: the number of songs with both genres, and
    their share of the songs with either (Jaccard similarity).
    """
    return releases.genre_pairs(open_catalog(spark, data_dir))


def similar_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist merge candidates whose names have an edit distance of one.

    These names pass the unique constraint but usually refer to the same artist. Returns one row per pair.
    """
    return releases.similar_artist_names(open_catalog(spark, data_dir))


def rating_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure song age at rating time, grouped by release year and format (single or album track).

    Returns the median and 90th percentile in days. `n_early` counts ratings dated before the release,
    which indicate incorrect dates.
    """
    return listening.rating_age_profile(open_catalog(spark, data_dir))


def song_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating summary for each song page: count per star, mean and median.

    Out-of-range scores are ignored, and unrated songs are listed with zero counts.
    """
    return listening.song_rating_summary(open_catalog(spark, data_dir))


def best_rated_albums(
    spark: SparkSession, data_dir: str, n: int = 100, min_ratings: int = 20
) -> DataFrame:
    """List the `n` albums with the highest average track rating.

    An album needs at least `min_ratings` ratings, so that small samples cannot dominate the ranking.
    """
    return listening.best_rated_albums(open_catalog(spark, data_dir), n, min_ratings)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rating profile for each user, for segmentation or targeting.

    Returns each user's rating count, average score, activity period, number of artists rated and top
    genre.
    """
    return listening.user_profiles(open_sized_catalog(spark, data_dir))


def rating_totals_by_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rating count, rater count and mean score by genre, by year and by both, for a dashboard.

    A song may have several genres, so rollup rows are not sums of the detail rows. `grain` identifies
    the aggregation level.
    """
    return listening.rating_totals_by_genre_year(open_sized_catalog(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention.

    Groups users by the month of their first rating and returns the number and share of each cohort
    active in each subsequent month.
    """
    return listening.user_retention(open_catalog(spark, data_dir))


def rating_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's streaks of consecutive days with a rating.

    Returns one row per user with their streak count and longest streak.
    """
    return listening.rating_streaks(open_sized_catalog(spark, data_dir))


def approx_artist_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's audience using sketches, which shuffle far less data than exact counts.

    Returns distinct raters per artist and year, with all-time totals under a null `rating_year`.
    """
    return estimates.artist_audience(open_catalog(spark, data_dir))


def approx_genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of genres, for uses such as cross-promotion.

    Returns one row per pair with the estimated number of listeners of either genre and of both.
    """
    return estimates.estimate_genre_overlap(open_catalog(spark, data_dir))


def approx_heavy_songs(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the songs with at least `min_share` of all ratings in a single scan.

    These heavy hitters are also the hot keys in joins. Songs with over half that share may be included
    as false positives.
    """
    return estimates.find_heavy_hitter_songs(open_catalog(spark, data_dir), min_share)


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of rating activity across users for each year.

    Returns the estimated median, 90th and 99th percentile of ratings per user.
    """
    return estimates.engagement_quantiles(open_catalog(spark, data_dir), (50, 90, 99))
