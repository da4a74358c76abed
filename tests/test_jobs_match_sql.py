"""Compare each exact-result job with its reference SQL, run by DuckDB on the same tables.

`--tables` selects the input: a sample directory, random edge-case data, or empty tables.
"""

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import write_folder
from tests.comparison import assert_same_rows, connect_duckdb
from trackloom.cli import JOBS
from trackloom.operators import joins, matching
from trackloom.plans.browse import catalog_jobs, feed_jobs
from trackloom.plans.browse import sql as browse_sql
from trackloom.plans.discovery import jobs as discovery
from trackloom.plans.discovery import sql as discovery_sql
from trackloom.plans.ingest import jobs as ingest
from trackloom.plans.ingest import sql as ingest_sql
from trackloom.plans.integrity import jobs as integrity
from trackloom.plans.integrity import sql as integrity_sql
from trackloom.plans.reports import jobs as reports
from trackloom.plans.reports import sql as reports_sql
from trackloom.streaming import jobs as streaming
from trackloom.streaming import sql as streaming_sql

SQL_BY_JOB = {
    ingest.load_singles: ingest_sql.SINGLE_OUTCOMES,
    ingest.load_albums: ingest_sql.ALBUM_OUTCOMES,
    ingest.load_users: ingest_sql.USER_OUTCOMES,
    ingest.load_ratings: ingest_sql.RATING_OUTCOMES,
    ingest.load_all_feeds: ingest_sql.TABLE_GROWTH,
    ingest.build_catalog: ingest_sql.SONGS_FROM_FEEDS,
    ingest.reject_report: ingest_sql.REJECTED_KEYS,
    ingest.retry_rejected_ratings: ingest_sql.RETRIED_RATINGS,
    ingest.resume_interrupted_load: ingest_sql.ADDED_TRACKS,
    ingest.register_names: ingest_sql.REGISTERED_NAMES,
    ingest.assign_user_ids: ingest_sql.NEW_USER_IDS,
    ingest.album_track_outcomes: ingest_sql.TRACK_OUTCOMES,
    ingest.link_single_genres: ingest_sql.SINGLE_GENRE_LINKS,
    ingest.screen_feeds: ingest_sql.MALFORMED_VALUES,
    ingest.name_variants: ingest_sql.ARTIST_SPELLINGS,
    ingest.conflicting_ratings: ingest_sql.CHANGED_SCORES,
    ingest.missing_songs: ingest_sql.WANTED_SONGS,
    ingest.reconcile_singles: ingest_sql.RESENT_SINGLES,
    integrity.audit_not_null: integrity_sql.MISSING_VALUES,
    integrity.audit_unique: integrity_sql.DUPLICATE_KEYS,
    integrity.audit_foreign_keys: integrity_sql.DANGLING_REFERENCES,
    integrity.audit_single_or_track: integrity_sql.ALBUM_OR_DATE_VIOLATIONS,
    integrity.audit_rating_range: integrity_sql.OUT_OF_RANGE_RATINGS,
    integrity.audit_lengths: integrity_sql.OVERLONG_NAMES,
    integrity.audit_loader_rules: integrity_sql.LOAD_RULE_VIOLATIONS,
    integrity.unused_entries: integrity_sql.UNUSED_ROWS,
    integrity.audit_catalog: integrity_sql.AUDIT_SCORECARD,
    integrity.import_checked_catalog: integrity_sql.IMPORT_OUTCOMES,
    integrity.merge_duplicates: integrity_sql.MERGED_IDS,
    integrity.clear_catalog: integrity_sql.CLEARED_TABLES,
    integrity.delete_artists: integrity_sql.REMOVED_WITH_ARTISTS,
    integrity.delete_albums: integrity_sql.REMOVED_WITH_ALBUMS,
    integrity.delete_songs: integrity_sql.REMOVED_WITH_SONGS,
    integrity.delete_users: integrity_sql.ERASED_USERS,
    integrity.delete_genres: integrity_sql.GENRE_REMOVAL_OUTCOMES,
    integrity.apply_removals: integrity_sql.REMOVED_ROW_COUNTS,
    integrity.removal_impact: integrity_sql.REQUEST_IMPACT,
    reports.prolific_artists: reports_sql.PROLIFIC_ARTISTS,
    reports.last_single_in_year: reports_sql.LAST_SINGLE_IN_YEAR,
    reports.top_genres: reports_sql.TOP_GENRES,
    reports.album_and_single_artists: reports_sql.ALBUM_AND_SINGLE_ARTISTS,
    reports.most_rated_songs: reports_sql.MOST_RATED_SONGS,
    reports.most_engaged_users: reports_sql.MOST_ENGAGED_USERS,
    reports.load_and_report: reports_sql.REPORTS_AFTER_DELIVERY,
    reports.refresh_song_totals: reports_sql.REFRESHED_SONG_TOTALS,
    reports.prolific_artists_by_year: reports_sql.PROLIFIC_ARTISTS_BY_YEAR,
    reports.most_rated_songs_by_genre: reports_sql.MOST_RATED_SONGS_BY_GENRE,
    reports.monthly_song_chart: reports_sql.MONTHLY_SONG_CHART,
    reports.song_directory: reports_sql.SONG_DIRECTORY,
    reports.export_album_records: reports_sql.ALBUM_RECORDS,
    reports.artist_discography: reports_sql.DISCOGRAPHIES,
    reports.genre_trends: reports_sql.GENRE_TRENDS,
    reports.genre_pairs: reports_sql.GENRE_PAIRS,
    reports.similar_artist_names: reports_sql.SIMILAR_ARTIST_NAMES,
    reports.rating_age_profile: reports_sql.RATING_AGE_PROFILE,
    reports.song_rating_summary: reports_sql.SONG_RATING_SUMMARY,
    reports.best_rated_albums: reports_sql.BEST_RATED_ALBUMS,
    reports.user_profiles: reports_sql.USER_PROFILES,
    reports.rating_totals_by_genre_year: reports_sql.RATING_TOTALS_BY_GENRE_YEAR,
    reports.user_retention: reports_sql.USER_RETENTION,
    reports.rating_streaks: reports_sql.RATING_STREAKS,
    discovery.co_rated_songs: discovery_sql.CO_RATED_SONGS,
    discovery.lookalike_users: discovery_sql.LOOKALIKE_USERS,
    discovery.dense_rating_core: discovery_sql.DENSE_CORE,
    discovery.artist_scenes: discovery_sql.ARTIST_SCENES,
    discovery.artist_centrality: discovery_sql.ARTIST_CENTRALITY,
    discovery.adjusted_song_scores: discovery_sql.ADJUSTED_SONG_SCORES,
    streaming.stream_load_singles: streaming_sql.ADDED_SINGLES,
    streaming.stream_load_albums: streaming_sql.ADDED_ALBUMS,
    streaming.stream_load_users: streaming_sql.ADDED_USERS,
    streaming.stream_load_ratings: streaming_sql.ADDED_RATINGS,
    streaming.stream_removals: streaming_sql.SURVIVING_SONGS,
    streaming.stream_most_rated_songs: streaming_sql.YEARLY_CHART,
    streaming.stream_latest_single: streaming_sql.LATEST_SINGLES,
    streaming.stream_daily_submissions: streaming_sql.DAILY_SUBMISSIONS,
    ingest.start_catalog: ingest_sql.STARTED_CATALOG,
    catalog_jobs.stored_table: browse_sql.STORED_SONGS,
    feed_jobs.unpacked_ratings: browse_sql.UNPACKED_RATINGS,
    feed_jobs.users_after_sign_ups: browse_sql.USERS_AFTER_SIGN_UPS,
    feed_jobs.single_artist_ids: browse_sql.SINGLE_ARTIST_IDS,
    feed_jobs.album_title_claims: browse_sql.ALBUM_TITLE_CLAIMS,
    integrity.link_album_genres: integrity_sql.MISSING_ALBUM_LINKS,
    feed_jobs.new_single_rows: browse_sql.NEW_SINGLE_ROWS,
    catalog_jobs.song_titles: browse_sql.SONG_TITLES,
    catalog_jobs.songs_by_key: browse_sql.SONGS_IN_LARGEST_GENRE,
    catalog_jobs.lookup_releases: browse_sql.LOOKED_UP_RELEASES,
    catalog_jobs.stored_singles: browse_sql.STORED_SINGLES,
    catalog_jobs.ratings_in_years: browse_sql.RATINGS_IN_YEARS,
    catalog_jobs.dormant_artists: browse_sql.DORMANT_ARTISTS,
    feed_jobs.ratings_on_scale: browse_sql.RATINGS_ON_SCALE,
    feed_jobs.singles_with_genre: browse_sql.SINGLES_WITH_GENRE,
    catalog_jobs.credited_songs: browse_sql.CREDITED_SONGS,
    catalog_jobs.song_genre_names: browse_sql.SONG_GENRE_NAMES,
    catalog_jobs.named_ratings: browse_sql.NAMED_RATINGS,
    catalog_jobs.artists_with_singles: browse_sql.ARTISTS_WITH_SINGLES,
    feed_jobs.resolved_ratings: browse_sql.RESOLVED_RATINGS,
    feed_jobs.unstored_singles: browse_sql.UNSTORED_SINGLES,
    catalog_jobs.ratings_per_song: browse_sql.RATINGS_PER_SONG,
    catalog_jobs.latest_single_dates: browse_sql.LATEST_SINGLE_DATES,
    catalog_jobs.singles_per_artist: browse_sql.SINGLES_PER_ARTIST,
    catalog_jobs.rated_pairs: browse_sql.RATED_PAIRS,
    feed_jobs.first_ratings: browse_sql.FIRST_RATINGS,
    catalog_jobs.artists_by_songs: browse_sql.ARTISTS_BY_SONGS,
    catalog_jobs.longest_albums: browse_sql.LONGEST_ALBUMS,
    catalog_jobs.artist_ids_in_both_formats: browse_sql.ARTIST_IDS_IN_BOTH_FORMATS,
    feed_jobs.rating_rejects: browse_sql.RATING_REJECTS,
    catalog_jobs.release_years: browse_sql.RELEASE_YEARS,
    feed_jobs.parsed_release_dates: browse_sql.PARSED_RELEASE_DATES,
    feed_jobs.parsed_scores: browse_sql.PARSED_SCORES,
    feed_jobs.listed_tracks: browse_sql.LISTED_TRACKS,
    catalog_jobs.artist_index: browse_sql.ARTIST_INDEX,
}

# Pipelines composed of the jobs above, tested against hand-computed results.
CHAINED_JOBS = [
    integrity.load_after_removals,
    integrity.reset_and_reload,
    reports.refresh_totals_after_removals,
]

# Jobs that choose between a broadcast join and a shuffle join based on measured data size.
SIZE_AWARE_JOBS = [
    ingest.load_albums,
    ingest.load_users,
    ingest.load_ratings,
    integrity.delete_songs,
    integrity.removal_impact,
    discovery.adjusted_song_scores,
]

# Approximate queries and models, tested for accuracy rather than exact equality.
OPEN_ENDED_JOBS = [
    reports.approx_artist_audience,
    reports.approx_genre_overlap,
    reports.approx_heavy_songs,
    reports.approx_engagement_quantiles,
    discovery.taste_segments,
    discovery.predict_ratings,
    discovery.recommend_songs,
    discovery.suggest_genres,
]


@pytest.fixture(scope="module")
def data_dir(request, tmp_path_factory):
    dataset = request.config.getoption("--tables")
    if dataset == "empty":
        return write_folder(tmp_path_factory.mktemp(dataset))
    if dataset.startswith("awkward"):
        seed = int(dataset.removeprefix("awkward") or 0)
        return write_folder(
            tmp_path_factory.mktemp(dataset), **generate_edge_case_tables(seed)
        )
    return str(request.getfixturevalue("data_root") / dataset)


@pytest.fixture
def no_broadcast(monkeypatch, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(matching, "BROADCAST_KEY_BYTES", -1)


@pytest.fixture(autouse=True)
def join_strategy(request):
    if request.config.getoption("--no-broadcast"):
        request.getfixturevalue("no_broadcast")


def test_all_registered_jobs_are_covered():
    assert {*SQL_BY_JOB, *CHAINED_JOBS, *OPEN_ENDED_JOBS} == set(JOBS.values())


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_its_sql(spark, data_dir, job):
    expected = connect_duckdb(data_dir).sql(SQL_BY_JOB[job]).to_arrow_table()
    assert_same_rows(job(spark, data_dir).toArrow(), expected)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("job", SIZE_AWARE_JOBS)
def test_shuffle_join_path_matches_sql_on_edge_cases(spark, tmp_path, job):
    test_job_matches_its_sql(
        spark, write_folder(tmp_path, **generate_edge_case_tables(3)), job
    )


@pytest.mark.parametrize("job", OPEN_ENDED_JOBS)
def test_empty_catalog_returns_no_estimates_or_predictions(spark, tmp_path, job):
    assert job(spark, write_folder(tmp_path)).collect() == []
