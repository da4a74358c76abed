"""Album ingestion: deduplicate albums by artist and title, then the tracks of accepted albums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.functions.dates import parse_date
from trackloom.functions.names import is_valid_name
from trackloom.operators.frames import union_all
from trackloom.operators.matching import deduplicate_new_keys, lookup_min_by_key
from trackloom.operators.numbering import number_rows
from trackloom.plans.ingest.load import LoadPlan, record_status
from trackloom.plans.ingest.registry import get_existing_titles, build_name_registries
from trackloom.plans.views import artist_names, songs_with_artist_names
from trackloom.schema import ALBUM_FEED, ALBUMS, ARTISTS, GENRES, SONGS
from trackloom.sources.catalog import Catalog
from trackloom.sources.feeds import conform_to_schema
from trackloom.sources.scratch import materialize

_TITLE_KEY = ["artist_id", "title"]
_TRACK_ORDER = ["seq", "position"]


def album_validation_error() -> Column:
    """Return `invalid` if an album record fails validation, else null. Tracks are not checked."""
    is_valid = (
        is_valid_name("title", ALBUMS.max_chars)
        & is_valid_name("artist", ARTISTS.max_chars)
        & is_valid_name("genre", GENRES.max_chars)
        & parse_date("release_date").isNotNull()
    )
    return F.when(~is_valid, "invalid")


def plan_albums(catalog: Catalog, batch: DataFrame) -> LoadPlan:
    """Validate and deduplicate a batch of albums, and return its load plan.

    An album is a duplicate if its artist already has an album with that title. A track of an
    accepted album is dropped silently if its title is invalid or already exists for the artist, so
    an album may end up empty. New tracks inherit the album's genre and have a null release date.
    The outcome counts them in `n_tracks`.
    """
    batch = conform_to_schema(batch, ALBUM_FEED).withColumn(
        "problem", album_validation_error()
    )
    artists, genres = build_name_registries(catalog, batch)

    valid = batch.filter("problem IS NULL").withColumn(
        "release_date", parse_date("release_date")
    )
    candidates = genres.resolve(artists.resolve(valid, "artist"), "genre").select(
        "seq", "title", "artist_id", "release_date", "genre_id", "tracks"
    )
    accepted = deduplicate_new_keys(
        candidates, _TITLE_KEY, ["seq"], get_existing_titles(catalog, ALBUMS, artists)
    )
    albums = number_rows(accepted, ["seq"], "id", catalog.last_id("albums"))

    valid_tracks = albums.rows.selectExpr(
        "seq",
        "artist_id",
        "id AS album_id",
        "genre_id",
        "posexplode(tracks) AS (position, title)",
    ).filter(is_valid_name("title", SONGS.max_chars))
    new_tracks = deduplicate_new_keys(
        valid_tracks,
        _TITLE_KEY,
        _TRACK_ORDER,
        get_existing_titles(catalog, SONGS, artists),
    )
    tracks = number_rows(new_tracks, _TRACK_ORDER, "id", catalog.last_id("songs"))

    outcome = (
        batch.join(albums.rows.select("seq", "id"), "seq", "left")
        .join(tracks.rows.groupBy("seq").count(), "seq", "left")
        .select(
            *ALBUM_FEED.columns,
            record_status(F.isnotnull("id")),
            F.zeroifnull("count").alias("n_tracks"),
        )
    )
    undated_tracks = tracks.rows.withColumn("release_date", F.lit(None).cast("date"))
    new_rows = {
        "artists": artists.added(),
        "genres": genres.added(),
        "albums": albums.rows.withColumnRenamed("title", "name").select(
            *ALBUMS.columns
        ),
        "songs": undated_tracks.select(*SONGS.columns),
        "song_genres": tracks.rows.selectExpr("id AS song_id", "genre_id"),
    }
    last_ids = {
        "artists": artists.last_id,
        "genres": genres.last_id,
        "albums": albums.last,
        "songs": tracks.last,
    }
    return LoadPlan(ALBUM_FEED, outcome, new_rows, last_ids)


def preview_accepted_albums(catalog: Catalog, batch: DataFrame) -> DataFrame:
    """Return (seq, artist, title) for the album records that a load would accept.

    A preview creates no artists, so the deduplication key uses the artist name instead of the id.
    """
    candidates = batch.filter(album_validation_error().isNull()).select(
        "seq", "artist", "title"
    )
    existing = catalog.albums.join(
        artist_names(catalog), "artist_id"
    ).withColumnRenamed("name", "title")
    return deduplicate_new_keys(candidates, ["artist", "title"], ["seq"], existing)


def preview_track_outcomes(catalog: Catalog, batch: DataFrame) -> DataFrame:
    """Preview the load outcome of every track, including those that would be dropped silently.

    `outcome` is `album_rejected`, `invalid`, `already_stored`, `repeated` or `added`.
    """
    batch = conform_to_schema(batch, ALBUM_FEED)
    join_key = ["artist", "title"]
    accepted = preview_accepted_albums(catalog, batch)
    reject_reason = F.when(F.isnull("is_accepted"), "album_rejected").when(
        ~is_valid_name("title", SONGS.max_chars), "invalid"
    )
    tracks = materialize(
        batch.join(accepted.selectExpr("seq", "true AS is_accepted"), "seq", "left")
        .selectExpr(
            "seq", "artist", "is_accepted", "posexplode(tracks) AS (position, title)"
        )
        .select(*_TRACK_ORDER, *join_key, reject_reason.alias("problem"))
    )
    # Existing songs have a null seq, so they sort before all incoming tracks.
    occurrences = union_all(
        [songs_with_artist_names(catalog), tracks.filter("problem IS NULL")]
    )
    occurrences = occurrences.select(*join_key, F.struct(*_TRACK_ORDER).alias("holder"))
    dedup_status = (
        F.when(F.isnull("holder.seq"), "already_stored")
        .when(F.col("holder") == F.struct(*_TRACK_ORDER), "added")
        .otherwise("repeated")
    )
    return tracks.join(
        lookup_min_by_key(tracks, occurrences, join_key, "holder"), join_key, "left"
    ).select(
        "seq",
        (F.col("position") + 1).alias("track_no"),
        "title",
        F.coalesce("problem", dedup_status).alias("outcome"),
    )
