"""Load singles: songs with their own release date and genres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.functions.dates import parse_date
from trackloom.functions.names import is_valid_name
from trackloom.operators.matching import deduplicate_new_keys
from trackloom.operators.numbering import number_rows
from trackloom.plans.ingest.load import LoadPlan, record_status
from trackloom.plans.ingest.registry import (
    get_existing_titles,
    resolve_names,
    build_name_registries,
)
from trackloom.plans.views import songs_with_artist_names
from trackloom.schema import ARTISTS, GENRES, SINGLE_FEED, SONGS
from trackloom.sources.catalog import Catalog
from trackloom.sources.feeds import conform_to_schema


def has_genre() -> Column:
    """Return whether a single lists at least one genre."""
    return F.coalesce(F.array_size("genres"), F.lit(0)) > 0


def single_validation_error() -> Column:
    """Return `no_genre` or `invalid` for a single that fails validation, else null."""
    is_valid = (
        is_valid_name("title", SONGS.max_chars)
        & is_valid_name("artist", ARTISTS.max_chars)
        & F.forall("genres", lambda genre: is_valid_name(genre, GENRES.max_chars))
        & parse_date("release_date").isNotNull()
    )
    return F.when(~has_genre(), "no_genre").when(~is_valid, "invalid")


def plan_singles(catalog: Catalog, batch: DataFrame) -> LoadPlan:
    """Build the load plan for a batch of singles.

    A single is a duplicate if its artist already has the title, as a single or as a track. The
    artists and genres of all records are registered, including those of rejected records. The outcome
    counts an accepted single's genre links in `n_links`.
    """
    batch = conform_to_schema(batch, SINGLE_FEED).withColumn(
        "problem", single_validation_error()
    )
    artists, genres = build_name_registries(catalog, batch)

    candidates = artists.resolve(batch.filter("problem IS NULL"), "artist").select(
        "seq",
        "artist_id",
        "title",
        "genres",
        parse_date("release_date").alias("release_date"),
    )
    existing_titles = get_existing_titles(catalog, SONGS, artists)
    accepted = deduplicate_new_keys(
        candidates, ["artist_id", "title"], ["seq"], existing_titles
    )
    songs = number_rows(accepted, ["seq"], "id", catalog.last_id("songs"))

    exploded_genres = songs.rows.selectExpr(
        "seq", "id AS song_id", "explode(genres) AS genre"
    )
    links = (
        genres.resolve(exploded_genres, "genre")
        .select("seq", "song_id", "genre_id")
        .distinct()
    )
    outcome = batch.join(links.groupBy("seq").count(), "seq", "left").select(
        *SINGLE_FEED.columns,
        record_status(F.isnotnull("count")),
        F.zeroifnull("count").alias("n_links"),
    )
    added = {
        "artists": artists.added(),
        "genres": genres.added(),
        "songs": songs.rows.withColumn("album_id", F.lit(None).cast("bigint")).select(
            *SONGS.columns
        ),
        "song_genres": links.drop("seq"),
    }
    last_ids = {
        "artists": artists.last_id,
        "genres": genres.last_id,
        "songs": songs.last,
    }
    return LoadPlan(SINGLE_FEED, outcome, added, last_ids)


def preview_single_genre_links(catalog: Catalog, batch: DataFrame) -> DataFrame:
    """Return the genre links that a batch would add: one per accepted single and distinct genre.

    `genre_no` is the genre's first position in the list and `genre` is its canonical spelling. The
    preview assigns no ids, so singles are deduplicated by artist name and title.
    """
    batch = conform_to_schema(batch, SINGLE_FEED)
    candidates = batch.filter(single_validation_error().isNull()).drop("release_date")
    return (
        deduplicate_new_keys(
            candidates, ["artist", "title"], ["seq"], songs_with_artist_names(catalog)
        )
        .selectExpr("seq", "posexplode(genres) AS (position, spelling)")
        .join(resolve_names(catalog, GENRES, [batch]), "spelling")
        .groupBy("seq", "name", "stored_id")
        .agg((F.min("position") + 1).alias("genre_no"))
        .selectExpr(
            "seq", "genre_no", "name AS genre", "stored_id IS NULL AS is_new_genre"
        )
    )
