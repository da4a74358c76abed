"""Reports on catalog content: songs, albums, artists and genres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackloom.functions.names import fold_case_and_accents
from trackloom.operators.frames import count_by, union_all
from trackloom.operators.joins import expand_pairs
from trackloom.operators.numbering import number_rows
from trackloom.operators.similarity import find_single_edit_pairs
from trackloom.plans import views
from trackloom.schema import ALBUM_FEED
from trackloom.sources.catalog import Catalog
from trackloom.sources.scratch import materialize


def _collect_sorted(value_col: str, order_col: str) -> Column:
    """Collect each group's `value_col` into an array, sorted by `order_col` ascending."""
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def song_directory(catalog: Catalog) -> DataFrame:
    """Return one row per song with its artist, album, release date and genre names."""
    genres = (
        catalog.song_genres.distinct()
        .join(views.genre_names(catalog).dropna(), "genre_id")
        .groupBy("song_id")
        .agg(_collect_sorted("genre", "genre_id").alias("genres"))
    )
    return (
        views.released_songs(catalog)
        .join(views.artist_names(catalog), "artist_id", "left")
        .join(genres, "song_id", "left")
        .withColumn("genres", F.coalesce("genres", F.array()))
        .select("song_id", "title", "kind", "artist", "album", "released", "genres")
    )


def album_records(catalog: Catalog) -> DataFrame:
    """Export albums as a feed that another catalog can ingest, sequenced by album id.

    A feed record holds all of its album's track titles, so each album must fit in one row.
    """
    tracks = (
        catalog.songs.dropna(subset=["album_id", "title"])
        .groupBy("album_id")
        .agg(_collect_sorted("title", "id").alias("tracks"))
    )
    albums = number_rows(views.album_details(catalog), ["album_id"], "seq").rows
    feed_cols = {
        "title": F.col("album"),
        "release_date": F.col("release_date").cast("string"),
        "tracks": F.coalesce("tracks", F.array()),
    }
    return (
        albums.join(tracks, "album_id", "left")
        .withColumns(feed_cols)
        .select(*ALBUM_FEED.columns)
    )


def discographies(catalog: Catalog) -> DataFrame:
    """Return each artist's single, album and track counts, first and last release, and longest gap.

    Releases are aggregated by day first, so window partition size is bounded by the date range.
    """
    songs = catalog.songs.selectExpr(
        "artist_id",
        "if(album_id IS NULL, 'single', 'track') AS kind",
        "if(album_id IS NULL, release_date, NULL) AS day",
    )
    albums = catalog.albums.selectExpr(
        "artist_id", "'album' AS kind", "release_date AS day"
    )
    count_conditions = {
        f"n_{kind}s": F.col("kind") == kind for kind in ("single", "album", "track")
    }
    previous_release_date = F.lag("day").over(
        Window.partitionBy("artist_id").orderBy("day")
    )
    artist_stats = (
        union_all([songs, albums])
        .groupBy("artist_id", "day")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumn("gap", F.datediff("day", previous_release_date))
        .groupBy("artist_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.min("day").alias("first_release"),
            F.max("day").alias("last_release"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    return (
        views.artist_names(catalog)
        .join(artist_stats, "artist_id", "left")
        .fillna(0, list(count_conditions))
    )


def genre_trends(catalog: Catalog) -> DataFrame:
    """Return each genre's yearly release count, `share` of that year's songs and year-over-year `growth`."""
    links = views.genre_links(catalog)
    songs = (
        views.released_songs(catalog)
        .filter("released IS NOT NULL")
        .select("song_id", F.year("released").alias("release_year"))
    )
    songs_with_genres = songs.join(links, "song_id")
    yearly_totals = songs_with_genres.groupBy("release_year").agg(
        F.count_distinct("song_id").alias("n_released")
    )
    prior_year_window = (
        Window.partitionBy("genre_id").orderBy("release_year").rangeBetween(-1, -1)
    )
    return (
        songs_with_genres.groupBy("release_year", "genre_id")
        .agg(F.count("*").alias("n_songs"))
        .withColumn(
            "growth",
            F.col("n_songs") - F.zeroifnull(F.sum("n_songs").over(prior_year_window)),
        )
        .join(views.genre_names(catalog), "genre_id")
        .join(yearly_totals, "release_year")
        .selectExpr(
            "release_year",
            "genre_id",
            "genre",
            "n_songs",
            "n_songs / n_released AS share",
            "growth",
        )
    )


def genre_pairs(catalog: Catalog) -> DataFrame:
    """Return co-occurring genre pairs with their shared song count and Jaccard similarity (`overlap`)."""
    links = catalog.song_genres.join(views.genre_names(catalog), "genre_id", "semi")
    links = links.select("song_id", "genre_id").distinct()
    genre_sizes = count_by(links, "genre_id", name="size").join(
        views.genre_names(catalog), "genre_id"
    )
    pairs = links.toDF("song_id", "genre_id_a").join(
        links.toDF("song_id", "genre_id_b"), "song_id"
    )
    return (
        count_by(
            pairs.filter("genre_id_a < genre_id_b"),
            "genre_id_a",
            "genre_id_b",
            name="n_songs",
        )
        .join(genre_sizes.toDF("genre_id_a", "size_a", "genre_a"), "genre_id_a")
        .join(genre_sizes.toDF("genre_id_b", "size_b", "genre_b"), "genre_id_b")
        .withColumn("overlap", F.expr("n_songs / (size_a + size_b - n_songs)"))
        .select("genre_id_a", "genre_id_b", "genre_a", "genre_b", "n_songs", "overlap")
    )


def similar_artist_names(catalog: Catalog) -> DataFrame:
    """Return artist pairs whose names have an edit distance of one, ignoring case and accents."""
    named_artists = catalog.artists.filter("name IS NOT NULL")
    artists = materialize(
        named_artists.select(
            fold_case_and_accents("name").alias("text"),
            F.struct("id", "name").alias("artist"),
        )
    )
    pairs = expand_pairs(
        materialize(find_single_edit_pairs(artists).toDF("a", "b")), artists
    )
    return pairs.selectExpr(
        "a.id AS artist_id_a",
        "b.id AS artist_id_b",
        "a.name AS name_a",
        "b.name AS name_b",
    )
