"""Song and album lookups by artist and title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.functions.names import collated
from trackloom.operators.frames import count_by
from trackloom.plans import views
from trackloom.sources.catalog import Catalog
from trackloom.sources.scratch import materialize


def find_releases(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return the songs and albums matching each request, or one row of kind `missing` if none match.

    `n_ratings` counts a song's stored ratings, limited to the request's `username` if one is given.

    Args:
        requests: (request_no, artist, title, username), with a unique `request_no`.
    """
    lookup_keys = materialize(
        requests.selectExpr(
            "request_no", "artist AS by", "title AS named", "username AS rater"
        )
    )
    artists = materialize(
        views.artist_names(catalog).join(
            lookup_keys, collated("artist") == collated("by")
        )
    )
    releases = catalog.songs.selectExpr(
        "if(album_id IS NULL, 'single', 'track') AS kind",
        "id AS row_id",
        "title",
        "artist_id AS owner",
    ).union(catalog.albums.selectExpr("'album'", "id", "name", "artist_id"))
    join_condition = (F.col("owner") == F.col("artist_id")) & (
        collated("title") == collated("named")
    )
    matches = materialize(releases.join(artists, join_condition))

    key_cols = ["request_no", "kind", "row_id"]
    songs = matches.filter("kind != 'album'")
    ratings = catalog.ratings.selectExpr("song_id AS row_id", "user_id")
    raters = materialize(
        views.usernames(catalog).join(songs, collated("username") == collated("rater"))
    )
    all_ratings = ratings.join(songs.filter("rater IS NULL"), "row_id").select(key_cols)
    user_ratings = ratings.join(raters, ["row_id", "user_id"]).select(key_cols)
    results = matches.join(
        count_by(all_ratings.union(user_ratings), *key_cols, name="n"), key_cols, "left"
    )
    return lookup_keys.join(results, "request_no", "left").selectExpr(
        "request_no",
        "coalesce(kind, 'missing') AS kind",
        "row_id",
        "artist",
        "title",
        "if(kind != 'album', zeroifnull(n), NULL) AS n_ratings",
    )
