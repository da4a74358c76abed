"""Relationships between songs, artists and users, derived from the user-song rating graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackloom.operators.graphs import bipartite_core, connected_components, page_rank
from trackloom.operators.joins import skew_join
from trackloom.operators.overlaps import find_nearest_sets, find_overlaps
from trackloom.operators.similarity import find_similar_sets
from trackloom.plans import views
from trackloom.sources.catalog import Catalog


def co_rated_songs(catalog: Catalog, n: int, min_shared: int) -> DataFrame:
    """Return each song's `n` nearest neighbors by Jaccard similarity of their raters."""
    neighbors = find_nearest_sets(
        catalog.ratings.select("song_id", "user_id"), min_shared, n
    )
    return neighbors.selectExpr(
        "item AS song_id", "place", "other AS other_song_id", "n_shared", "similarity"
    )


def lookalike_users(catalog: Catalog, threshold: float, min_songs: int) -> DataFrame:
    """Return user pairs whose rated songs have a Jaccard similarity of at least `threshold`."""
    pairs = find_similar_sets(
        catalog.ratings.select("user_id", "song_id"), threshold, min_songs
    )
    return pairs.toDF("user_id_a", "user_id_b", "n_shared", "similarity")


def dense_core(catalog: Catalog, min_degree: int) -> DataFrame:
    """Return the users and songs in the k-core of the rating graph, with k = `min_degree`."""
    core = bipartite_core(catalog.ratings.select("user_id", "song_id"), min_degree)
    return core.selectExpr(
        "if(is_left, 'user', 'song') AS kind", "node AS member_id", "degree"
    )


def shared_listeners(
    catalog: Catalog, min_shared: int, min_percent: int = 0
) -> DataFrame:
    """Compute the listener overlap between artists in the catalog using `find_overlaps`."""
    songs = views.song_artists(catalog).join(
        views.artist_names(catalog), "artist_id", "semi"
    )
    listeners = catalog.ratings.join(songs, "song_id").select("artist_id", "user_id")
    return find_overlaps(listeners, min_shared, min_percent)


def artist_scenes(catalog: Catalog, min_shared: int, min_percent: int) -> DataFrame:
    """Assign each artist to a scene, a connected component of the listener overlap graph.

    Two artists are linked if they share at least `min_shared` listeners and `min_percent` of their
    combined listeners. The scene id is its lowest artist id. Isolated artists form their own scene.
    """
    edges = shared_listeners(catalog, min_shared, min_percent)
    components = connected_components(edges.select("item", "other"))
    scenes = skew_join(components, components.groupBy("component").count(), "component")
    return catalog.artists.join(
        scenes.withColumnRenamed("node", "id"), "id", "left"
    ).selectExpr(
        "id AS artist_id",
        "coalesce(component, id) AS scene_id",
        "coalesce(count, 1) AS scene_size",
    )


def artist_centrality(catalog: Catalog, min_shared: int, iterations: int) -> DataFrame:
    """Compute artist PageRank with edges weighted by the number of shared listeners."""
    edges = shared_listeners(catalog, min_shared).select("item", "other", "n_shared")
    return page_rank(edges, iterations).withColumnRenamed("node", "artist_id")
