"""Tests that community detection and recommendations are exact regardless of how the data is partitioned."""

import random
from collections import Counter, defaultdict

import pytest

from tests.builders import make_catalog, make_df, collect_rows
from trackloom.operators import graphs
from trackloom.plans.discovery import recommendations

EDGES_SCHEMA = "a bigint, b bigint"


@pytest.fixture(scope="module")
def pairs():
    """Generate (user, song) edges for six disjoint communities, plus one hub song and one hub user."""
    rng = random.Random(7)
    community_edges = {
        (user, user % 6 * 7 + rng.randrange(7))
        for user in range(60)
        for _ in range(user % 9)
    }
    return sorted(
        community_edges
        | {(user, -1) for user in range(0, 60, 2)}
        | {(-(2**62), song) for song in range(30)}
    )


def reference_label_propagation(spark, edges, iterations):
    """Run label propagation node by node on the driver to compute the expected labels."""
    hashes = dict(
        collect_rows(make_df(spark, EDGES_SCHEMA, edges).selectExpr("b", "xxhash64(b)"))
    )
    labels = {song: song for _, song in edges}
    for side in [0, 1] * iterations + [0]:
        volumes = Counter(labels[edge[1 - side]] for edge in edges)
        votes = defaultdict(Counter)
        for edge in edges:
            votes[edge[side]][labels[edge[1 - side]]] += 1
        labels = {}
        for node, counts in votes.items():
            scores = {}
            for label, n in counts.items():
                local_share = n / counts.total()
                global_share = volumes[label] / len(edges)
                scores[label] = (
                    (n, volumes[label]) if local_share > 3 * global_share else (),
                    local_share - global_share,
                    hashes[label],
                )
            labels[node] = max(scores, key=scores.get)
    return labels


def test_label_propagation_reuses_partitioned_edges_across_steps(spark, pairs):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    edges_df = make_df(spark, EDGES_SCHEMA, pairs).mapInArrow(count_rows, EDGES_SCHEMA)
    actual = dict(collect_rows(graphs.bipartite_communities(edges_df, iterations=1)))
    # One scan to count the edges, then two per side: one to compute degrees and one to partition the edges.
    assert rows_read.value == 5 * len(pairs)
    assert actual == reference_label_propagation(spark, pairs, 1)


def test_label_propagation_matches_reference_when_hubs_are_split(
    spark, monkeypatch, pairs
):
    monkeypatch.setattr(graphs, "HUB_EDGES", 4)
    actual = dict(
        collect_rows(
            graphs.bipartite_communities(
                make_df(spark, EDGES_SCHEMA, pairs), iterations=1
            )
        )
    )
    assert actual == reference_label_propagation(spark, pairs, 1)


def test_recommends_top_unrated_songs_for_short_and_long_rating_histories(
    spark, monkeypatch, pairs
):
    communities = {user: user % 6 for user, _ in pairs}
    monkeypatch.setattr(recommendations, "LIST_SONGS", 7)
    monkeypatch.setattr(
        recommendations,
        "bipartite_communities",
        lambda _: make_df(spark, EDGES_SCHEMA, communities.items()),
    )
    rater_counts = Counter(song for _, song in pairs)
    community_counts = Counter((communities[user], song) for user, song in pairs)
    expected = []
    for user, community in communities.items():
        scores = {
            song: community_counts[community, song] + n / (n + 1)
            for song, n in rater_counts.items()
        }
        unrated = sorted(
            (-score, song)
            for song, score in scores.items()
            if (user, song) not in pairs
        )
        expected += [
            (user, rank, song, -score)
            for rank, (score, song) in enumerate(unrated[:4], 1)
        ]

    catalog = make_catalog(spark, ratings=[(*pair, 3, None) for pair in pairs])
    assert sorted(
        collect_rows(recommendations.Recommender(catalog, 4, 1).by_taste())
    ) == sorted(expected)
    assert any(score < 1 for *_, score in expected)
