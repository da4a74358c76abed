"""Tests comparing the graph algorithms with single-machine reference results."""

import random
from collections import Counter
from itertools import pairwise, product

import pytest

from tests.builders import collect_multiset, make_df, collect_rows
from trackloom.operators import graphs, joins
from trackloom.operators.graphs import bipartite_core, connected_components, page_rank
from trackloom.sources.scratch import materialize

EDGES_SCHEMA = "a bigint, b bigint"


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = random.Random(3).sample(range(-20, 60), 80)
    star = [(500, leaf) for leaf in range(400, 430)]
    edges = [*pairwise(chain), *star, *star, (900, 901), (901, 900), (777, 777)]
    expected = {
        node: min(nodes)
        for nodes in (chain, [500, *range(400, 430)], [900, 901])
        for node in nodes
    }
    assert collect_multiset(
        connected_components(make_df(spark, EDGES_SCHEMA, edges))
    ) == Counter(expected.items())


@pytest.mark.usefixtures("either_join")
def test_weighted_page_rank_matches_reference(spark):
    forward_edges = [(1, 2, 3), (2, 3, 9), (1, 3, 4), (3, 4, 5), (8, 9, 3)]
    edges = forward_edges + [(b, a, weight) for a, b, weight in forward_edges]
    out_weights = {
        node: sum(w for a, _, w in edges if a == node) for node, _, _ in edges
    }
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(6):
        scores = {
            node: 0.15 / len(out_weights)
            + 0.85
            * sum(scores[a] * w / out_weights[a] for a, b, w in edges if b == node)
            for node in out_weights
        }
    ranked = page_rank(
        make_df(spark, f"{EDGES_SCHEMA}, weight bigint", edges), iterations=6
    )
    assert dict(collect_rows(ranked, "node", "score")) == pytest.approx(
        scores, rel=1e-12
    )


@pytest.mark.usefixtures("either_join")
def test_bipartite_core_iteratively_removes_low_degree_nodes(spark):
    biclique = list(product(range(3), range(3)))
    tail = [(left, right) for left in range(2, 7) for right in (left, left + 1)]
    core = bipartite_core(
        make_df(spark, EDGES_SCHEMA, biclique + tail + tail), min_degree=2
    )
    assert collect_multiset(core) == Counter(
        (is_left, node, 3) for is_left in (True, False) for node in range(3)
    )


@pytest.mark.parametrize("width", [5, 6])
def test_bipartite_core_prunes_long_chain_in_few_writes_and_keeps_ring(
    spark, monkeypatch, width
):
    writes = []
    monkeypatch.setattr(
        graphs, "materialize", lambda df: writes.append(1) or materialize(df)
    )
    biclique = list(product(range(-6, 0), repeat=2))
    ids = random.Random(width).sample(range(3_000), 3_000)
    chain = [
        (-1, ids[0]),
        *(
            (ids[left], ids[left + step])
            for left in range(2_000)
            for step in range(width)
        ),
    ]
    ring = [
        (9_000 + left, 9_000 + (left + step) % 12)
        for left in range(12)
        for step in range(5)
    ]
    core = bipartite_core(
        make_df(spark, EDGES_SCHEMA, biclique + chain + ring), min_degree=5
    )
    degrees = dict.fromkeys(range(-6, 0), 6) | dict.fromkeys(range(9_000, 9_012), 5)
    assert collect_multiset(core) == Counter(
        (is_left, *item) for is_left in (True, False) for item in degrees.items()
    )
    assert len(writes) < 50


@pytest.mark.parametrize("widths", [[1] * 8, [64, 16, 4, 1, 1, 1, 1, 1, 1]])
def test_bipartite_core_skips_region_search_when_peeling_converges(
    spark, monkeypatch, widths
):
    monkeypatch.setattr(
        graphs, "_peel_regions", lambda *_: pytest.fail("The regions were searched")
    )
    # Attach a tree with the given layer widths to a four-node biclique. Each iteration peels one layer.
    layers = [
        [0],
        *(range(100 * i, 100 * i + n) for i, n in enumerate(reversed(widths), start=1)),
    ]
    edges = list(product(range(2), repeat=2))
    for depth, (parents, children) in enumerate(pairwise(layers)):
        layer_edges = [
            (parents[i % len(parents)], child) for i, child in enumerate(children)
        ]
        edges += [edge[::-1] for edge in layer_edges] if depth % 2 else layer_edges
    core = bipartite_core(make_df(spark, EDGES_SCHEMA, edges), min_degree=2)
    assert collect_multiset(core) == Counter(
        (is_left, node, 2) for is_left in (True, False) for node in range(2)
    )


def test_shared_hub_node_does_not_merge_communities(spark):
    edges = [
        (left, right)
        for left in range(18)
        for right in (-1, *range(left // 6 * 4, left // 6 * 4 + 4))
    ]
    labels = dict(
        collect_rows(
            graphs.bipartite_communities(
                make_df(spark, EDGES_SCHEMA, edges), iterations=1
            )
        )
    )
    assert (
        len({(left // 6, label) for left, label in labels.items()})
        == len(set(labels.values()))
        == 3
    )


def test_low_degree_nodes_do_not_split_communities(spark):
    edges = [(left, right) for left in range(200) for right in (left // 20, 100 + left)]
    labels = dict(
        collect_rows(
            graphs.bipartite_communities(
                make_df(spark, EDGES_SCHEMA, edges), iterations=1
            )
        )
    )
    assert labels == {left: left // 20 for left in range(200)}


def test_empty_graph_returns_no_rows(spark):
    empty_edges = make_df(spark, EDGES_SCHEMA, [])
    assert connected_components(empty_edges).isEmpty()
    assert bipartite_core(empty_edges, 2).isEmpty()
    assert page_rank(empty_edges.selectExpr("*", "1"), 2).isEmpty()
