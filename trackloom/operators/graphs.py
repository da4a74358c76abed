"""Iterative graph algorithms as joins and aggregations.

No task ever collects an unbounded neighbourhood, and state is checkpointed to shared storage
between iterations, so a lost executor costs a few iterations at most.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.operators.frames import count_by
from trackloom.operators.joins import BROADCAST_ROWS, skew_join
from trackloom.operators.numbering import number_rows
from trackloom.operators.votes import count_votes
from trackloom.session import TASK_ROWS
from trackloom.sources.scratch import materialize

HUB_EDGES = 50_000
REGION_EDGES = 500_000

_CHECKPOINT_INTERVAL = 5
_PEELS_PER_SHORTCUT = 8
_NODE_KEY = ["is_left", "node"]
_VOTER_KEY = ["voter", "part"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for an undirected graph, labelling components by their minimum node id.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until each component is
    a star. Unlike label propagation, this converges in a few iterations even for a long chain.

    Args:
        edges: Two columns of node ids. Self-loops are ignored.
    """
    pairs = edges.toDF("a", "b").filter("a != b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(
        edges, _get_min_neighbours(edges).toDF("low", "lowest"), "low", "left"
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _get_min_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return (node, n_links, score): weighted PageRank after `iterations` steps from uniform scores.

    Args:
        edges: Three columns, source, target and weight, with every edge in both directions.
    """
    edges = materialize(edges.toDF("node", "target", "weight"))
    nodes = materialize(
        edges.groupBy("node").agg(
            F.count("*").alias("n_links"), F.sum("weight").alias("total")
        )
    )
    n_nodes = nodes.count()
    uniform_score = 1 / max(n_nodes, 1)
    transitions = materialize(
        edges.join(nodes, "node").selectExpr(
            "node", "target", "weight / total AS share"
        )
    )
    next_score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") * F.col("share")
    )

    scores = nodes.select("node", F.lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = skew_join(transitions, scores, "node", lookup_rows=n_nodes)
        scores = contributions.groupBy("target").agg(next_score).toDF("node", "score")
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return nodes.join(scores, "node").select("node", "n_links", "score")


def bipartite_communities(
    edges: DataFrame, iterations: int = 4, min_lift: float = 3
) -> DataFrame:
    """Return (node, community) for the left nodes, using label propagation.

    Right nodes start in singleton communities, and the two sides are updated alternately. A community
    is a candidate for a node if the node's share of edges to it exceeds `min_lift` times the
    community's share of all edges, which limits the influence of very popular nodes. A node joins the
    candidate with the most of its edges; ties go to the largest, so fragments merge quickly. A node
    with no candidate joins the community with the highest modularity gain (Barber 2007).

    The edges are partitioned and persisted once per side; an update shuffles only labels and votes.
    For hubs (nodes with over `HUB_EDGES` edges), both edges and votes are salted across many tasks.

    Args:
        edges: Two columns of integer ids, the left node and the right one, without duplicate rows.
    """
    edges = edges.toDF("left", "right")
    n_edges = edges.count()
    n_blocks = max(
        math.ceil(n_edges / TASK_ROWS),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    # The hub threshold scales with the graph, so there are always few enough hubs to broadcast.
    n_salts = F.ceil(F.col("degree") / max(HUB_EDGES, n_edges // BROADCAST_ROWS))
    degrees = {
        side: materialize(count_by(edges, F.col(side).alias("node"), name="degree"))
        for side in edges.columns
    }
    hubs = {
        side: F.broadcast(materialize(degrees[side].filter(n_salts > 1)))
        for side in edges.columns
    }

    def partition_edges(side: str, other: str) -> DataFrame:
        joined = edges.join(hubs[other], F.col(other).eqNullSafe(F.col("node")), "left")
        salt = F.zeroifnull(F.pmod(F.xxhash64(side), n_salts))
        salted_edges = joined.select(other, salt, side).toDF(*_VOTER_KEY, "node")
        return salted_edges.repartition(n_blocks, *_VOTER_KEY).sortWithinPartitions(
            *_VOTER_KEY
        )

    def score_vote(vote: Column) -> Column:
        observed_share = vote["n"] / F.col("degree")
        expected_share = vote["volume"] / n_edges
        return F.struct(
            F.when(
                observed_share > min_lift * expected_share,
                F.struct(vote["n"], vote["volume"]),
            ),
            observed_share - expected_share,
            F.xxhash64(vote["community"]),
            vote["community"].alias("community"),
        )

    def propagate_labels(side: str, labels: DataFrame) -> DataFrame:
        messages = labels.withColumn(
            "part", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        messages = messages.selectExpr("node AS voter", "part", "community", "volume")
        # An edge from a null node counts towards the degree, as a zero-volume vote that cannot win.
        votes = (
            in_edges[side]
            .join(
                messages.repartition(n_blocks, *_VOTER_KEY).hint("merge"),
                _VOTER_KEY,
                "left",
            )
            .fillna(0)
        )
        block = F.pmod(
            F.xxhash64("node", F.when(n_salts > 1, F.col("community"))), F.lit(n_blocks)
        )
        vote_counts = count_votes(
            votes.join(hubs[side], "node", "left").withColumn("block", block), n_blocks
        )
        best_vote = F.array_max(
            F.transform(F.filter("votes", lambda vote: vote["volume"] > 0), score_vote)
        )
        new_labels = materialize(
            vote_counts.join(hubs[side], "node", "left")
            .withColumn("degree", F.coalesce("degree", "total"))
            .withColumn("best", best_vote)
            .select(
                "node",
                "degree",
                "best.community",
                F.when(n_salts > 1, F.col("best")).alias("best"),
            )
        ).filter("community IS NOT NULL")
        hub_labels = (
            new_labels.filter(n_salts > 1)
            .groupBy("node", "degree")
            .agg(F.max("best")["community"])
        )
        return new_labels.filter(n_salts == 1).drop("best").union(hub_labels)

    sides = [("left", "right"), ("right", "left")]
    in_edges = {
        side: partition_edges(side, other).dropna(subset="node")
        for side, other in sides
    }
    try:
        for side_edges in in_edges.values():
            side_edges.persist(StorageLevel.DISK_ONLY)
        labels = propagate_labels(
            "left",
            degrees["right"].selectExpr("*", "node AS community", "degree AS volume"),
        )
        for side in ["right", "left"] * iterations:
            labels = propagate_labels(side, _with_volumes(labels))
    finally:
        for side_edges in in_edges.values():
            side_edges.unpersist()
    return labels.select("node", "community")


def _with_volumes(labels: DataFrame) -> DataFrame:
    """Add the `volume` of each node's community: the sum of its members' degrees."""
    volumes = materialize(
        labels.groupBy("community").agg(F.sum("degree").alias("volume"))
    )
    return skew_join(labels, volumes, "community", lookup_rows=volumes.count())


def bipartite_core(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return (is_left, node, degree) for the k-core: the largest subgraph with degrees >= `min_degree`.

    Nodes below the minimum are peeled until none is left: each iteration looks up the edges of the
    newly removed nodes and decrements their neighbours' degrees. This converges quickly while each
    iteration removes at most half as many nodes as the previous one. After every few slower
    iterations, edges of removed nodes are dropped and each low-degree region is peeled to convergence
    in a single task, a step that costs as much as many iterations.

    Args:
        edges: Two columns, the left node and the right one. Duplicate rows are ignored.
    """
    edges = materialize(edges.toDF("a", "b").distinct())
    is_below_min = F.col("degree") < min_degree
    nodes = materialize(count_by(_to_directed_edges(edges), *_NODE_KEY, name="degree"))
    n_slow_peels = 0
    prev_n_removed = 0
    degree_cutoff = min_degree
    while n_removed := nodes.filter(is_below_min).count():
        removed_edges = skew_join(
            _to_directed_edges(edges),
            nodes.filter(is_below_min),
            _NODE_KEY,
            "semi",
            lookup_rows=n_removed,
        )
        decrements = removed_edges.selectExpr("NOT is_left", "partner", "-1L", "false")
        grouped = (
            nodes.filter(~is_below_min)
            .withColumn("stays", F.lit(True))
            .union(decrements)
            .groupBy(*_NODE_KEY)
        )
        degrees = grouped.agg(
            F.sum("degree").alias("degree"), F.max("stays").alias("stays")
        )
        nodes = materialize(degrees.filter("stays").drop("stays"))
        n_slow_peels = n_slow_peels + (2 * n_removed > prev_n_removed)
        prev_n_removed = n_removed
        if (
            n_slow_peels == _PEELS_PER_SHORTCUT
            and not nodes.filter(is_below_min).isEmpty()
        ):
            edges = materialize(_induced_subgraph(edges, nodes))
            degree_cutoff = 4 * degree_cutoff
            n_slow_peels = 0
            peeled_nodes = _peel_regions(
                edges, nodes.filter(F.col("degree") <= degree_cutoff), min_degree
            )
            flagged = nodes.join(
                peeled_nodes.withColumn("fallen", F.lit(0)), _NODE_KEY, "left"
            )
            nodes = materialize(
                flagged.selectExpr(*_NODE_KEY, "coalesce(fallen, degree) AS degree")
            )
    return nodes


def _to_directed_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, true, a, b, false, b, a) AS (is_left, node, partner)"
    )


def _induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint, side_filter in (("a", "is_left"), ("b", "NOT is_left")):
        edges = edges.join(
            nodes.filter(side_filter).selectExpr(f"node AS {endpoint}"),
            endpoint,
            "semi",
        )
    return edges


def _peel_regions(
    edges: DataFrame, low_degree_nodes: DataFrame, min_degree: int
) -> DataFrame:
    """Return (is_left, node) for `low_degree_nodes` peeled even if all nodes outside their region remain.

    Long chains of removals run through low-degree nodes. Their edges are sorted by connected
    component and split into regions of `REGION_EDGES`, so a chain mostly stays within one region.
    """

    def peel_region(region: pa.Table) -> pa.Table:
        degree, neighbours = {}, defaultdict(list)
        for a, b, a_degree, b_degree in zip(
            *(column.to_pylist() for column in region.columns[:4])
        ):
            degree[True, a], degree[False, b] = a_degree, b_degree
            neighbours[True, a].append((False, b))
            neighbours[False, b].append((True, a))
        removed = [node for node in degree if degree[node] < min_degree]
        for node in removed:
            for neighbour in neighbours[node]:
                degree[neighbour] -= 1
                if degree[neighbour] == min_degree - 1:
                    removed.append(neighbour)
        columns = {
            "is_left": [is_left for is_left, _ in removed],
            "node": [node for _, node in removed],
        }
        return pa.table(columns, pa.schema({"is_left": pa.bool_(), "node": pa.int64()}))

    subgraph = materialize(
        edges.join(
            low_degree_nodes.filter("is_left").selectExpr(
                "node AS a", "degree AS a_degree"
            ),
            "a",
        ).join(
            low_degree_nodes.filter("NOT is_left").selectExpr(
                "node AS b", "degree AS b_degree"
            ),
            "b",
        )
    )
    endpoints = subgraph.selectExpr(
        "struct(true AS is_left, a AS node)", "struct(false AS is_left, b AS node)"
    )
    components = (
        connected_components(endpoints)
        .filter("node.is_left")
        .selectExpr("node.node AS a", "component")
    )
    numbered_edges = number_rows(
        subgraph.join(components, "a"), ["component", "a", "b"], "place"
    ).rows
    regions = numbered_edges.selectExpr(
        "a", "b", "a_degree", "b_degree", f"place DIV {REGION_EDGES} AS region"
    )
    return regions.groupBy("region").applyInArrow(
        peel_region, "is_left boolean, node bigint"
    )
