"""Link nearby members of each group into connected components without materializing all matching pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackloom.llm.batches import rows_to_batches, map_batches, batches_to_rows
from trackloom.llm.tables import get_shuffle_partitions
from trackloom.sources.scratch import materialize

# When sizing strips, a payload up to this size counts as one row; larger ones count proportionally more.
_ROW_BYTES = 4096
# Number of rings (distance buckets) within a pivot's radius. Distances beyond four radii share one ring.
_INNER_RINGS = 16
_LAST_RING = 4 * _INNER_RINGS
# Recurse with a new pivot only if the last one covered this fraction of its group and left this many strips.
_MIN_LARGE_GROUP_FRACTION = 1 / 8
_MIN_STRIPS_LEFT = 4

_LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})
_MEMBER_SCHEMA = pa.schema(
    {"grp": pa.int64(), "node": pa.int64(), "payload": pa.binary()}
)
_RING_MEMBER_SCHEMA = pa.schema(
    [*_MEMBER_SCHEMA, ("centre", pa.int64()), ("ring", pa.int64())]
)


class Metric(NamedTuple):
    """A distance function and threshold. Payloads at most `radius` apart are linked.

    `distances` takes two lists of payloads (possibly the same list) and returns their pairwise
    distances. It must be symmetric, be zero for equal payloads, and satisfy the triangle inequality.
    """

    distances: Callable[[list[bytes], list[bytes]], np.ndarray]
    radius: float

    def links(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        return self.distances(left, right) <= self.radius


def find_spanning_links(
    members: DataFrame, metric: Metric, strip_rows: int
) -> DataFrame:
    """Return a sparse edge list (a, b) with the same connected components as all within-group links.

    Small groups are compared in a single block. Large groups are split into strips of rows, and a
    task holds at most two strips at a time. Three rules prune comparisons without losing connectivity:

    - Members within the radius of a pivot (`centre`) are connected through it, not compared pairwise.
    - Pairs whose distances to the pivot differ by more than the radius are skipped.
    - If the pivot covers enough of its group and many members remain, they get a new pivot.

    Runtime is therefore linear in group size when there are a few large near-duplicate clusters.

    Args:
        members: (grp, node, payload): integer group and node IDs, and the bytes `metric` compares.
    """
    members = materialize(members)
    size = F.expr(
        f"sum(least(1, greatest(1, length(payload) / {_ROW_BYTES}) / {strip_rows}))"
    )
    large_groups = materialize(
        members.groupBy("grp").agg(F.ceil(size).alias("n")).filter("n > 1")
    )
    single_strip_exprs = [
        *_MEMBER_SCHEMA.names,
        "0 AS strip",
        "0 AS first_partner",
        "0 AS last_partner",
    ]
    if large_groups.isEmpty():
        return _link_tiles(members.selectExpr(*single_strip_exprs), metric)

    ring_members = materialize(
        _assign_rings(members.join(large_groups, "grp"), large_groups, metric)
    )
    ring_plan = materialize(
        _plan_ring_strips(ring_members.groupBy("grp", "ring").agg(size.alias("size")))
    )
    strips = ring_members.join(ring_plan.dropna(), ["grp", "ring"]).selectExpr(
        *_MEMBER_SCHEMA.names,
        f"floor(start + size * (pmod(xxhash64(node, payload), {2**32}) / {2**32})) AS strip",
        "first_partner",
        "last_partner",
    )
    single_strips = members.join(large_groups, "grp", "anti").selectExpr(
        *single_strip_exprs
    )
    pivot_links = ring_members.filter(F.col("ring") < _INNER_RINGS).select(
        "node", "centre"
    )
    links = _link_tiles(strips.union(single_strips), metric).union(pivot_links)
    deferred = ring_plan.filter("deferred")
    if deferred.isEmpty():
        return links
    deferred_members = ring_members.join(deferred, ["grp", "ring"], "semi").select(
        _MEMBER_SCHEMA.names
    )
    return links.union(find_spanning_links(deferred_members, metric, strip_rows))


def _assign_rings(
    members: DataFrame, large_groups: DataFrame, metric: Metric
) -> DataFrame:
    """Add the pivot `centre` (highest-degree member of the group's first strip) and distance bucket `ring`."""
    ring_bounds = np.arange(1, _LAST_RING + 1) / _INNER_RINGS * metric.radius

    def select_pivot(key, nodes, payloads):
        distances = metric.distances(payloads, payloads)
        adjacency = distances <= metric.radius
        pivot_index = np.lexsort([(distances * adjacency).sum(1), -adjacency.sum(1)])[0]
        yield *key, nodes[pivot_index], payloads[pivot_index]

    def bucket_by_distance(key, is_member, nodes, payloads):
        pivot, member_payloads = nodes[0], payloads[1:]
        rings = [_LAST_RING] * len(member_payloads)
        if member_payloads and pivot is not None:
            rings = np.searchsorted(
                ring_bounds, metric.distances(payloads[:1], member_payloads)[0]
            ).tolist()
        for node, payload, ring in zip(nodes[1:], member_payloads, rings):
            yield key[0], node, payload, pivot, ring

    strips = members.selectExpr(
        "grp",
        "pmod(xxhash64(node, payload), n) AS strip",
        "true AS is_member",
        "node",
        "payload",
    )
    pivots = _map_groups(
        strips.filter("strip = 0").select(_MEMBER_SCHEMA.names),
        1,
        select_pivot,
        _MEMBER_SCHEMA,
    )
    # If a group's first strip is empty, it has no pivot and all its members fall into the last ring.
    replicated_pivots = large_groups.join(
        materialize(pivots), "grp", "left"
    ).selectExpr("grp", "explode(sequence(0, n - 1))", "false", "node", "payload")
    return _map_groups(
        strips.union(replicated_pivots), 2, bucket_by_distance, _RING_MEMBER_SCHEMA
    )


def _plan_ring_strips(rings: DataFrame) -> DataFrame:
    """Assign each group's rings to strips, outermost first, and compute the strip range to compare against.

    A ring spans `size` strips from `start`. Its partner range has a null bound if no comparisons are
    needed. A `deferred` ring is compared only with inner rings in this pass, and with the other outer
    rings in the next pivot's pass.
    """
    group_window = Window.partitionBy("grp")
    outermost_first = group_window.orderBy(F.desc("ring"))
    # Include one ring beyond the radius so rounding errors cannot drop a linked pair.
    neighbor_window = outermost_first.rangeBetween(-_INNER_RINGS - 1, _INNER_RINGS + 1)
    start = F.col("start")
    size = F.col("size")
    is_inner = F.col("ring") < _INNER_RINGS
    outer_size = F.sum(F.when(is_inner, 0).otherwise(size)).over(group_window)
    has_min_coverage = outer_size <= (1 - _MIN_LARGE_GROUP_FRACTION) * F.sum(size).over(
        group_window
    )
    with_offsets = rings.withColumns(
        {
            "start": F.sum(size).over(outermost_first) - size,
            "deferred": ~is_inner & has_min_coverage & (outer_size >= _MIN_STRIPS_LEFT),
        }
    )
    inner_start = F.min(F.when(is_inner, start)).over(neighbor_window)
    outer_end = F.max(F.when(~is_inner, start + size)).over(neighbor_window)
    first = F.when(F.col("deferred"), inner_start).otherwise(
        F.min(start).over(neighbor_window)
    )
    last = F.when(is_inner, outer_end).otherwise(
        F.max(start + size).over(neighbor_window)
    )
    return with_offsets.withColumns(
        {"first_partner": F.floor(first), "last_partner": F.floor(last)}
    )


def _link_tiles(strips: DataFrame, metric: Metric) -> DataFrame:
    """Replicate each member to one tile (strip pair) per partner strip and find the links in each tile."""

    def link_tile(key, strip_ids, nodes, payloads):
        n_low = strip_ids.count(key[1])
        if key[1] == key[2]:
            yield from _build_star_edges(metric.links(payloads, payloads), nodes, nodes)
        elif 0 < n_low < len(nodes):
            yield from _build_star_edges(
                metric.links(payloads[:n_low], payloads[n_low:]),
                nodes[:n_low],
                nodes[n_low:],
            )

    tiles = strips.withColumn(
        "partner", F.explode(F.sequence("first_partner", "last_partner"))
    ).selectExpr(
        "grp",
        "least(strip, partner) AS low",
        "greatest(strip, partner) AS high",
        "strip",
        "node",
        "payload",
    )
    return _map_groups(tiles, 3, link_tile, _LINK_SCHEMA)


def _build_star_edges(
    adjacency: np.ndarray, left: list[int], right: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield edges linking each node to the minimum node ID of its connected component in `adjacency`."""
    if adjacency.all():
        min_node = min(left + right)
        yield from ((node, min_node) for node in {*left, *right} - {min_node})
        return
    unvisited_rows = adjacency.sum(1) > (left is right)
    unvisited_columns = np.ones(len(right), bool)
    while unvisited_rows.any():
        rows, component = unvisited_rows.argmax(keepdims=True), set()
        while len(rows):
            columns = np.flatnonzero(adjacency[rows].any(0) & unvisited_columns)
            unvisited_rows[rows] = unvisited_columns[columns] = False
            component.update([left[i] for i in rows], [right[i] for i in columns])
            rows = np.flatnonzero(adjacency[:, columns].any(1) & unvisited_rows)
        min_node = min(component)
        yield from ((node, min_node) for node in component - {min_node})


def _map_groups(
    df: DataFrame, n_keys: int, func: Callable, schema: pa.Schema
) -> DataFrame:
    """Group by the first `n_keys` columns and call `func(key, *columns)` on each group's sorted rows.

    Unlike `applyInArrow`, this sends many groups per batch, since most have only two or three rows.
    """

    def apply_to_groups(batches):
        for key, group in groupby(batches_to_rows(batches), lambda row: row[:n_keys]):
            yield from func(key, *map(list, list(zip(*group))[n_keys:]))

    # Use a fixed partition count: AQE would size partitions by bytes rather than by comparison cost.
    partitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), *df.columns[:n_keys]
    )
    sorted_df = partitioned_df.sortWithinPartitions(*df.columns)
    return map_batches(
        sorted_df,
        lambda batches: rows_to_batches(apply_to_groups(batches), schema),
        schema,
    )
