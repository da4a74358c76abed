"""Exact set intersection sizes, such as the number of listeners two songs have in common.

Avoids generating and shuffling all pairs of sets, since nearly all would share just one member.
Instead, each set collects its members' posting lists (the sets each member belongs to), sorts the
ids of the larger sets and emits only those that occur often enough. This is the row-wise sparse
matrix product of Gustavson (1978).

Skew is handled without sampling or truncation, and every group is bounded in size:

* Long posting lists are split into shards ("strips") of about `STRIP_SETS` sets.
* A set with many members is salted into groups of about `GROUP_LISTS` posting lists.
* The most frequent members (hubs), such as accounts that rate most of the catalog, have no posting
  lists. Each hub is one bit in a per-set bitmask. Bitmasks are shuffled in blocks of `BLOCK_SETS`
  and compared block against block; a task emits only pairs that can be part of the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.operators.numbering import number_rows
from trackloom.operators.ranking import top_n_per_group
from trackloom.sources.scratch import materialize

STRIP_SETS = 500
GROUP_LISTS = 500
HUB_SETS = 2_000
BLOCK_SETS = 1_000

_MASK_BITS = 64
_BLOCKS_PER_TILE = 64
_NEIGHBOURS_FOR_FLOOR = 32
# Relax similarity bounds by this factor so that rounding errors never prune a valid pair.
_TOLERANCE_FACTOR = 1 - 1e-9


def find_overlaps(
    memberships: DataFrame, min_shared: int, min_percent: float = 0
) -> DataFrame:
    """Find all pairs of sets with at least `min_shared` common members, in both directions.

    Args:
        memberships: Two columns, set id and member id. Duplicate rows are ignored.
        min_percent: Minimum intersection size as a percentage of the union size. Pairs that cannot
            reach it are pruned by set size.

    Returns:
        (item, other, size, n_shared, n_either): the pair and the sizes of `item`, the intersection
        and the union.
    """
    pairs = _compute_overlaps(
        memberships, min_shared, min_percent / 100 * _TOLERANCE_FACTOR, best=None
    )
    return pairs.filter(F.col("n_shared") * 100 >= F.col("n_either") * min_percent)


def find_nearest_sets(memberships: DataFrame, min_shared: int, n: int) -> DataFrame:
    """Return each set's top `n` overlaps (see `find_overlaps`) by Jaccard `similarity`.

    `place` holds the rank. Ties are broken by most shared members, then by lowest id.
    """
    return _top_by_similarity(_compute_overlaps(memberships, min_shared, 0, best=n), n)


def _top_by_similarity(pairs: DataFrame, n: int) -> DataFrame:
    order_by = [F.desc("similarity"), F.desc("n_shared"), "other"]
    return top_n_per_group(
        pairs.selectExpr("*", "n_shared / n_either AS similarity"), "item", order_by, n
    )


@dataclass(frozen=True)
class _Sets:
    """Set profiles. `rows` holds item, size, n_groups, n_hubs and the bitmask columns named in `words`."""

    rows: DataFrame
    words: list[str]
    min_shared: int

    def packed(self, *extra_cols: str) -> str:
        return f"struct({', '.join([*self.words, 'size', 'item', *extra_cols])})"

    def shared_hubs(self, a: str, b: str) -> str:
        return (
            " + ".join(
                f"bit_count({a}.{mask_col} & {b}.{mask_col})" for mask_col in self.words
            )
            or "0"
        )

    def measured(
        self, pairs: DataFrame, non_hub_count_expr: str = "0", floor: str = "0"
    ) -> DataFrame:
        """Compute overlaps of structs `a` and `b`, keeping those that meet `min_shared` and similarity `floor`."""
        return (
            pairs.withColumn(
                "n_shared",
                F.expr(f"bigint({non_hub_count_expr} + {self.shared_hubs('a', 'b')})"),
            )
            .withColumn("n_either", F.expr("a.size + b.size - n_shared"))
            .filter(
                f"n_shared >= {self.min_shared} AND n_shared >= {floor} * n_either AND a.item != b.item"
            )
            .selectExpr("a.item", "b.item AS other", "a.size", "n_shared", "n_either")
        )


def _compute_overlaps(
    memberships: DataFrame, min_shared: int, floor: float, best: int | None
) -> DataFrame:
    if min_shared < 1:
        raise ValueError(
            f"Overlapping sets share at least one member, not {min_shared}"
        )
    members, n_hubs = _classify_members(
        materialize(memberships.toDF("item", "member").distinct())
    )
    mask_cols = [f"mask_{i}" for i in range(math.ceil(n_hubs / _MASK_BITS))]
    hub_bit = f"shiftleft(1L, int(hub_no % {_MASK_BITS}))"
    profiles = members.groupBy("item").agg(
        F.count("*").alias("size"),
        F.count("hub_no").alias("n_hubs"),
        F.expr(
            f"ceil(sum(n_strips) FILTER (WHERE hub_no IS NULL) / {GROUP_LISTS}) AS n_groups"
        ),
        *(
            F.expr(f"bit_or(if(hub_no DIV {_MASK_BITS} = {i}, {hub_bit}, 0)) AS {c}")
            for i, c in enumerate(mask_cols)
        ),
    )
    sets = _Sets(
        materialize(profiles.filter(F.col("size") >= min_shared)), mask_cols, min_shared
    )

    pair_counts = _count_non_hub_overlaps(
        members.filter("hub_no IS NULL").join(sets.rows, "item"), min_shared, floor
    )
    for key, alias in (("item", "a"), ("other", "b")):
        pair_counts = pair_counts.join(
            sets.rows.selectExpr(f"item AS {key}", f"{sets.packed()} AS {alias}"), key
        )
    symmetric_expr = (
        "stack(2, item, other, size, other, item, n_either + n_shared - size)"
    )
    pairs = sets.measured(pair_counts, "n_ordinary")
    pairs = pairs.selectExpr(symmetric_expr, "n_shared", "n_either").toDF(
        *pairs.columns
    )
    if n_hubs < min_shared:
        return pairs
    pairs = materialize(pairs)
    # Anti-join pairs that also share non-hub members, since the hub-only pass undercounts them.
    return pairs.union(
        _through_hubs_alone(sets, pairs, floor, best).join(
            pairs, ["item", "other"], "anti"
        )
    )


def _classify_members(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members with `n_strips` and a zero-based `hub_no` (null for non-hubs), and the hub count.

    Members of more than `HUB_SETS` sets become hubs, most frequent first, as long as the bitmasks
    take less space than the memberships. This limit always allows for members of at least 1 in 64 sets.
    """
    frequent_members = materialize(
        members.groupBy("member").count().filter(F.col("count") > STRIP_SETS)
    )
    n_hubs = frequent_members.filter(F.col("count") > HUB_SETS).count()
    if n_hubs > _MASK_BITS:
        mean_size = members.agg(F.count("*") / F.count_distinct("item")).first()[0]
        n_hubs = min(n_hubs, _MASK_BITS * math.ceil(mean_size))
    if n_hubs:
        frequent_members = number_rows(
            frequent_members, [F.desc("count"), "member"], "place", after=-1
        ).rows
    hub_no_expr = f"if(place < {n_hubs}, place, NULL)" if n_hubs else "bigint(NULL)"
    classified_members = members.join(frequent_members, "member", "left").selectExpr(
        "item",
        "member",
        f"coalesce(ceil(count / {STRIP_SETS}), 1) AS n_strips",
        f"{hub_no_expr} AS hub_no",
    )
    return classified_members, n_hubs


def _count_non_hub_overlaps(
    members: DataFrame, min_shared: int, floor: float
) -> DataFrame:
    """Return (item, other, n_ordinary) for candidate pairs that share at least one non-hub member.

    Each pair is counted under its smaller set. At similarity t, that set is at least t times the size
    of the other and shares at least 2t / (1 + t) of its members with it.
    """
    posting_lists = members.groupBy(
        "member", F.expr("pmod(hash(item), n_strips) AS strip")
    ).agg(F.collect_list(F.struct("size", "item")).alias("others"))
    min_count_expr = (
        f"greatest({min_shared}, ceil(size * {2 * floor / (1 + floor)}D)) - n_hubs"
    )
    is_candidate = f"(o.size > size OR o.size = size AND o.item > item) AND o.size * {floor}D <= size"
    candidate_lists = (
        members.withColumn("strip", F.expr("explode(sequence(0, n_strips - 1))"))
        .join(posting_lists, ["member", "strip"])
        .selectExpr(
            "item",
            f"{min_count_expr} AS needed",
            "pmod(hash(member, strip), n_groups) AS salt",
            # Prune ids that occur at most this often. Salted sets have only partial counts, so they use 0.
            f"int(if(n_groups = 1, greatest({min_count_expr} - 1, 0), 0)) AS too_few",
            f"filter(others, o -> {is_candidate}).item AS others",
        )
    )
    return (
        candidate_lists.groupBy("item", "salt", "needed", "too_few")
        .agg(F.sort_array(F.flatten(F.collect_list("others"))).alias("met"))
        .selectExpr("*", "posexplode(met) AS (at, other)")
        .filter("other = get(met, at + too_few)")
        .groupBy("item", "other", "needed", "too_few")
        .agg(F.expr("count(*) + too_few AS n_ordinary"))
        .filter("n_ordinary >= needed")
    )


def _through_hubs_alone(
    sets: _Sets, known: DataFrame, floor: float, best: int | None
) -> DataFrame:
    """Compute hub-only overlaps that reach similarity `floor` or may rank in a set's top `best`.

    If a set already has `best` matches among the `known` pairs or its neighbours in bitmask order,
    their lowest similarity is a lower bound for further candidates. A whole block is pruned if its
    bitmask union and minimum set size cannot reach that bound. Among sets with the same bitmask,
    only the smallest can be top matches.
    """
    eligible = sets.rows.filter(F.col("n_hubs") >= sets.min_shared).withColumn(
        "floor", F.lit(floor)
    )
    query_blocks = candidate_blocks = _build_blocks(sets, eligible)
    if best is not None:
        floors = _compute_similarity_floors(sets, query_blocks, known, best)
        query_blocks = _build_blocks(
            sets, eligible.drop("floor").join(floors, "item", "left").fillna(0, "floor")
        )
        with_mask = eligible.withColumn("mask", F.array(*sets.words))
        candidate_blocks = _build_blocks(
            sets, top_n_per_group(with_mask, "mask", ["size", "item"], best + 1)
        )

    max_shared_expr = sets.shared_hubs("a", "united")
    candidates = (
        _build_tiles(query_blocks, candidate_blocks)
        .selectExpr("explode(seekers) AS a", "united", "sets")
        .filter(
            f"{max_shared_expr} >= greatest({sets.min_shared}, a.floor * greatest(a.size, united.size))"
        )
    )
    pairs = sets.measured(
        candidates.selectExpr("a", "explode(sets) AS b"), floor="a.floor"
    )
    return (
        pairs if best is None else _top_by_similarity(pairs, best).select(pairs.columns)
    )


def _compute_similarity_floors(
    sets: _Sets, blocks: DataFrame, known: DataFrame, best: int
) -> DataFrame:
    """Return (item, floor), a lower bound on the similarity of each set's top `best` matches."""
    neighbours_expr = f"slice(sets, greatest(at - {_NEIGHBOURS_FOR_FLOOR}, 1), {2 * _NEIGHBOURS_FOR_FLOOR})"
    exploded = blocks.selectExpr("sets", "posexplode(sets) AS (at, a)")
    neighbours = sets.measured(
        exploded.selectExpr("a", f"explode({neighbours_expr}) AS b")
    )
    nth_matches = (
        _top_by_similarity(known, best)
        .union(_top_by_similarity(neighbours, best))
        .filter(f"place = {best}")
    )
    return nth_matches.groupBy("item").agg(
        (F.max("similarity") * _TOLERANCE_FACTOR).alias("floor")
    )


def _build_tiles(query_blocks: DataFrame, candidate_blocks: DataFrame) -> DataFrame:
    """Cross join query and candidate blocks, in tiles of `_BLOCKS_PER_TILE` candidate blocks."""
    tile_keys = ["across", "down"]
    max_tile_col = max(query_blocks.count() - 1, 0)
    max_tile_row = candidate_blocks.count() // _BLOCKS_PER_TILE
    left = query_blocks.selectExpr(
        "block AS across",
        f"explode(sequence(0L, {max_tile_row})) AS down",
        "sets AS seekers",
    )
    right = candidate_blocks.selectExpr(
        f"explode(sequence(0L, {max_tile_col})) AS across",
        f"block DIV {_BLOCKS_PER_TILE} AS down",
        "*",
    )
    # Set the partition count explicitly, or AQE would coalesce partitions based on the small input.
    n_partitions = int(
        query_blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return left.repartition(n_partitions, *tile_keys).join(
        right.repartition(n_partitions, *tile_keys), tile_keys
    )


def _build_blocks(sets: _Sets, profiles: DataFrame) -> DataFrame:
    """Group sets into blocks in bitmask order.

    Returns:
        (block, sets, united), where `united` holds the block's bitmask union and minimum set size.
    """
    structs = profiles.filter("n_hubs >= floor * size").selectExpr(
        f"{sets.packed('floor')} AS own"
    )
    numbered = number_rows(structs, ["own"], "place", after=-1).rows
    bounds = F.struct(
        *(F.bit_or(f"own.{c}").alias(c) for c in sets.words),
        F.min("own.size").alias("size"),
    )
    blocks = numbered.groupBy(F.expr(f"place DIV {BLOCK_SETS} AS block"))
    return materialize(
        blocks.agg(
            F.sort_array(F.collect_list("own")).alias("sets"), bounds.alias("united")
        )
    )
