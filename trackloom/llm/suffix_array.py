"""A generalized suffix array, built and queried using only DataFrame operations.

Suffixes are sorted by prefix doubling (Manber and Myers 1993). Equal suffixes share a rank, so
duplicate sequences take no extra space in the array.

All joins are sort-merge joins. Tables of sorted ranks compress so well that Spark, estimating from
file size, would otherwise collect millions of rows on the driver to broadcast them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackloom.operators.frames import union_all
from trackloom.operators.numbering import number_rows
from trackloom.sources.scratch import materialize

# Ranks start at 1, so the end-of-sequence sentinel sorts before every symbol.
_END = 0
_BLOCK = 64
_UNLIMITED = 2**31 - 1


class SuffixArray(NamedTuple):
    """Ranked `suffixes` as (sequence, position, length, rank), with `size` distinct ranks.

    `passes` holds, for each sorting pass, a (rank, parts) table that maps its ranks to those of the
    previous pass, and the number of symbols that one part covers.
    """

    suffixes: DataFrame
    size: int
    passes: list[tuple[DataFrame, int]]


def build_suffix_array(symbols: DataFrame, doublings_per_pass: int = 2) -> SuffixArray:
    """Rank all suffixes by prefix doubling until the ranks converge.

    Args:
        symbols: (sequence, position, symbol), with positive symbols. A suffix ends at the first gap
            in positions. Duplicate rows are ignored.
        doublings_per_pass: With 1, each pass sorts pairs of ranks. With 2 it sorts two pairs at
            once, which halves the shuffles (Dementiev et al. 2008).
    """
    sequence_window = Window.partitionBy("sequence").orderBy("position")
    segment_window = Window.partitionBy("sequence", "stretch")
    suffixes = (
        symbols.repartition("sequence")
        .distinct()
        .withColumn("stretch", F.col("position") - F.row_number().over(sequence_window))
        .withColumn(
            "length", F.max("position").over(segment_window) - F.col("position") + 1
        )
        .selectExpr("sequence", "position", "length", "symbol AS rank")
    )
    passes = []
    span = 1
    prev_n_ranks = 0
    max_length = None
    while True:
        offsets = range(0, span << doublings_per_pass, span)
        parts = (
            F.when(
                F.col("length") > i, F.lead("rank", i).over(sequence_window)
            ).otherwise(_END)
            for i in offsets
        )
        keyed = materialize(
            suffixes.select(
                "sequence", "position", "length", F.array(*parts).alias("parts")
            )
        )
        ranks, n_ranks = number_rows(
            keyed.select("parts").distinct(), ["parts"], "rank"
        )
        suffixes = keyed.join(ranks.hint("merge"), "parts").drop("parts")
        passes.append((ranks, span))
        max_length = max_length or keyed.agg(F.max("length")).first()[0] or 0
        if n_ranks == prev_n_ranks or offsets.stop >= max_length:
            return SuffixArray(materialize(suffixes), n_ranks, passes)
        span, prev_n_ranks = offsets.stop, n_ranks


def compute_lcp_array(suffix_array: SuffixArray) -> DataFrame:
    """Return (rank, lcp): the longest common prefix length of each distinct suffix and its predecessor.

    Adjacent suffixes are compared part by part. The first parts that differ are expanded using the
    previous pass and compared in turn, down to single symbols.
    """
    pairs = suffix_array.passes[-1][0].selectExpr(
        "rank", "0 AS lcp", "rank - 1 AS a", "rank AS b"
    )
    for ranks, span in reversed(suffix_array.passes):
        for side in "ab":
            # Give each exhausted suffix a unique join key to avoid skew.
            pairs = pairs.withColumn(
                side, F.expr(f"if({side} > {_END}, {side}, -rank)")
            )
            rank_parts = ranks.selectExpr(f"rank AS {side}", f"parts AS {side}_parts")
            pairs = pairs.join(rank_parts.hint("merge"), side, "left")
        n_equal = "int(coalesce(array_position(zip_with(a_parts, b_parts, (x, y) -> x = y), false) - 1, 0))"
        pairs = pairs.withColumn("n", F.expr(n_equal)).selectExpr(
            "rank", f"lcp + n * {span} AS lcp", "a_parts[n] AS a", "b_parts[n] AS b"
        )
    return pairs.select("rank", "lcp")


def find_longest_repeats(suffix_array: SuffixArray) -> DataFrame:
    """Return (sequence, position, n, source): the longest run at each location that also starts earlier.

    Locations are ordered by sequence and position. `source` is one of the earlier occurrences.
    """
    suffixes = suffix_array.suffixes.withColumn(
        "place", F.struct("sequence", "position")
    )
    earliest = suffixes.groupBy("rank").agg(F.min("place").alias("first"))
    matches = _find_deepest_intervals(
        earliest.join(compute_lcp_array(suffix_array).hint("merge"), "rank"),
        suffix_array.size,
    )
    best_match = "if(place = first, best, struct(length AS n, first AS source)) AS best"
    repeats = suffixes.join(matches.hint("merge"), "rank").selectExpr(
        "sequence", "position", best_match
    )
    return repeats.select("sequence", "position", "best.*").filter("n > 0")


def _find_deepest_intervals(entries: DataFrame, size: int) -> DataFrame:
    """Return (rank, first, best): the deepest LCP interval in which each entry is not the earliest.

    An LCP interval is a range of the array whose suffixes share a prefix. The target interval extends
    to the nearest earlier entry on the left or right, and its depth is the minimum LCP in between.
    Blocks of the array are searched independently. Only the earliest entries of intervals that are
    still open at a block boundary move to the next level, where adjacent blocks are merged.
    """
    resolved = []
    while True:
        sorted_entries = F.sort_array(F.collect_list(F.struct("rank", "first", "lcp")))
        block_size = _BLOCK ** (len(resolved) + 1)
        blocks = entries.groupBy(F.expr(f"rank DIV {block_size}")).agg(
            sorted_entries.alias("entries")
        )
        matches = materialize(_search_blocks(blocks))
        if block_size > size:
            return union_all([*resolved, matches]).select("rank", "first", "best")
        resolved.append(matches.filter("NOT open"))
        entries = matches.filter("open")


def _search_blocks(blocks: DataFrame) -> DataFrame:
    """Return (rank, first, best, open, lcp) per entry, with `lcp` relative to the previous open entry."""
    no_match = "struct(0 AS n, e.first AS source)"
    left_match = f"""aggregate(slice(entries, 1, i), {no_match},
        (m, x) -> if(x.first < e.first, struct({_UNLIMITED} AS n, x.first AS source),
                     if(x.lcp < m.n, struct(x.lcp AS n, m.source AS source), m)),
        m -> struct(least(m.n, e.lcp) AS n, m.source AS source))"""
    right_match = f"""aggregate(reverse(slice(entries, i + 2, size(entries))), {no_match},
        (m, x) -> if(x.first < e.first, struct(x.lcp AS n, x.first AS source),
                     if(x.lcp < m.n, struct(x.lcp AS n, m.source AS source), m)))"""
    # The last entry always stays open, because the next block measures its first LCP from it.
    boundary_depth = f"""greatest(array_min(slice(lcps, 1, i + 1)),
        coalesce(array_min(slice(lcps, i + 2, size(lcps))), {_UNLIMITED}))"""
    prev_open_offset = (
        "int(array_position(reverse(array_prepend(slice(open, 1, i), true)), true))"
    )
    return (
        blocks.withColumn("lcps", F.col("entries.lcp"))
        .withColumn(
            "best",
            F.expr(
                f"transform(entries, (e, i) -> greatest({left_match}, {right_match}))"
            ),
        )
        .withColumn(
            "open", F.expr(f"transform(best, (b, i) -> b.n < {boundary_depth})")
        )
        .withColumn(
            "back", F.expr(f"transform(open, (o, i) -> if(o, {prev_open_offset}, 1))")
        )
        .withColumn(
            "lcp",
            F.expr("transform(back, (n, i) -> array_min(slice(lcps, i + 2 - n, n)))"),
        )
        .selectExpr("inline(arrays_zip(entries, best, open, lcp))")
        .select("entries.rank", "entries.first", "best", "open", "lcp")
    )
