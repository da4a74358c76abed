"""Similarity joins that find all similar pairs without a full cross join."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackloom.operators.joins import expand_pairs, skew_join, tiled_join
from trackloom.sources.scratch import materialize

_SIGNATURE_COLUMNS = [f"word_{i}" for i in range(4)]
_LEVELS_PER_DOUBLING = 8


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with at least `min_size` members and a Jaccard similarity >= `threshold`.

    Identical sets are deduplicated and compared through one representative. Two similar sets must
    share one of their rarest members (prefix filtering; Xiao, Wang, Lin and Yu, 2008), so a member of
    nearly every set generates no candidates. Candidates are pruned by size and bit signature, and the
    remaining intersections are counted exactly. No set is ever collected into an array.

    Args:
        memberships: Two columns, set id and member id. Duplicate rows are ignored.

    Returns:
        (item, other, n_shared, similarity), with `item` < `other`.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"The threshold must be above 0 and at most 1: {threshold}")
    # Use integer arithmetic so that floating-point error cannot drop a pair exactly at the threshold.
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )

    members = materialize(
        _with_frequency_level(
            materialize(memberships.toDF("item", "member").distinct()), min_size
        )
    )
    profiles = materialize(_build_set_profiles(members, numerator, denominator))

    duplicates = materialize(_find_identical_sets(members, profiles))
    representatives = materialize(profiles.join(duplicates, "item", "anti"))
    representative_map = duplicates.select("leader", "item").union(
        representatives.select("item", "item")
    )

    between_groups = (
        _find_candidate_pairs(members, representatives, numerator, denominator)
        .join(members, "item")
        .join(members.selectExpr("item AS other", "member"), ["other", "member"])
        .groupBy("item", "other", "sizes")
        .agg(F.count("*").alias("n_shared"))
        .filter(f"n_shared * {denominator} >= (sizes - n_shared) * {numerator}")
        .selectExpr(
            "item AS a",
            "other AS b",
            "n_shared",
            "n_shared / (sizes - n_shared) AS similarity",
        )
    )
    within_groups = duplicates.selectExpr(
        "leader AS a", "leader AS b", "size", "1D"
    ).distinct()
    pairs = expand_pairs(
        materialize(between_groups.union(within_groups)), representative_map
    )
    return pairs.toDF("item", "other", "n_shared", "similarity")


def _find_identical_sets(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return (leader, item, size) for each duplicate of a `leader`, the lowest-id set with its checksum.

    Checksums can collide, so each match is verified by counting the shared members.
    """
    key_cols = ["checksum", "size", *_SIGNATURE_COLUMNS]
    candidates = skew_join(
        profiles,
        profiles.groupBy(*key_cols).agg(F.min("item").alias("leader")),
        key_cols,
    )
    return (
        members.join(candidates.filter("item != leader"), "item")
        .join(members.selectExpr("item AS leader", "member"), ["leader", "member"])
        .groupBy("leader", "item", "size")
        .count()
        .filter("count = size")
        .drop("count")
    )


def _with_frequency_level(members: DataFrame, min_size: int) -> DataFrame:
    """Drop sets smaller than `min_size` and add `level`, each member's log-scale frequency bucket."""
    eligible_sets = (
        members.groupBy("item").count().filter(F.col("count") >= min_size).drop("count")
    )
    level = F.floor(F.log2(F.count("*")) * _LEVELS_PER_DOUBLING)
    levels = members.groupBy("member").agg(level.alias("level"))
    return skew_join(skew_join(members, eligible_sets, "item"), levels, "member")


def _build_set_profiles(
    members: DataFrame, numerator: int, denominator: int
) -> DataFrame:
    """Compute each set's `size`, `checksum`, bit signature and the highest level in each prefix.

    At threshold t, a set shares at least a fraction t of its members with any similar set, and
    2t / (1 + t) with one of equal or greater size. `long_prefix` and `short_prefix`, respectively,
    are long enough to include the rarest shared member. Members are pre-aggregated by level, which
    limits the window to a few hundred rows per set.
    """
    bit_index = f"pmod(hash(member), {64 * len(_SIGNATURE_COLUMNS)})"
    bitmask = f"shiftleft(1L, {bit_index} % 64)"
    digest_exprs = {
        c: f"if({bit_index} DIV 64 = {i}, {bitmask}, 0)"
        for i, c in enumerate(_SIGNATURE_COLUMNS)
    }
    digest_exprs["checksum"] = "xxhash64(member)"
    level_desc_window = Window.partitionBy("item").orderBy(F.desc("level"))

    def max_prefix_level(overlap_numerator: int, overlap_denominator: int) -> Column:
        return F.expr(
            f"max(level) FILTER (WHERE n_from_here * {overlap_denominator} >= size * {overlap_numerator})"
        )

    return (
        members.groupBy("item", "level")
        .agg(
            F.count("*").alias("n"),
            *(
                F.expr(f"bit_xor({expr}) AS {name}")
                for name, expr in digest_exprs.items()
            ),
        )
        .select(
            "*",
            F.sum("n").over(level_desc_window).alias("n_from_here"),
            F.sum("n").over(Window.partitionBy("item")).alias("size"),
        )
        .groupBy("item", "size")
        .agg(
            max_prefix_level(numerator, denominator).alias("long_prefix"),
            max_prefix_level(2 * numerator, denominator + numerator).alias(
                "short_prefix"
            ),
            *(F.bit_xor(name).alias(name) for name in digest_exprs),
        )
    )


def _find_candidate_pairs(
    members: DataFrame, profiles: DataFrame, numerator: int, denominator: int
) -> DataFrame:
    """Return (item, other, sizes) for pairs that pass the prefix, size and signature filters.

    The Hamming distance between two signatures is a lower bound on the size of the sets' symmetric
    difference. Level 0 is skipped because its members occur in only one set.
    """
    prefixes = materialize(
        members.join(profiles, "item").filter("level BETWEEN 1 AND long_prefix")
    )
    smaller = prefixes.filter("level <= short_prefix").select(
        "member", "item", "size", *_SIGNATURE_COLUMNS
    )
    larger = prefixes.selectExpr(
        "member",
        "item AS other",
        *(f"{c} AS other_{c}" for c in ["size", *_SIGNATURE_COLUMNS]),
    )
    hamming_distance = " + ".join(
        f"bit_count({c} ^ other_{c})" for c in _SIGNATURE_COLUMNS
    )
    min_symmetric_diff = f"greatest(other_size - size, {hamming_distance})"
    return (
        tiled_join(smaller, larger, "member")
        .filter("size < other_size OR size = other_size AND item < other")
        .filter(
            f"{min_symmetric_diff} * {denominator + numerator} <= (size + other_size) * {denominator - numerator}"
        )
        .selectExpr("item", "other", "size + other_size AS sizes")
        .distinct()
    )


def find_single_edit_pairs(texts: DataFrame) -> DataFrame:
    """Find the unique pairs of `text` values at edit distance 1 (insertion, deletion or substitution).

    Each text generates patterns by replacing each code point with a wildcard and by inserting a
    wildcard at each gap. Texts that share a pattern differ only at the wildcard, so joining on the
    pattern yields only true matches, with at most one text per pattern and character of the alphabet.

    Returns:
        (text, other)
    """
    distinct_texts = texts.select("text").distinct()
    indexed_texts = materialize(
        distinct_texts.selectExpr(
            "monotonically_increasing_id() AS ref", "text", "char_length(text) AS n"
        )
    )
    patterns = materialize(_build_wildcard_patterns(indexed_texts))
    other_patterns = patterns.selectExpr(
        "pattern", "ref AS other_ref", "is_gap AS is_shorter"
    )
    return (
        patterns.filter("NOT is_gap")
        .join(other_patterns, "pattern")
        .filter("is_shorter OR ref < other_ref")
        .groupBy("ref", "other_ref", "is_shorter")
        .agg(F.min("at").alias("at"))
        .join(indexed_texts, "ref")
        .join(
            indexed_texts.selectExpr("ref AS other_ref", "text AS other"), "other_ref"
        )
        # Filter out false positives caused by hash collisions.
        .filter(
            "overlay(text, '', at + 1, 1) = if(is_shorter, other, overlay(other, '', at + 1, 1))"
        )
        .select("text", "other")
    )


def _build_wildcard_patterns(texts: DataFrame) -> DataFrame:
    """Return (ref, at, pattern, is_gap), where `pattern` hashes the prefix and suffix around a wildcard.

    Both use cumulative hashes of code points, indexed from the start for the prefix and from the end
    for the suffix. This keeps the cost linear rather than quadratic in the text length.
    """
    prefix_window = (
        Window.partitionBy("ref")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Append a sentinel character to cover insertion at the end of the text.
    chars = texts.selectExpr(
        "ref", "n", "posexplode(split(text || '$', '')) AS (at, letter)"
    )
    chars = chars.selectExpr(
        "*", "xxhash64(at, letter) AS head", "xxhash64(at - n, letter) AS tail"
    )
    prefix_hash = F.zeroifnull(F.bit_xor("head").over(prefix_window))
    preceding_tail_hash = F.zeroifnull(F.bit_xor("tail").over(prefix_window))
    suffix_hash = (
        F.bit_xor("tail")
        .over(Window.partitionBy("ref"))
        .bitwiseXOR(preceding_tail_hash)
    )
    insert_hash = "xxhash64(before, after)"
    replace_hash = "xxhash64(before, after ^ tail)"
    return (
        chars.withColumns({"before": prefix_hash, "after": suffix_hash})
        .selectExpr(
            "ref",
            "at",
            "n",
            f"stack(2, {insert_hash}, true, {replace_hash}, false) AS (pattern, is_gap)",
        )
        .filter("is_gap OR at < n")
        .drop("n")
    )
