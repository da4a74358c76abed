"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.session import TASK_ROWS
from trackloom.sources.scratch import materialize

# A DataFrame with a few numeric columns takes about 30 MB in memory at this row count.
BROADCAST_ROWS = 500_000
TILE_ROWS = 1_000


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join `df`, which may have a hot key, with a `lookup` that was just grouped or joined on `on`.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    straight from a shuffle. A DataFrame already partitioned by the join key is not shuffled, leaving
    the hot key in one task. So `lookup` is first repartitioned by a hash of the key, which, unlike
    round-robin partitioning, is deterministic across task retries.

    If `lookup` is narrow and its row count is known, pass `lookup_rows` to broadcast it instead
    when the count is at most `BROADCAST_ROWS`.
    """
    key = [on] if isinstance(on, str) else on
    can_broadcast = lookup_rows is not None and lookup_rows <= BROADCAST_ROWS
    return df.join(
        F.broadcast(lookup) if can_broadcast else lookup.repartition(F.xxhash64(*key)),
        key,
        how,
    )


def hint_hash_join(lookup: DataFrame, max_rows: int) -> DataFrame:
    """Hint a shuffle hash join for a `lookup` with one row per key, to avoid sorting either side.

    A hash table cannot spill, so the hint applies only if `max_rows`, an upper bound on the row count,
    gives at most `TASK_ROWS` per shuffle partition. Spark can still broadcast a small lookup.
    """
    n_partitions = int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        lookup.hint("shuffle_hash")
        if BROADCAST_ROWS < max_rows <= n_partitions * TASK_ROWS
        else lookup
    )


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many join, salting hot keys to distribute their matches across the cluster.

    Each side of a hot key is hashed into buckets of about `TILE_ROWS` rows, and every pair of
    buckets is joined as a separate tile. Other keys form one tile and are not replicated. Rows must
    be distinct, and `key` must be the only column the two sides share.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    bucket_counts = materialize(
        tagged_keys.groupBy(key)
        .agg(
            F.ceil(F.count_if("is_left") / TILE_ROWS).alias("_n_across"),
            F.ceil(F.count_if(~F.col("is_left")) / TILE_ROWS).alias("_n_down"),
        )
        .filter("_n_across > 1 OR _n_down > 1")
    )
    tile_key = [key, "_across", "_down"]
    # Fix the partition count, because AQE would size partitions by the small join input.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salts(df: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        matched = df.join(bucket_counts, key, "left").filter(
            f"_n{other_salt} IS DISTINCT FROM 0"
        )
        salted = matched.selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce(_n{own_salt}, 1)) AS {own_salt}",
            f"explode(sequence(0, coalesce(_n{other_salt}, 1) - 1)) AS {other_salt}",
        )
        return salted.repartition(n_partitions, *tile_key)

    joined = add_salts(left, "_across", "_down").join(
        add_salts(right, "_down", "_across").hint("merge"), tile_key
    )
    return joined.drop("_across", "_down")


def expand_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group pairs into member pairs, each returned once with the smaller member in `a`.

    This is the last step of a join that was run on one representative per group of duplicates.

    Args:
        pairs: The groups `a` and `b`, and any extra columns. A group may be paired with itself.
        members: Two columns, the group and its member.
    """
    left_expanded = materialize(tiled_join(pairs, members.toDF("a", "_first"), "a"))
    expanded = tiled_join(left_expanded, members.toDF("b", "_second"), "b").filter(
        "a != b OR _first < _second"
    )
    other_columns = [column for column in pairs.columns if column not in ("a", "b")]
    return expanded.selectExpr(
        "least(_first, _second) AS a", "greatest(_first, _second) AS b", *other_columns
    )
