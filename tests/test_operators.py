"""Test the matching, row numbering, ranking, join and batching operators."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_multiset, make_df, collect_rows
from trackloom.operators import joins, matching
from trackloom.operators.batching import split_by_range, split_unordered
from trackloom.operators.frames import upsert
from trackloom.operators.matching import (
    deduplicate_new_keys,
    find_duplicate_rows,
    lookup_min_by_key,
    find_matching_rows,
    prefilter_by_keys,
)
from trackloom.operators.numbering import number_rows
from trackloom.operators.parallel import run_concurrently
from trackloom.operators.ranking import top_n, top_n_per_group

NAME_ID_SCHEMA = "name string, id bigint"
NAME_SEQ_SCHEMA = "name string, seq bigint"


@pytest.mark.parametrize("limit", [0, 1000], ids=["shuffled", "broadcast"])
def test_lookup_returns_min_id_across_name_variants(spark, monkeypatch, limit):
    monkeypatch.setattr(matching, "BROADCAST_KEY_BYTES", limit)
    existing_df = make_df(
        spark,
        NAME_ID_SCHEMA,
        [("Ada", 7), ("ADA", 3), ("Ada", 9), ("Bo", 4), ("Dee", 5), (None, 1)],
    )
    incoming_df = make_df(
        spark,
        NAME_SEQ_SCHEMA,
        [("Ada", 1), ("adá", 2), ("adá", 3), ("Cy", 4), (None, 5)],
    )
    assert collect_multiset(
        lookup_min_by_key(incoming_df, existing_df, ["name"], "id")
    ) == Counter([("Ada", 3), ("adá", 3)])
    prefiltered_df = prefilter_by_keys(existing_df, incoming_df, ["name"])
    assert prefiltered_df.count() == (3 if limit else 6)
    assert collect_rows(
        deduplicate_new_keys(incoming_df.dropna(), ["name"], ["seq"], prefiltered_df)
    ) == [("Cy", 4)]


def test_lookup_avoids_quadratic_join_on_name_variants(spark):
    name_expr = " || ".join(f"if(getbit(id, {i}) = 1, 'a', 'A')" for i in range(17))
    variants_df = spark.range(100_000).selectExpr(f"{name_expr} AS name", "id")
    assert collect_multiset(
        lookup_min_by_key(variants_df, variants_df.union(variants_df), ["name"], "id"),
        "id",
    ) == {0: 100_000}


def test_find_duplicate_rows_maps_to_first_id_and_ignores_null_keys(spark):
    df = make_df(
        spark,
        NAME_ID_SCHEMA,
        [("Ada", 7), ("ADA", 3), ("Ada", 9), ("Bo", 4), (None, 1), (None, 2)],
    )
    assert collect_multiset(
        find_duplicate_rows(df, ["name"], [], "id"), "id", "first_id"
    ) == Counter([(7, 3), (9, 3)])


def test_find_matching_rows_returns_each_match_once(spark):
    existing_df = make_df(
        spark, NAME_ID_SCHEMA, [("Ada", 7), ("ADA", 3), ("Bo", 4), (None, 1)]
    )
    keys_df = make_df(spark, NAME_SEQ_SCHEMA, [("adá", 5), ("ada", 2), (None, 1)])
    matched_df = find_matching_rows(existing_df, keys_df, ["name"], "seq")
    assert collect_multiset(matched_df, "name", "id", "seq") == Counter(
        [("Ada", 7, 2), ("ADA", 3, 2)]
    )


def test_deduplication_keeps_earliest_row_and_excludes_existing_keys(spark):
    incoming_df = make_df(
        spark, NAME_SEQ_SCHEMA, [("ada", 9), ("ADA", 2), ("bo", 1), ("cy", 3)]
    ).repartition(3)
    existing_df = make_df(spark, NAME_ID_SCHEMA, [("Bó", 1), (None, 2)])
    assert collect_multiset(
        deduplicate_new_keys(incoming_df, ["name"], ["seq"], existing_df)
    ) == Counter([("ADA", 2), ("cy", 3)])


def test_row_numbers_are_consecutive_across_range_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    values = random.Random(1).sample(range(-(2**50), 2**50), 500)
    numbered = number_rows(
        make_df(spark, "v bigint", zip(values)).repartition(3), ["v"], "n", after=2**40
    )
    assert dict(collect_rows(numbered.rows)) == {
        v: n for n, v in enumerate(sorted(values), 2**40 + 1)
    }
    assert numbered.last == 2**40 + 500


def test_number_rows_preserves_offset_on_empty_input(spark):
    numbered = number_rows(make_df(spark, "v bigint", []), ["v"], "n", after=5)
    assert (numbered.rows.count(), numbered.last) == (0, 5)


def test_top_n_limits_results_to_n_rows(spark):
    df = make_df(spark, NAME_SEQ_SCHEMA, [("a", 1), ("a", 3), ("a", 2), ("b", 4)])
    order_by = [F.desc("seq")]
    assert collect_rows(top_n(df, order_by, 2)) == [("b", 4, 1), ("a", 3, 2)]
    assert collect_rows(top_n(df, order_by, 0)) == []
    assert set(collect_rows(top_n_per_group(df, "name", order_by, 2))) == {
        ("a", 3, 1),
        ("a", 2, 2),
        ("b", 4, 1),
    }
    with pytest.raises(ValueError, match="negative"):
        top_n(df, order_by, -1)


def test_tiled_join_matches_inner_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    left = [(0 if i < 30 else i % 5, i) for i in range(40)] + [(None, 99)]
    left += [(8, i) for i in range(10)]
    right = [(0 if i < 10 else i % 7, i) for i in range(20)] + [(None, 99)]
    joined_df = joins.tiled_join(
        make_df(spark, "k bigint, a bigint", left),
        make_df(spark, "k bigint, b bigint", right),
        "k",
    )
    expected = Counter(
        (left_key, a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key == right_key and left_key is not None
    )
    assert collect_multiset(joined_df, "k", "a", "b") == expected


def test_group_pairs_expand_to_distinct_member_pairs(spark):
    members_df = make_df(
        spark, NAME_ID_SCHEMA, [("x", 5), ("x", 1), ("x", 3), ("y", 2), ("z", 9)]
    )
    expanded_df = joins.expand_pairs(
        make_df(spark, "a string, b string", [("x", "x"), ("y", "x")]), members_df
    )
    assert sorted(collect_rows(expanded_df)) == [
        (1, 2),
        (1, 3),
        (1, 5),
        (2, 3),
        (2, 5),
        (3, 5),
    ]


def test_upsert_uses_null_safe_key_matching(spark):
    target_df = make_df(spark, NAME_ID_SCHEMA, [("a", 1), ("b", 1), (None, 1)])
    updates_df = make_df(spark, NAME_ID_SCHEMA, [("b", 2), ("c", 2), (None, 2)])
    assert collect_multiset(upsert(target_df, updates_df, ["name"])) == Counter(
        [("a", 1), ("b", 2), ("c", 2), (None, 2)]
    )


@pytest.mark.parametrize("size", [0, 1, 30])
def test_batches_contain_each_row_exactly_once(spark, size):
    df = make_df(spark, "seq bigint", zip(range(size)))
    ordered_seqs = [
        seq
        for batch in split_by_range(df, "seq", 3)
        for seq in sorted(collect_rows(batch))
    ]
    unordered_seqs = [
        seq for batch in split_unordered(df, 3) for seq in collect_rows(batch)
    ]
    assert ordered_seqs == sorted(unordered_seqs) == list(range(size))


def test_run_concurrently_preserves_order_and_propagates_job_group_and_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            lambda: 1, lambda: sc.getLocalProperty("spark.jobGroup.id")
        ) == [1, "nightly"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1, lambda: 1 / 0)
