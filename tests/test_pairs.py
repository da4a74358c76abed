"""Tests for set overlaps and similarity joins, checked against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, permutations, product

import pytest

from tests.builders import collect_multiset, make_df, collect_rows
from trackloom.operators import joins, overlaps, similarity
from trackloom.operators.similarity import find_single_edit_pairs, find_similar_sets


def make_memberships_df(spark, sets: dict[int, set[int]]):
    rows = [(item, member) for item, members in sets.items() for member in members]
    return make_df(spark, "item bigint, member bigint", rows + rows[::7])


@pytest.fixture(params=[0, 2, 5, 70], ids=lambda n: f"{n} hubs")
def sets(request, monkeypatch) -> dict[int, set[int]]:
    """Generate random sets of regular members and hubs (members that appear in most sets)."""
    monkeypatch.setattr(overlaps, "HUB_SETS", 15)
    monkeypatch.setattr(overlaps, "STRIP_SETS", 8)
    monkeypatch.setattr(overlaps, "GROUP_LISTS", 10)
    monkeypatch.setattr(overlaps, "BLOCK_SETS", 6)
    rng = random.Random(request.param)
    hubs = range(2**40, 2**40 + request.param)
    return {
        item: {
            *rng.sample(range(25), rng.randint(0, 9)),
            *(hub for hub in hubs if rng.random() < 0.8),
        }
        for item in range(-5, 45)
    }


@pytest.mark.parametrize("percent", [0, 40])
def test_overlaps_match_brute_force(spark, sets, percent):
    expected = Counter(
        (a, b, len(sets[a]), len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in permutations(sets, 2)
        if len(sets[a] & sets[b]) >= max(3, percent * len(sets[a] | sets[b]) / 100)
    )
    assert expected
    assert (
        collect_multiset(
            overlaps.find_overlaps(make_memberships_df(spark, sets), 3, percent)
        )
        == expected
    )


def test_nearest_sets_match_brute_force(spark, sets):
    expected = Counter()
    for a, members_a in sets.items():
        neighbors = sorted(
            (
                -len(members_a & members_b) / len(members_a | members_b),
                -len(members_a & members_b),
                b,
            )
            for b, members_b in sets.items()
            if a != b and len(members_a & members_b) >= 3
        )
        expected.update(
            (a, rank, b, -n) for rank, (_, n, b) in enumerate(neighbors[:2], start=1)
        )
    nearest_df = overlaps.find_nearest_sets(make_memberships_df(spark, sets), 3, 2)
    assert (
        collect_multiset(nearest_df, "item", "place", "other", "n_shared") == expected
    )


def test_nearest_sets_avoid_quadratic_work_when_users_rate_every_song(spark):
    memberships_df = spark.range(150_000).selectExpr("id DIV 3", "id % 3")
    nearest_df = overlaps.find_nearest_sets(memberships_df, 3, 1)
    assert collect_multiset(nearest_df, "other") == {0: 49_999, 1: 1}


@pytest.mark.parametrize("n_accounts", [20, 100])
def test_hub_users_with_different_songs_generate_only_top_k_candidates(
    spark, monkeypatch, n_accounts
):
    original_fn = overlaps._through_hubs_alone
    pair_counts = []

    def record_pair_counts(sets_df, known_pairs_df, *args):
        hub_pairs_df = original_fn(sets_df, known_pairs_df, *args)
        pair_counts.extend([known_pairs_df.count(), hub_pairs_df.count()])
        return hub_pairs_df

    monkeypatch.setattr(overlaps, "_through_hubs_alone", record_pair_counts)
    ratings_df = spark.range(3_200 * n_accounts).filter("pmod(hash(id), 10) < 7")
    overlaps.find_nearest_sets(
        ratings_df.selectExpr(f"id DIV {n_accounts}", f"id % {n_accounts}"), 3, 5
    )
    assert pair_counts == [0, 5 * 3_200]


def test_identical_sets_exclude_checksum_collisions(spark):
    memberships_df = make_memberships_df(
        spark, {1: {1, 2}, 2: {1, 3}, 3: {1, 2}}
    ).distinct()
    colliding_exprs = [
        f"0 AS {name}" for name in ("checksum", *similarity._SIGNATURE_COLUMNS)
    ]
    profiles_df = spark.range(1, 4).selectExpr(
        "id AS item", "2 AS size", *colliding_exprs
    )
    assert collect_rows(
        similarity._find_identical_sets(memberships_df, profiles_df)
    ) == [(1, 3, 2)]


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_similar_sets_match_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(joins, "TILE_ROWS", 6)
    rng = random.Random(5)
    sets = {-1: set(range(1000, 1010)), -2: set(range(1000, 1007))}
    for cluster in range(15):
        base = rng.sample(range(1, 400), rng.choice([3, 10, 12, 40, 300]))
        for variant in range(5):
            extra = rng.sample(range(1, 400), variant // 2)
            sets[10 * cluster + variant] = {
                0,
                *base[variant // 2 * len(base) // 10 :],
                *extra,
            }
    expected = Counter(
        (a, b, len(sets[a] & sets[b]), jaccard)
        for a, b in combinations(
            sorted(item for item in sets if len(sets[item]) >= 7), 2
        )
        if (jaccard := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    )
    assert (
        collect_multiset(
            find_similar_sets(make_memberships_df(spark, sets), threshold, min_size=7)
        )
        == expected
    )


def test_similar_sets_avoid_quadratic_work_for_members_in_every_set(spark):
    # 100,000 sets with eight shared and two unique members, so every pair has a Jaccard similarity of 2/3.
    memberships_df = spark.range(1_000_000).selectExpr(
        "id DIV 10", "if(id % 10 < 8, -(id % 10), id)"
    )
    assert find_similar_sets(memberships_df, 0.7).isEmpty()


def test_single_edit_pairs_match_brute_force(spark):
    def is_one_edit_apart(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(
            b[:i] + b[i + 1 :] == a for i in range(len(b))
        )

    long_text = "la" * 2000
    texts = ["".join(chars) for n in range(4) for chars in product("a 🎵", repeat=n)]
    texts += [long_text, long_text[:-1] + "o", long_text[1:], long_text[:-2] + "al"]
    pairs = collect_rows(
        find_single_edit_pairs(make_df(spark, "text string", zip(texts + texts)))
    )
    expected = [
        frozenset(pair) for pair in combinations(texts, 2) if is_one_edit_apart(*pair)
    ]
    assert Counter(map(frozenset, pairs)) == Counter(expected)


def test_single_edit_pairs_avoid_quadratic_work_for_long_text(spark):
    text = "".join(random.Random(1).choices("ab", k=200_000))
    typo = text[:150_000] + text[150_001:]
    assert collect_rows(
        find_single_edit_pairs(make_df(spark, "text string", [(text,), (typo,)]))
    ) == [(text, typo)]
