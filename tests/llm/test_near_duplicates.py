"""Test near-duplicate grouping against an all-pairs comparison, and check the multi-index recall guarantee."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.builders import collect_multiset, make_df, collect_rows
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from trackloom.llm import jobs, sql
from trackloom.llm.linking import Metric, find_spanning_links
from trackloom.llm.minhash import MinHash
from trackloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from trackloom.operators.graphs import connected_components


def brute_force_groups(
    texts: list, shingle_words: int, threshold_pct: int
) -> list[tuple]:
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    shingles, components = list(map(get_shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (i, len(shingles[i]), component, component == i)
        for i, component in enumerate(components)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_numeric_metric(radius: int, comparisons) -> Metric:
    """Build an absolute-difference metric over numeric strings that counts comparisons in an accumulator."""

    def compute_distances(left, right):
        comparisons.add(len(left) * len(right))
        return np.abs(np.subtract.outer(list(map(int, left)), list(map(int, right))))

    return Metric(compute_distances, radius)


@pytest.mark.parametrize(("bits", "chunk_errors"), [(8, 0), (8, 1), (2, 2), (16, 1)])
def test_signatures_within_radius_share_an_index_key(bits, chunk_errors):
    minhash = MinHash(bits=bits, chunk_errors=chunk_errors)
    rng = np.random.default_rng(bits)
    evenly_spaced = np.linspace(0, 127, minhash.radius).astype(int)
    for positions in [
        evenly_spaced,
        *(rng.choice(128, minhash.radius, replace=False) for _ in range(100)),
    ]:
        a = rng.integers(2**bits, size=128).astype(minhash.symbol_type)
        b = a.copy()
        b[positions] ^= 1
        keys = minhash.index_keys([a.tobytes(), b.tobytes()])
        assert minhash.signature_metric.links([a.tobytes()], [b.tobytes()]).all()
        assert (keys[0] == keys[1]).any()


def test_sample_near_duplicate_groups_match_sql(spark, data_root):
    expected = run_sql(data_root / "sf0.01", sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(
        jobs.near_duplicates(spark, str(data_root / "sf0.01")).toArrow(), expected
    )


def test_clusters_and_chains_near_threshold_match_brute_force(spark):
    rng = random.Random(4)
    chain = [generate_text("chain", 120)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    cluster = [
        apply_random_edits(generate_text("crowd", 150), rng.randint(1, 4), rng)
        for _ in range(70)
    ]
    boundary_words = generate_text("edge", 24).split()
    texts = [
        *chain,
        *cluster,
        *cluster[:9],
        " ".join(boundary_words),
        " ".join(boundary_words[:20]),
        " ".join(boundary_words[5:]),
    ]
    rng.shuffle(texts)
    result = near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), strip_rows=8
    )
    assert sorted(collect_rows(result)) == brute_force_groups(texts, 5, 80)


@pytest.mark.parametrize("n_crowds", [1, 3])
def test_dense_clusters_avoid_all_pairs_comparison(spark, n_crowds):
    comparisons = spark.sparkContext.accumulator(0)
    position_expr = f"id % {n_crowds} * 140 + id % 11"
    members = spark.range(20_000).selectExpr(
        "0L AS grp", "id AS node", f"binary(string({position_expr})) AS payload"
    )
    links = collect_rows(
        find_spanning_links(
            members, make_numeric_metric(100, comparisons), strip_rows=100
        )
    )
    assert {a for a, _ in links} == set(range(20_000)) and len(
        {b for _, b in links}
    ) == n_crowds
    assert all(a % n_crowds == b % n_crowds for a, b in links)
    assert comparisons.value < 60_000 * n_crowds


def test_distance_pruning_keeps_links_at_exact_radius(spark):
    rng, rows, expected = random.Random(9), [], {}
    for group in range(30):
        clusters = [
            start + rng.randrange(5)
            for start in rng.sample(range(200), 3)
            for _ in range(20)
        ]
        chain = range(clusters[0], clusters[0] + 100, 16)
        positions = sorted([*clusters, *chain, *rng.sample(range(-100, 400), 12)])
        for previous, position in zip([-1000, *positions], positions):
            node = len(rows)
            expected[node] = expected[node - 1] if position - previous <= 16 else node
            rows.append((group, node, str(position)))
    members = make_df(spark, "grp bigint, node bigint, place string", rows)
    members = members.selectExpr("grp", "node", "binary(place) AS payload")
    links = find_spanning_links(
        members,
        make_numeric_metric(16, spark.sparkContext.accumulator(0)),
        strip_rows=5,
    )
    assert {node: node for node in expected} | dict(
        collect_rows(connected_components(links))
    ) == expected


def test_groups_edge_case_rows(spark):
    long_text = generate_text("long", 300_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "Two  Words",
        "two\nwords",
        "É",
        "é",
        long_text,
        long_text + " more",
    ]
    rows = [*enumerate(texts), (5, "x"), (None, "x")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "node", "component", "kept", "payload"
    )
    expected = [
        *brute_force_groups(texts, 5, 80),
        (5, 1, 5, True),
        (None, 1, None, True),
    ]
    assert collect_multiset(near_duplicate_groups(docs)) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
