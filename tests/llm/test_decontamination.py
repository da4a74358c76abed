"""Test phrase and proximity search against a brute-force scan, and check the contamination threshold."""

import random
from collections import Counter

import pytest

from tests.builders import make_df, collect_rows
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    plain_words,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from trackloom.llm import jobs, sql
from trackloom.llm.decontamination import contamination, drop_contaminated
from trackloom.llm.phrase_index import build_index, find_passages

ITEMS_SCHEMA = "item_id bigint, text string"


def find_matched_positions(
    doc_words: list, item_words: list, ngram_size: int, slop: int
) -> set[int]:
    matched = set()
    for ngram in (
        item_words[i : i + ngram_size]
        for i in range(max(len(item_words) - ngram_size + 1, bool(item_words)))
    ):
        for start in (i for i, word in enumerate(doc_words) if word == ngram[0]):
            remaining = iter(
                enumerate(doc_words[start : start + len(ngram) + slop], start)
            )
            positions = [
                next((i for i, word in remaining if word == term), None)
                for term in ngram
            ]
            if None not in positions:
                matched.update(range(start, positions[-1] + 1))
    return matched


def test_sample_benchmark_overlap_matches_sql(spark, data_root):
    expected = run_sql(data_root / "sf0.01", sql.BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(
        jobs.benchmark_overlap(spark, str(data_root / "sf0.01")).toArrow(), expected
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_finds_all_matches_with_small_segments_and_blocks(spark, slop):
    rng = random.Random(slop)

    def make_text(max_words: int) -> str:
        return " ".join(
            rng.choices(
                ["a", "B,", "c", "é", "rare"],
                [8, 6, 4, 2, 1],
                k=rng.randint(0, max_words),
            )
        )

    texts = [make_text(40) for _ in range(60)]
    items = [*(make_text(9) for _ in range(12)), "a absent"]
    index = build_index(make_documents_df(spark, enumerate(texts)), segment_bytes=2000)
    passages = find_passages(
        index, make_df(spark, ITEMS_SCHEMA, enumerate(items)), 5, slop, block_bytes=2000
    ).collect()
    expected = {
        (doc_id, item_id, pos)
        for doc_id, doc_words in enumerate(map(plain_words, texts))
        for item_id, item_words in enumerate(map(plain_words, items))
        for pos in find_matched_positions(doc_words, item_words, 5, slop)
    }
    assert {
        (p.doc_id, p.item_id, pos) for p in passages for pos in range(p.start, p.end)
    } == expected


def test_contamination_threshold_and_edge_case_rows(spark):
    item = generate_text("item", 13)
    items = [
        (10, item),
        (9, item),
        (9, item),
        (None, "Nameless one"),
        (1, None),
        (2, "?!"),
        (3, "la " * 20),
    ]
    cases = [
        (1, f"{item.upper()} {generate_text(1, 247)}", 13, (9, 10), True),
        (1, f"{item} {generate_text(1, 248)}", 13, (9, 10), False),
        (2, item.rpartition(" ")[0], 0, (), False),
        (3, item.rpartition(" ")[2], 0, (), False),
        *[(None, "a nameless-one", 2, (), True)] * 2,
        (4, "la " * 700_000, 700_000, (3,), True),
        *((None, text, 0, (), False) for text in EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases]),
        "document",
        "n_hit",
        "segment",
    )
    benchmark = with_conflicting_columns(make_df(spark, ITEMS_SCHEMA, items), "doc_id")
    rows = contamination(docs, benchmark).collect()
    actual = Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in rows
    )
    assert actual == Counter(
        (doc_id, len(plain_words(text)), *rest) for doc_id, text, *rest in cases
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert Counter(collect_rows(clean_docs, "doc_id", "text")) == Counter(
        case[:2] for case in cases if not case[-1]
    )


def test_empty_tables(spark):
    assert (
        contamination(
            make_documents_df(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    docs = make_documents_df(spark, [(1, "a"), (2, None)])
    assert collect_rows(
        contamination(docs, make_df(spark, ITEMS_SCHEMA, [])), "contaminated"
    ) == [False, False]
