"""Test the I-Match lexicon against reference document frequencies, and check fingerprint sensitivity."""

import math
import re
from collections import Counter

import pytest

from tests.builders import make_df, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)
from trackloom.llm import jobs
from trackloom.llm.imatch import (
    build_lexicon,
    compute_fingerprints,
    fingerprint_similarity,
)
from trackloom.operators import joins


def test_sample_texts_with_same_lexicon_terms_share_fingerprint(spark, data_root):
    texts = read_sample_texts(data_root / "sf0.001")
    terms_by_id = {
        doc_id: set(re.findall(r"[^\W_]+", text.lower()))
        for doc_id, text in texts.items()
    }
    terms_by_text = {texts[doc_id]: terms for doc_id, terms in terms_by_id.items()}
    doc_freqs = Counter(term for terms in terms_by_text.values() for term in terms)
    expected_idf = {
        term: idf
        for term, n in doc_freqs.items()
        if 1.5 <= (idf := math.log(len(terms_by_text) / n)) <= 9
    }
    lexicon = build_lexicon(make_documents_df(spark, texts.items()))
    assert sorted(collect_rows(lexicon, "idf")) == pytest.approx(
        sorted(expected_idf.values())
    )

    fingerprints = dict(
        collect_rows(jobs.document_fingerprints(spark, str(data_root / "sf0.001")))
    )
    pairs = {
        (frozenset(terms_by_id[i] & expected_idf.keys()) or texts[i], fingerprints[i])
        for i in texts
    }
    assert (
        len(pairs) == len(dict(pairs)) == len(set(fingerprints.values())) < len(texts)
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10**6], ids=["shuffled", "broadcast"])
def test_similarity_ignores_noise_and_decreases_with_edits(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    corpus = [f"the {generate_text(i // 2, 200)}" for i in range(40)]
    lexicon = build_lexicon(
        make_documents_df(spark, enumerate([*corpus, "typo"])), max_idf=3.5
    )
    words = corpus[0].split()
    other_words = corpus[2].split()
    variants = [
        words,
        ["TYPO!", *map(str.upper, words[:0:-1]), words[5]],
        words[:-4],
        words[:130] + other_words[:70],
        other_words,
    ]
    fingerprints = dict(
        collect_rows(
            compute_fingerprints(
                make_documents_df(spark, enumerate(map(" ".join, variants))), lexicon
            )
        )
    )
    pairs = make_df(
        spark,
        "a string, b string",
        [(fingerprints[0], fingerprints[i]) for i in range(1, 5)],
    )
    noisy, light_edit, heavy_edit, unrelated = collect_rows(
        pairs.select(fingerprint_similarity("a", "b"))
    )
    assert 1 == noisy > light_edit > heavy_edit > unrelated == 0


def test_heavily_duplicated_text_stays_similar_to_its_near_duplicate(spark):
    texts = [generate_text(i, 200) for i in range(39)]
    duplicated = texts[0]
    docs = make_documents_df(
        spark, enumerate([*texts, f"{duplicated} changed", *[duplicated] * 20])
    )
    fingerprints = dict(collect_rows(compute_fingerprints(docs, build_lexicon(docs))))
    pairs = make_df(
        spark,
        "a string, b string",
        [(fingerprints[0], fingerprints[i]) for i in (40, 39, 1)],
    )
    exact, near, unrelated = collect_rows(
        pairs.select(fingerprint_similarity("a", "b"))
    )
    assert 1 == exact > near > 0.5 > unrelated == 0


def test_fingerprints_edge_case_rows(spark, capsys):
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 150_000)]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (5, "x"), (None, "x")]),
        "term",
        "key",
        "fingerprint",
    )
    result = compute_fingerprints(docs, build_lexicon(docs))
    rows = collect_rows(result)
    fingerprints = dict(rows)
    assert (
        len(rows) == len(texts) + 1
        and fingerprints[0] == fingerprints[1]
        and fingerprints[5] == fingerprints[None]
    )
    assert len(set(fingerprints.values())) == len(texts) - 1
    result.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert compute_fingerprints(empty_df, build_lexicon(empty_df)).collect() == []
