"""Test the license scan against a brute-force comparison of every block with every notice."""

import random
import textwrap
from fractions import Fraction
from itertools import pairwise

import pytest

from tests.builders import collect_rows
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
from trackloom.llm.license_notices import NOTICES
from trackloom.llm.licenses import scan_licenses


def test_sample_license_names_match_sql(spark, data_root):
    expected = run_sql(data_root / "sf0.01", sql.NAMED_LICENSES)
    result = jobs.document_licenses(spark, str(data_root / "sf0.01"))
    assert_same_rows(result.select(expected.column_names).toArrow(), expected)


@pytest.mark.parametrize("containment", ["0.3", "0.8", "1"])
def test_candidate_filters_have_no_false_negatives(spark, containment):
    rng = random.Random(containment)

    def make_noisy_notice() -> str:
        """Return random filler text followed by a notice with words dropped at random."""
        words = [
            word for word in rng.choice(NOTICES).text.split() if rng.random() > 0.08
        ]
        return " ".join([generate_text(rng.random(), rng.randint(0, 40)), *words])

    texts = [
        " ".join(make_noisy_notice() for _ in range(rng.randint(1, 4)))
        for _ in range(150)
    ]
    notice_bigrams = [set(pairwise(plain_words(notice.text))) for notice in NOTICES]
    stride = max(len(plain_words(notice.text)) for notice in NOTICES)
    expected = {
        (doc_id, notice_id, start, float(score))
        for doc_id, words in enumerate(map(plain_words, texts))
        for start in range(0, len(words), stride)
        for notice_id, bigrams in enumerate(notice_bigrams)
        for score in [
            Fraction(
                len(bigrams.intersection(pairwise(words[start : start + 2 * stride]))),
                len(bigrams),
            )
        ]
        if score >= Fraction(containment)
    }
    result = scan_licenses(
        make_documents_df(spark, enumerate(texts)), float(containment)
    )
    assert (
        set(collect_rows(result.selectExpr("doc_id", "inline(matches)").drop("label")))
        == expected
        != set()
    )


def test_handles_wrapped_notices_related_licenses_and_edge_case_rows(spark):
    text_by_label = {notice.label: notice.text for notice in reversed(NOTICES)}
    cases = {
        " * "
        + "\n * ".join(textwrap.wrap(text_by_label["bsd"].upper(), 30)): (
            0,
            None,
            None,
            "",
            "bsd",
            1.0,
        ),
        text_by_label["lgpl"]: (0, None, None, "", "lgpl", 1.0),
        "MIT license, CC BY-NC; mit_License": (
            3,
            0,
            5,
            "cc-by,mit",
            "cc-by,cc-by-nc,mit",
            1.0,
        ),
        "word " * 400_000
        + "Apache License": (1, 400_000, 400_000, "apache", "apache", 1.0),
        **dict.fromkeys(
            [
                "submit license, all rights",
                "reserved for mit",
                "license",
                *EDGE_CASE_TEXTS,
            ]
        ),
    }
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in [*cases, *cases]]),
        "labels",
        "score",
    )
    result = scan_licenses(docs)
    expected = [
        (len(plain_words(text)), *(values or (0, None, None, "", "", 0.0)))
        for text, values in cases.items()
    ]
    columns = [
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    ]
    assert collect_rows(result, *columns) == expected * 2


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    assert collect_rows(
        scan_licenses(make_documents_df(spark, [(1, None)])), "n_words"
    ) == [0]
