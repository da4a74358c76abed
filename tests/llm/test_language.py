"""Test language identification: held-out accuracy, error correction, ambiguity and edge cases."""

import random

import numpy as np
import pytest

from tests.builders import make_df, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from trackloom.llm import jobs
from trackloom.llm.language import (
    build_codewords,
    decode,
    fit_language_model,
    identify_languages,
)
from trackloom.llm.tables import read_table

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages with different alphabets.
LETTERS = {"aa": "abcdefg", "bb": "efghijk", "cc": "klmnoæø"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(i, 60, letters), lang)
        for lang, letters in LETTERS.items()
        for i in range(20)
    ]
    invalid_rows = [(None, "zz"), ("123", "zz"), ("unlabelled", None)]
    return fit_language_model(
        with_conflicting_columns(
            make_df(spark, LABELLED_SCHEMA, rows + rows[:5] + invalid_rows), "label"
        )
    )


def test_accuracy_on_held_out_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    predictions = jobs.document_languages(spark, sf_dir).join(
        read_table(spark, sf_dir, "documents"), "doc_id"
    )
    rows = predictions.filter("held_out").collect()
    assert len(rows) > 200 and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
    assert np.mean([row.ambiguous for row in rows]) <= 0.01


def test_fits_many_languages_from_bounded_sample(spark):
    alphabets = {
        f"l{i}": "".join(random.Random(i).sample("abcdefghijklmnopqrst", 9))
        for i in range(12)
    }
    rows = [
        (generate_text(i, 40, letters), lang)
        for lang, letters in alphabets.items()
        for i in range(60)
    ]
    fitted_model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, rows), texts_per_language=25
    )
    held_out_df = make_df(
        spark,
        LABELLED_SCHEMA,
        [
            (generate_text("new", 40, letters), lang)
            for lang, letters in alphabets.items()
        ],
    )
    assert collect_rows(
        identify_languages(held_out_df, fitted_model), "lang_pred"
    ) == list(alphabets)


@pytest.mark.parametrize(("n_languages", "n_wrong"), [(4, 1), (6, 7), (30, 7)])
def test_decode_corrects_bit_errors(n_languages, n_wrong):
    codewords = build_codewords(n_languages)
    flips = np.random.default_rng(1).permuted(
        np.where(np.indices(codewords.shape)[1] < n_wrong, -1, 1), axis=1
    )
    predicted, _, _ = decode(
        3.0 * codewords * flips,
        codewords,
        np.full(codewords.shape, 1 / codewords.shape[1]),
    )
    assert predicted.tolist() == list(range(n_languages))


def test_predictions_for_edge_case_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 400_000, LETTERS["cc"]),
        *[generate_text("twice", 9, LETTERS["bb"])] * 2,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "score", "lang"
    )
    predictions = identify_languages(docs, model)
    rows = collect_rows(predictions, "lang_pred", "score", "ambiguous")
    assert model.languages == list(LETTERS)
    assert rows[:5] == [("und", 0.0, False)] * 5
    assert all(lang in LETTERS and 0 < score <= 1 for lang, score, _ in rows[5:])
    assert [lang for lang, _, _ in rows[-3:]] == ["cc", "bb", "bb"] and rows[
        -1
    ] == rows[-2]
    assert predictions.columns == [*docs.columns, "lang_pred", "ambiguous"]


def test_evenly_mixed_languages_and_unknown_scripts_are_ambiguous(spark, model):
    mixed_texts = [
        generate_text(1, n, LETTERS["aa"])
        + " "
        + generate_text(2, 1000 - n, LETTERS["cc"])
        for n in range(0, 1001, 10)
    ]
    predictions = identify_languages(
        make_documents_df(spark, enumerate([*mixed_texts, "日本語のテキスト" * 20])),
        model,
    )
    *mixed_flags, unknown_script_flag = collect_rows(predictions, "ambiguous")
    assert (
        unknown_script_flag
        and any(mixed_flags[35:65])
        and not any(mixed_flags[:30] + mixed_flags[-30:])
    )


def test_handles_single_language_missing_model_and_empty_input(spark, model):
    docs = make_documents_df(spark, [(1, "some words")])
    monolingual_model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, [("other words", "en")])
    )
    assert collect_rows(identify_languages(docs, monolingual_model).drop("text")) == [
        (1, "en", 1.0, False)
    ]
    assert fit_language_model(make_df(spark, LABELLED_SCHEMA, [])) is None
    assert collect_rows(identify_languages(docs, None), "lang_pred") == ["und"]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
