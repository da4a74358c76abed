"""Test that each corpus pipeline stage drops or edits its target rows and leaves the rest unchanged."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import make_df, collect_rows
from tests.llm.texts import generate_text, with_conflicting_columns
from trackloom.llm.bpe import tokenizer_path
from trackloom.llm.tables import read_table
from trackloom.sources.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Alphabets for two synthetic languages.
LETTERS = {"aa": "abcdefgh", "bb": "rstuvwxy"}


def make_paragraph(seed: object, n_words: int = 200) -> str:
    return generate_text(seed, n_words, LETTERS["aa"])


@pytest.fixture
def write_tables(spark, tmp_path):
    def write(doc_rows, benchmark_rows) -> str:
        docs = with_conflicting_columns(
            make_df(spark, DOCUMENTS_SCHEMA, doc_rows),
            "score",
            "kept",
            "n_lines_removed",
            "token_ids",
        )
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        make_df(spark, "item_id bigint, text string", benchmark_rows).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write


def test_each_stage_produces_expected_output(spark, write_tables):
    passage = make_paragraph("passage", 60)
    benchmark_text = make_paragraph("item", 30)
    texts = {
        i: make_paragraph(i) if i < 10 else generate_text(i, 200, LETTERS["bb"])
        for i in range(20)
    }
    texts |= {
        None: make_paragraph("no id"),
        20: None,
        21: "1234 !!!",
        22: f"{passage}\n{make_paragraph(22)}",
        23: f"{make_paragraph(23)}\n{passage}",
        24: texts[1],
        25: texts[2] + " abc",
        26: f"{make_paragraph(26)} {benchmark_text}",
        27: f"{make_paragraph(27, 30_000)} {benchmark_text}",
    }
    labels = {i: "aa" if i < 10 else "bb" for i in range(20)}
    rows = [
        (i, text, labels.get(i), None, text and len(text)) for i, text in texts.items()
    ]
    sf_dir = write_tables([*rows, rows[3]], [(1, benchmark_text)])

    docs = source = read_table(spark, sf_dir, "documents")
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20, 21}, {24}, {25}, {26}]
    ):
        docs = materialize(stage(spark, docs, sf_dir))
        texts = {i: text for i, text in texts.items() if i not in dropped_ids}
        if name == "line_dedup":
            texts[23] = make_paragraph(23)
        assert docs.dtypes == source.dtypes
        expected = {(i, text, len(text), "decoy", "decoy") for i, text in texts.items()}
        assert (
            set(
                collect_rows(
                    docs, "doc_id", "text", "n_chars", "score", "n_lines_removed"
                )
            )
            == expected
        )

    reference = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    encoded = collect_rows(
        corpus_pipeline.tokenize(spark, docs, sf_dir), "doc_id", "token_ids"
    )
    assert len(encoded) == len(texts)
    assert dict(encoded) == {i: reference.encode(text).ids for i, text in texts.items()}


def test_empty_corpus_returns_no_rows(spark, write_tables):
    assert corpus_pipeline.run(spark, write_tables([], [])).collect() == []
