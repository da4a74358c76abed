"""Five-stage pipeline from raw documents to token ids. Each stage reads the previous stage's full output.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing `documents.parquet`
and `benchmark.parquet`. All stages except the last preserve the columns of `docs`, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.llm import bpe
from trackloom.llm.decontamination import drop_contaminated
from trackloom.llm.language import UNDETERMINED, fit_language_model, identify_languages
from trackloom.llm.minhash import MinHash
from trackloom.llm.near_duplicates import drop_near_duplicates
from trackloom.llm.repeated_lines import remove_repeated_lines
from trackloom.llm.tables import wrap_row, keeps_only_result, read_table, unwrap_row


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous.

    The model is trained on documents with a `lang` label. Without labels, the ambiguity check is skipped.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(wrap_row(docs, text=F.col("text")), model)
    return unwrap_row(
        predictions.filter((F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous"))
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first. Drop documents this leaves blank and update `n_chars`."""
    other_columns = F.struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    )
    deduplicated = remove_repeated_lines(
        docs.select(other_columns.alias("row"), "doc_id", "text")
    )
    filtered = deduplicated.filter(r"n_lines_removed = 0 OR text RLIKE '\\S'")
    updated = unwrap_row(
        filtered, text=F.col("text"), n_chars=F.length("text").cast("long")
    )
    return updated.select(*(f"`{name}`" for name in docs.columns))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, similarity=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark 13-gram matches cover at least 5% of the words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, token_ids, n_tokens, decoded_sha256), where the digest is of the decoded text."""
    tokenizer_file = bpe.tokenizer_path("word_bpe_49k.json")
    encoded = bpe.encode(
        docs.select("doc_id", "text"), tokenizer_file, with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each result as Parquet to the shared directory."""
    return _run_stages(read_table(spark, sf_dir, "documents"), STAGES, sf_dir)


@keeps_only_result
def _run_stages(docs: DataFrame, stages: list, sf_dir: str) -> DataFrame:
    """Return the last stage's materialized output, releasing the previous stage's once it is written."""
    *upstream, (_, stage) = stages
    return stage(
        docs.sparkSession,
        _run_stages(docs, upstream, sf_dir) if upstream else docs,
        sf_dir,
    )
