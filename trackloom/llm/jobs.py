"""Jobs that each apply one operator to the text tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.llm import bpe, imatch
from trackloom.llm.chat_layouts import to_json_records, normalize_turns
from trackloom.llm.chat_template import format_conversations
from trackloom.llm.decontamination import contamination
from trackloom.llm.language import fit_language_model, identify_languages
from trackloom.llm.licenses import scan_licenses
from trackloom.llm.minhash import MinHash
from trackloom.llm.near_duplicates import near_duplicate_groups
from trackloom.llm.repeated_lines import remove_repeated_lines
from trackloom.llm.shards import load_byte_level_tokenizer, write_shards
from trackloom.llm.tables import read_table
from trackloom.llm.urls import apply_url_rules
from trackloom.sources.scratch import new_scratch_path


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training to measure accuracy."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text", "lang"
    )
    return identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    ).drop("text", "lang")


def deduplicated_lines(
    spark: SparkSession, data_dir: str, min_chars: int = 20, min_count: int = 5
) -> DataFrame:
    """Remove repeated runs of lines from the documents, keeping the first occurrence."""
    return remove_repeated_lines(
        _read_texts(spark, data_dir), min_chars, min_count=min_count
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests for comparing tokenizer runs."""
    tokenizer_file = bpe.tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return bpe.encode(
        _read_texts(spark, data_dir), tokenizer_file, with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, similarity: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), MinHash(shingle_words, similarity)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint from its mid-frequency terms."""
    docs = _read_texts(spark, data_dir)
    return imatch.compute_fingerprints(docs, imatch.build_lexicon(docs))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with loss mask spans."""
    records = to_json_records(
        read_table(spark, data_dir, "conversations"), "role", "text"
    )
    return format_conversations(normalize_turns(records))


def training_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: str = "epoch-0",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled token ID sequences and return each sequence's location."""
    tokenizer = load_byte_level_tokenizer(
        spark, bpe.tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    shard_dir = out_dir or new_scratch_path(spark, "shards")
    return write_shards(_read_texts(spark, data_dir), tokenizer, shard_dir, key)


def document_licenses(
    spark: SparkSession, data_dir: str, containment: float = 0.8
) -> DataFrame:
    """Detect license names and notices in each document."""
    return scan_licenses(_read_texts(spark, data_dir), containment).drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match the benchmark, and flag documents with at least 5% overlap."""
    return contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the `url_rules` (host, path, verdict) and `blocked_urls` tables."""
    pages, rules, blocklist = (
        read_table(spark, data_dir, t) for t in ("pages", "url_rules", "blocked_urls")
    )
    return apply_url_rules(pages.select("page_id", "url"), rules, blocklist)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
