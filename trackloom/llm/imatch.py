"""I-Match fingerprinting using only DataFrame operations.

A fingerprint hashes a text's sorted, distinct terms that appear in a lexicon of mid-range document
frequency (Chowdhury et al. 2002). It ignores word order, stop words and rare noise, but is sensitive
to a single changed lexicon term. To compensate, several random subsets of the lexicon are also hashed
(Kolcz, Chowdhury and Alspector 2004), so an edit only affects the subsets containing the edited terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.llm.tables import keeps_only_result
from trackloom.operators.joins import skew_join

# Each subset samples 1 in N terms. Dense subsets detect small edits; sparse ones tolerate large edits.
SUBSET_ODDS = (
    2,
    2,
    4,
    4,
    8,
    8,
    16,
    16,
    *[32] * 4,
    *[64] * 4,
    *[128] * 4,
    *[256] * 4,
    *[512] * 4,
)

_DISTINCT_TERMS = (
    r"array_distinct(regexp_extract_all(lower(text), '[\\p{L}\\p{N}\\p{M}]+', 0))"
)


@keeps_only_result
def build_lexicon(
    docs: DataFrame, min_idf: float = 1.5, max_idf: float = 9.0
) -> DataFrame:
    """Return (term, idf) for the terms within the inclusive IDF bounds.

    Terms are lowercased runs of letters and digits, stored as 64-bit hashes. Null text is treated
    as empty. Regardless of corpus size, the lexicon has at most exp(`max_idf`) times as many terms
    as the average text.

    Args:
        min_idf: Lower bound on `idf`, defined as ln(distinct texts / distinct texts with the term).
            Texts are deduplicated so the terms of a heavily duplicated text do not become stop words.
        max_idf: Upper bound on ln(rows / rows with the term). Duplicates count here, because a term
            that recurs across copies is not random noise.
    """
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    n_rows, n_texts = rows.agg(F.count("*"), F.count_distinct(F.md5("text"))).first()
    text_counts = rows.groupBy("text").agg(F.count("*").alias("copies"))
    words = text_counts.selectExpr(f"explode({_DISTINCT_TERMS}) AS word", "copies")
    terms = words.groupBy(F.xxhash64("word").alias("term")).agg(
        F.log(n_texts / F.count("*")).alias("idf"),
        F.log(n_rows / F.sum("copies")).alias("row_idf"),
    )
    return terms.filter((F.col("idf") >= min_idf) & (F.col("row_idf") <= max_idf)).drop(
        "row_idf"
    )


def compute_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    key: str = "doc_id",
    subset_odds: Sequence[int] = SUBSET_ODDS,
) -> DataFrame:
    """Return (`key`, fingerprint) for each distinct (`key`, `text`) pair. Other columns are ignored.

    A fingerprint is a colon-separated list of hex hashes: one for the full lexicon and one per
    subset, left empty if the text has no terms in that subset. Identical texts have identical
    fingerprints. Texts with no lexicon terms fall back to a full-text hash. Null is treated as empty.

    The lexicon is broadcast if its row count is small enough. In that case only term codes are
    shuffled, and no shuffle is needed if `docs` is already partitioned by `key`.
    """
    texts = docs.select(
        F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text")
    )
    terms = (
        texts.withColumn("whole", F.xxhash64("text"))
        .selectExpr(
            "key", "whole", f"posexplode_outer({_DISTINCT_TERMS}) AS (place, word)"
        )
        .selectExpr(
            "key",
            "whole",
            "coalesce(place, 0) = 0 AS is_first",
            "xxhash64(word) AS term",
        )
    )
    term_codes = lexicon.select("term", F.hash("term").alias("code"))
    joined = skew_join(terms, term_codes, "term", "left", lookup_rows=lexicon.count())
    doc_codes = (
        joined.filter("code IS NOT NULL OR is_first")
        .groupBy("key", "whole")
        .agg(F.sort_array(F.collect_set("code")).alias("codes"))
    )
    subsets = ", ".join(
        f"filter(codes, code -> {_build_subset_predicate(*subset)})"
        for subset in enumerate(subset_odds)
    )
    hashes = F.expr(
        f"transform(array({subsets}), s -> if(size(s) = 0, '', hex(hash(s) & 4294967295)))"
    )
    full_hash = F.expr("hex(if(size(codes) = 0, whole, xxhash64(codes)))")
    return doc_codes.select(
        F.col("key").alias(key),
        F.concat_ws(":", full_hash, hashes).alias("fingerprint"),
    )


def fingerprint_similarity(a: Column | str, b: Column | str) -> Column:
    """Return the fraction of matching hashes (0 to 1), ignoring positions empty in both fingerprints."""
    matches = F.zip_with(
        F.split(a, ":"),
        F.split(b, ":"),
        lambda x, y: F.when((x != "") | (y != ""), x == y),
    )
    return F.array_size(F.filter(matches, lambda is_match: is_match)) / F.array_size(
        F.array_compact(matches)
    )


def _build_subset_predicate(seed: int, odds: int) -> str:
    """Build a SQL predicate that samples 1 in `odds` codes by matching a bit pattern derived from `seed`."""
    if odds.bit_count() != 1:
        raise ValueError(f"The odds of a subset must be a power of two, not {odds}.")
    digests = [blake2b(f"{seed} {bit}".encode()).digest() for bit in range(31)]
    bits = sorted(range(31), key=digests.__getitem__)[: odds.bit_length() - 1]
    mask = sum(1 << bit for bit in bits)
    expected = sum(digests[bit][-1] % 2 << bit for bit in bits)
    return f"(code & {mask}) = {expected}"
