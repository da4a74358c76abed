"""Detect and drop training documents that overlap with a benchmark."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackloom.llm.phrase_index import build_index, find_passages, get_indexed_documents
from trackloom.llm.tables import wrap_row, document_key, keeps_only_result, unwrap_row


@keeps_only_result
def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    slop: int = 0,
) -> DataFrame:
    """Return (doc_id, text_hash, n_words, n_hit, item_ids, contaminated) for each row of `docs`.

    A word counts as a hit if it falls in a passage matching a window of a benchmark item (see
    `find_passages`). A document is contaminated if it has any hits and they cover at least
    `min_share` of its words. `item_ids` holds the sorted, distinct IDs of the matched items; items
    with a null ID produce hits but are not listed. Null text has no words. Duplicate rows each get
    the same result, and other columns are ignored.
    """
    index = build_index(docs)
    doc_keys = ["segment", "number"]
    preceding = (
        Window.partitionBy(*doc_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.greatest(
        F.lit(0), F.col("end") - F.greatest("start", F.max("end").over(preceding))
    )
    hits = (
        find_passages(index, benchmark, window, slop)
        .withColumn("new_words", new_words)
        .groupBy(*doc_keys)
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    cutoff = Fraction(min_share).limit_denominator(10**6)
    return (
        get_indexed_documents(index)
        .join(hits, doc_keys, "left")
        .selectExpr(
            "doc_id",
            "text_hash",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            f"coalesce(n_hit * {cutoff.denominator} >= n_words * {cutoff.numerator}, false) AS contaminated",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by `contamination` and return the rest unchanged."""
    contaminated = contamination(docs, benchmark, **options).filter("contaminated")
    contaminated_keys = contaminated.select(
        F.struct("doc_id", "text_hash").alias("document")
    )
    return unwrap_row(
        wrap_row(docs, document=document_key()).join(
            contaminated_keys, "document", "anti"
        )
    )
