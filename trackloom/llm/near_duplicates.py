"""Near-duplicate document detection and removal based on word shingle similarity."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.llm.batches import map_texts
from trackloom.llm.linking import find_spanning_links
from trackloom.llm.minhash import MinHash
from trackloom.llm.tables import (
    wrap_row,
    document_key,
    keeps_only_result,
    unwrap_row,
    get_shuffle_partitions,
)
from trackloom.operators.graphs import connected_components
from trackloom.sources.scratch import materialize


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame, scheme: MinHash | None = None, strip_rows: int = 512
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, n_shingles, component_id, kept) for every row.

    Two texts share an edge if their shingle sets meet the similarity threshold of `scheme`.
    `component_id` is the lowest id in the connected component, and that document is marked `kept`.
    Words are split on ASCII whitespace, with A to Z lowercased.

    Identical shingle sets are deduplicated first. A multi-index Hamming join then clusters signatures
    within the scheme's radius, and candidates in each cluster are verified on their full shingle sets.

    Null texts and texts without words have no shingles and match nothing. Rows with a null id also
    match nothing; they are kept, with a null component. Rows with the same id are treated as one
    document that has the edges of all its texts. Other columns are ignored.

    Args:
        strip_rows: Approximate number of documents on each side of a task's pairwise comparison.
    """
    scheme = scheme or MinHash()
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    sketch = map_texts(
        "text",
        lambda: scheme.sketches,
        "n_shingles long, digest binary, signature binary",
    )
    sketches = materialize(
        texts.select("node", sketch.alias("sketch")).select("node", "sketch.*")
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND node IS NOT NULL")
    deduplicated = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("node").alias("node"), F.first("signature").alias("payload")
        )
    )
    canonical_nodes = deduplicated.selectExpr("digest", "node AS original")
    exact_edges = valid_sketches.join(canonical_nodes, "digest").select(
        "node", "original"
    )

    candidates = texts.filter(r"text RLIKE '\\S'").join(
        _cluster_signatures(deduplicated, scheme, strip_rows), "node"
    )
    members = candidates.selectExpr(
        "component AS grp", "node", "binary(make_valid_utf8(text)) AS payload"
    )
    components = connected_components(
        find_spanning_links(members, scheme.text_metric, strip_rows).union(exact_edges)
    )
    return sketches.join(components, "node", "left").selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(component, node) AS component_id",
        "coalesce(component = node, true) AS kept",
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash | None = None) -> DataFrame:
    """Return the document that `near_duplicate_groups` keeps from each group, with all its columns.

    Rows with identical id and text are deduplicated to a single row.
    """
    groups = near_duplicate_groups(docs, scheme).filter("doc_id IS NOT NULL")
    affected_ids = materialize(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    rows = wrap_row(docs, doc_id=F.col("doc_id"), document=document_key())
    result = rows.join(affected_ids, "doc_id", "anti")
    repeated_ids = affected_ids.filter("kept")
    if not repeated_ids.isEmpty():
        result = result.union(
            rows.join(repeated_ids, "doc_id", "semi").dropDuplicates(["document"])
        )
    return unwrap_row(result)


@keeps_only_result
def _cluster_signatures(
    signatures: DataFrame, scheme: MinHash, strip_rows: int
) -> DataFrame:
    """Return (node, component) for the graph connecting all signatures within the Hamming radius."""

    @F.arrow_udf("array<long>")
    def compute_index_keys(payloads: pa.Array) -> pa.Array:
        return pa.array(
            list(scheme.index_keys(payloads.to_pylist())), pa.list_(pa.int64())
        )

    # Repartition first: signatures explode to one key per position, so a whole file is too large for one task.
    repartitioned = signatures.repartition(
        get_shuffle_partitions(signatures.sparkSession), "node"
    )
    index = repartitioned.select(
        "node", F.explode(compute_index_keys("payload")).alias("grp")
    )
    shared_keys = materialize(
        index.groupBy("grp").count().filter("count > 1").select("grp")
    )
    members = (
        index.join(shared_keys, "grp")
        .join(signatures, "node")
        .select("grp", "node", "payload")
    )
    return connected_components(
        find_spanning_links(members, scheme.signature_metric, strip_rows)
    )
