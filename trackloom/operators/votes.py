"""Aggregation of community votes along graph edges, using a single compressed shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_VOTE_COUNTS_SCHEMA = "node bigint, total bigint, votes array<struct<community:bigint,volume:bigint,n:bigint>>"


def count_votes(votes: DataFrame, n_blocks: int) -> DataFrame:
    """Return (node, total, votes) for each node in each block, with the vote count `n` per community.

    Each task pre-aggregates its votes and shuffles one compressed payload per block. Shuffling these
    few small integers as individual rows would take several times as many bytes.

    Args:
        votes: Non-null integer columns block, node, community and volume. Each partition and each
            block must fit in a task's memory.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        counts = table.group_by(table.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        rows = np.column_stack(
            [counts[column].to_numpy() for column in (*table.column_names, "count_all")]
        )
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        blocks, offsets, sizes = np.unique(
            rows[:, 0], return_index=True, return_counts=True
        )
        payloads = []
        for chunk in np.split(rows[:, 1:].copy(), offsets[1:]):
            # Delta-encode the closely spaced node ids and group bytes by significance for better compression.
            chunk[:, 0] = np.diff(chunk[:, 0], prepend=0)
            payloads.append(
                pa.compress(chunk.view(np.uint8).T.tobytes(), "zstd", asbytes=True)
            )
        yield pa.record_batch({"block": blocks, "n_rows": sizes, "packed": payloads})

    def aggregate_block(block: pa.Table) -> pa.Table:
        chunks = []
        for n_rows, payload in zip(
            block["n_rows"].to_pylist(), block["packed"].to_pylist()
        ):
            chunk = np.empty((n_rows, 4), np.int64)
            byte_planes = np.frombuffer(
                pa.decompress(payload, chunk.nbytes, "zstd"), np.uint8
            )
            chunk.view(np.uint8)[:] = byte_planes.reshape(-1, n_rows).T
            chunk[:, 0] = chunk[:, 0].cumsum()
            chunks.append(chunk)
        rows = np.concatenate(chunks)
        node, community, volume, counts = rows[np.lexsort((rows[:, 1], rows[:, 0]))].T
        group_starts = np.flatnonzero(
            np.r_[True, (node[1:] != node[:-1]) | (community[1:] != community[:-1])]
        )
        counts = np.add.reduceat(counts, group_starts)
        nodes, offsets = np.unique(node[group_starts], return_index=True)
        totals = pa.record_batch(
            {
                "community": community[group_starts],
                "volume": volume[group_starts],
                "n": counts,
            }
        )
        vote_lists = pa.ListArray.from_arrays(
            np.r_[offsets, len(counts)], totals.to_struct_array()
        )
        return pa.table(
            {
                "node": nodes,
                "total": np.add.reduceat(counts, offsets),
                "votes": vote_lists,
            }
        )

    bigint_votes = votes.selectExpr(
        *(f"bigint({name})" for name in ("block", "node", "community", "volume"))
    )
    encoded = bigint_votes.mapInArrow(
        encode_partition, "block bigint, n_rows bigint, packed binary"
    )
    # Set the partition count explicitly, or AQE would coalesce partitions based on the compressed size.
    return (
        encoded.repartition(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(aggregate_block, _VOTE_COUNTS_SCHEMA)
    )
