"""A positional inverted index for phrase and proximity search over a corpus.

The index has one row per (segment, term). A segment holds a few megabytes of whole documents with
consecutive word positions, so posting lists stay short even for frequent terms and each segment
can be searched independently. The row with the empty term stores the segment's document metadata.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trackloom.llm.batches import (
    ALPHANUMERIC,
    ROW_BYTES,
    TokenizedTexts,
    to_binary_array,
    flatten_to_bytes,
    map_batches,
    slice_by_bytes,
    split_words,
)
from trackloom.llm.tables import document_key, keeps_only_result
from trackloom.operators.frames import union_all
from trackloom.sources.scratch import materialize

_NO_WORD = -1
_CANDIDATE_BATCH_SIZE = 1 << 19
_MAX_POSITION = (1 << 32) - 1

_DOCUMENT_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "text_hash", "n_words"], pa.int64())
)
_POSTINGS_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "positions": pa.binary(),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)


@keeps_only_result
def build_index(docs: DataFrame, segment_bytes: int = 12 << 20) -> DataFrame:
    """Build an inverted index of all words in `text` without a shuffle. Save the result to reuse it.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each
    row is indexed as a separate document, regardless of its `doc_id`. A null text has no words.
    """

    def build_postings(batches):
        segments = (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], segment_bytes)
        )
        for segment_id, segment in enumerate(
            segments, TaskContext.get().partitionId() << 32
        ):
            words = split_words(segment["text"], ALPHANUMERIC)
            positions = np.sort(
                words.ids.astype(np.int64) << 32 | np.arange(len(words.ids))
            ).astype("<u4")
            offsets = np.append([0, 0], np.cumsum(np.bincount(words.ids)))
            doc_columns = [
                *segment["document"].flatten(),
                pa.array(np.diff(words.bounds)),
            ]
            documents = pa.StructArray.from_arrays(
                doc_columns, fields=list(_DOCUMENT_TYPE)
            )
            columns = [
                np.full(len(words.terms) + 1, segment_id),
                pa.concat_arrays([pa.array([b""]), words.terms.cast(pa.binary())]),
                to_binary_array(positions, offsets).cast(pa.binary()),
                pa.ListArray.from_arrays(
                    np.append(0, np.full(len(words.terms) + 1, len(segment))), documents
                ),
            ]
            yield pa.record_batch(columns, schema=_POSTINGS_SCHEMA)

    texts = docs.select(document_key().alias("document"), F.col("text").cast("string"))
    return map_batches(texts, build_postings, _POSTINGS_SCHEMA)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return (segment, number, doc_id, text_hash, n_words) per document, keyed by (segment, number)."""
    documents = index.select(
        "segment", F.posexplode("documents").alias("number", "document")
    )
    return documents.select("segment", "number", "document.*")


def find_passages(
    index: DataFrame,
    items: DataFrame,
    window: int = 13,
    slop: int = 0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return (segment, number, doc_id, item_id, start, end) for passages matching the items' windows.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. Items
    without words match nothing. `start` and `end` are zero-based word offsets in the document, with
    `end` exclusive. Overlapping matches for the same item are usually merged into one passage.

    Args:
        items: Search queries, with `item_id` and `text` columns.
        slop: Maximum total number of extra words allowed between the words of a window.
        block_bytes: Approximate size of each block of items. Blocks are broadcast one at a time.
    """
    items = (
        items.select("item_id", F.col("text").cast("string"))
        .where("text != ''")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return union_all(
        _search(index, items.where(block_id == i).toArrow(), window, slop)
        for i in range(n_blocks)
    )


def _search(
    index: DataFrame, items: pa.Table, window_size: int, slop: int
) -> DataFrame:
    spark = index.sparkSession
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    terms = words.terms.to_pylist()
    vocabulary = {term: term_id for term_id, term in enumerate(terms)}
    query_broadcast = spark.sparkContext.broadcast(
        (vocabulary, _build_windows(words, window_size), items["item_id"])
    )
    schema = pa.schema(
        dict.fromkeys(
            ["segment", "number", "doc_id", "item_id", "start", "end"], pa.int64()
        )
    )
    schema = schema.set(3, pa.field("item_id", items["item_id"].type))

    def search_segment(segment: pa.Table) -> pa.Table:
        term_to_id, windows, item_ids = query_broadcast.value
        term_ids = np.array(
            [term_to_id.get(term, _NO_WORD) for term in segment["term"].to_pylist()]
        )
        metadata_row, *posting_rows = term_ids.argsort()
        doc_ids, _, doc_lengths = segment["documents"][metadata_row].values.flatten()
        doc_offsets = np.append(0, np.cumsum(doc_lengths.to_numpy()))
        posting_rows = np.array(posting_rows, np.int64)
        postings = _Postings(
            term_ids[posting_rows],
            segment["positions"].take(posting_rows).combine_chunks(),
            len(term_to_id),
        )
        matches = [schema.empty_table()]
        for window_idx, start, end in postings.occurrences(windows[:, 1:], slop):
            in_doc = end <= doc_offsets[np.searchsorted(doc_offsets, start, "right")]
            item_idx, start, end = _merge_overlapping_spans(
                windows[window_idx[in_doc], 0], start[in_doc], end[in_doc]
            )
            doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
            columns = [
                np.full(len(item_idx), segment["segment"][0].as_py()),
                doc_idx,
                doc_ids.take(doc_idx),
            ]
            columns += [
                item_ids.take(item_idx),
                start - doc_offsets[doc_idx],
                end - doc_offsets[doc_idx],
            ]
            matches.append(pa.table(columns, schema=schema))
        return pa.concat_tables(matches)

    query_terms = spark.createDataFrame(pa.table({"term": [b"", *terms]}))
    query_postings = index.join(F.broadcast(query_terms), "term", "semi")
    passages = materialize(
        query_postings.groupBy("segment").applyInArrow(
            search_segment, from_arrow_schema(schema)
        )
    )
    query_broadcast.unpersist()
    return passages


def _build_windows(words: TokenizedTexts, window_size: int) -> np.ndarray:
    """Return one row per item and distinct window: the item index, then its right-padded term ids."""
    rows = [np.empty((0, window_size + 1), np.int32)]
    for item_idx, (start, end) in enumerate(pairwise(words.bounds)):
        if end > start:
            padded = np.pad(
                words.ids[start:end],
                (0, max(0, window_size + start - end)),
                constant_values=_NO_WORD,
            )
            rows.append(
                np.insert(
                    np.unique(sliding_window_view(padded, window_size), axis=0),
                    0,
                    item_idx,
                    axis=1,
                )
            )
    return np.concatenate(rows)


class _Postings:
    """The posting lists of one segment, stored as a sorted array of packed (term, position) keys."""

    def __init__(
        self, term_ids: np.ndarray, posting_lists: pa.Array, n_terms: int
    ) -> None:
        data, offsets = flatten_to_bytes(posting_lists)
        self._lengths = np.zeros(n_terms + 1, np.int64)
        self._lengths[term_ids] = np.diff(offsets) // 4
        self._keys = np.append(
            np.repeat(term_ids << 32, self._lengths[term_ids]) | data.view("<u4"),
            1 << 62,
        )
        # Treat padding as the most frequent term so that it is checked last.
        self._lengths[_NO_WORD] = _MAX_POSITION

    def occurrences(
        self, windows: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (window index, start, end), probing only positions of each window's rarest term."""
        min_freqs = self._lengths[windows].min(1)
        candidates = np.flatnonzero(min_freqs)
        batch_ids = (
            np.cumsum(min_freqs[candidates]) * (slop + 1) // _CANDIDATE_BATCH_SIZE
        )
        for batch in np.split(candidates, np.flatnonzero(np.diff(batch_ids)) + 1):
            window_idx, start, end = self._intersect(
                windows[batch].astype(np.int64), slop
            )
            yield batch[window_idx], start, end

    def _intersect(self, windows: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        rarest_first = self._lengths[windows].argsort(1)
        anchors = windows[np.arange(len(windows)), rarest_first[:, 0]]
        anchor_freqs = self._lengths[anchors]
        rows = np.repeat(np.arange(len(windows)), anchor_freqs)
        key_offsets = np.searchsorted(self._keys, anchors << 32) - (
            np.cumsum(anchor_freqs) - anchor_freqs
        )
        start = (
            self._keys[np.arange(len(rows)) + key_offsets[rows]] & _MAX_POSITION
        ) - rarest_first[rows, 0]
        rows = rows.repeat(slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        rows, start = rows[start >= 0], start[start >= 0]
        for offsets in rarest_first.T[1:]:
            term_ids = windows[rows, offsets[rows]]
            expected_pos = start + offsets[rows]
            within_slop = (term_ids == _NO_WORD) | (
                self._next(term_ids, expected_pos) <= expected_pos + slop
            )
            rows = rows[within_slop]
            start = start[within_slop]

        end = start + (windows != _NO_WORD).sum(1)[rows]
        if not slop:
            return rows, start, end
        # Each term is within `slop` of its expected position. Also check that they occur in order from `start`.
        cursor = start
        for column in windows.T:
            term_ids = column[rows]
            next_pos = self._next(term_ids, cursor).clip(0, _MAX_POSITION)
            cursor = np.where(term_ids == _NO_WORD, cursor, next_pos + 1)
        is_match = (cursor <= end + slop) & (
            self._next(windows[rows, 0], start) == start
        )
        return rows[is_match], start[is_match], cursor[is_match]

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past the segment if none."""
        return self._keys[np.searchsorted(self._keys, (term_ids << 32) + positions)] - (
            term_ids << 32
        )


def _merge_overlapping_spans(
    item_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge the overlapping spans of each item."""
    order = np.lexsort((start, item_idx))
    item_idx = item_idx[order].astype(np.int64)
    start = start[order]
    end = end[order]
    running_max_end = np.maximum.accumulate(item_idx << 32 | end)
    group_starts = np.flatnonzero(
        (item_idx << 32 | start) >= np.append(0, running_max_end)[:-1]
    )
    return (
        item_idx[group_starts],
        start[group_starts],
        np.maximum.reduceat(end, group_starts),
    )
