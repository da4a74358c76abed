"""Utilities for processing Arrow batches of text within a task, a few megabytes at a time."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty strings are bounded too.
ROW_BYTES = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Patterns matching the bytes allowed in a word. Both include all non-ASCII characters.
NON_SPACE = rb"[^\x20\x09-\x0D]"
ALPHANUMERIC = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices, each with at most `max_bytes` of text excluding its first row."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    start_rows = np.flatnonzero(np.diff(end_offsets // max_bytes, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*start_rows.tolist(), len(texts)]))


def map_texts(
    text: Column | str,
    make_transform: Callable[[], Callable],
    result_type: DataType | str,
) -> Column:
    """Compute one value per text. `make_transform()` runs once per task and returns a vectorized function."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            yield from (
                transform(texts[row_slice]) for row_slice in slice_by_bytes(texts)
            )

    _set_default_batch_bytes(SparkSession.active())
    return F.arrow_udf(apply, result_type)(F.make_valid_utf8(text))


def map_batches(df: DataFrame, function: Callable, schema: pa.Schema) -> DataFrame:
    """Apply `function` to the Arrow batches of each partition, producing batches with `schema`."""
    _set_default_batch_bytes(df.sparkSession)
    return df.mapInArrow(function, from_arrow_schema(schema))


def cache_per_worker[T, R](
    spark: SparkSession, build: Callable[[T], R], data: T
) -> Callable[[], R]:
    """Broadcast `data` and return a function that lazily computes `build(data)` on each worker.

    The result is cached in the worker's copy of the broadcast variable. Later tasks on that worker
    reuse its warm caches, which are freed when the worker runs a job that does not need them.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> R:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_build


def _set_default_batch_bytes(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, as a task holds several off-heap copies."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 8 * SLICE_BYTES)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 1024):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 1024).columns)
            )


def rows_to_batches(rows: Iterable, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, 512):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of `data` between consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. Text i consists of the words `terms[ids[bounds[i] : bounds[i + 1]]]`."""

    terms: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def mapped(
        self, map_term: Callable[[bytes], int], dtype: type = np.int64
    ) -> np.ndarray:
        """Map every word to a number, calling `map_term` once per distinct term."""
        return np.fromiter(
            map(map_term, self.terms.to_numpy(zero_copy_only=False)), dtype
        )[self.ids]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


def split_words(texts: pa.Array, byte_pattern: bytes) -> TokenizedTexts:
    """Lowercase A to Z, then tokenize each text into maximal runs of bytes matching `byte_pattern`."""
    data, offsets = flatten_to_bytes(texts)
    lowercased = data.tobytes().lower()
    lookup_table = np.zeros(256, bool)
    lookup_table[list(b"".join(re.findall(byte_pattern, bytes(range(256)))))] = True
    in_word = np.frombuffer(lowercased.translate(lookup_table.tobytes()), bool)
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_start[text_starts] = in_word[text_starts]

    word_bytes = np.frombuffer(lowercased, np.uint8)[in_word]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_start), offsets),
    )
