"""b-bit MinHash signatures of word shingles, with multi-index hashing for Hamming distance search.

By the pigeonhole principle, two signatures that differ in at most `radius` positions have a chunk
with at most `chunk_errors` mismatches (Norouzi, Punjani and Fleet 2012). An index key is generated
for every way to mask that many positions in each chunk, so such signatures always share a key.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from trackloom.llm.batches import NON_SPACE, split_words
from trackloom.llm.linking import Metric

_SHINGLE_BATCH_SIZE = 2048


class MinHash:
    """MinHash configuration, signatures and distance metrics for near-duplicate detection.

    Args:
        shingle_words: Number of words per shingle. A shorter text yields a single shingle.
        similarity: Minimum Jaccard similarity for two texts to match.
        n_hashes, bits: Signature length, and the number of bits (up to 16) kept per minimum hash.
        chunk_errors: Mismatches allowed per chunk. Higher values produce more keys, but each key
            is more selective.
        miss_rate: False negative rate used to derive the radius: the probability that two texts at
            exactly `similarity` fall outside it. The rate drops sharply for more similar texts.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        similarity: float = 0.8,
        n_hashes: int = 128,
        bits: int = 8,
        chunk_errors: int = 1,
        miss_rate: float = 1e-5,
    ) -> None:
        if not (shingle_words > 0 and 0 < similarity <= 1 and 0 < bits <= 16):
            raise ValueError(
                "Shingles need a word, similarity lies in (0, 1] and bits in 1..16."
            )
        self.shingle_words = shingle_words
        self.similarity = Fraction(str(similarity))
        self.bits = bits
        self.radius = _binomial_bound(
            n_hashes, (1 - similarity) * (1 - 0.5**bits), miss_rate
        )
        self.symbol_type = np.uint8 if bits <= 8 else np.uint16
        chunks = np.array_split(
            np.arange(n_hashes), self.radius // (chunk_errors + 1) + 1
        )
        self._key_places = [
            list(positions)
            for chunk in chunks
            for positions in combinations(chunk, max(len(chunk) - chunk_errors, 0))
        ]
        self._factors = np.array(
            [xxh3_64_intdigest(b"%d" % i) | 1 for i in range(n_hashes)], np.uint64
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        words = split_words(texts, NON_SPACE)
        word_hashes = words.mapped(xxh3_64_intdigest, np.uint64)
        shingle_sets = []
        for start, end in pairwise(words.bounds.tolist()):
            shingles = word_hashes[start:end]
            for offset in range(start + 1, min(start + self.shingle_words, end)):
                shingles = (
                    shingles[:-1] * np.uint64(0x9E3779B97F4A7C15)
                    + word_hashes[offset:end]
                )
            shingles = np.sort(shingles)
            shingle_sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return shingle_sets

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Compute each text's distinct shingle count, 128-bit shingle set digest and signature."""
        shingle_sets = self.shingle_sets(texts)
        factors = self._factors.astype(np.uint32)[:, None]
        min_hashes = np.full((len(shingle_sets), len(factors)), 0xFFFFFFFF, np.uint32)
        for row_mins, shingles in zip(min_hashes, shingle_sets):
            values = (shingles >> 32).astype(np.uint32)
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row_mins,
                    (factors * values[start : start + _SHINGLE_BATCH_SIZE]).min(1),
                    out=row_mins,
                )
        signatures = (min_hashes * np.uint32(0x9E3779B1) >> 32 - self.bits).astype(
            self.symbol_type
        )
        columns = {
            "n_shingles": list(map(len, shingle_sets)),
            "digest": [
                xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "signature": [signature.tobytes() for signature in signatures],
        }
        return pa.record_batch(columns).to_struct_array()

    def index_keys(self, signatures: list[bytes]) -> np.ndarray:
        """Return one row of 64-bit index keys per signature."""
        terms = (
            self._symbols(signatures).T.astype(np.uint64, order="C") + 1
        ) * self._factors[:, None]
        return np.column_stack(
            [terms[positions].sum(0) for positions in self._key_places]
        ).view(np.int64)

    @property
    def signature_metric(self) -> Metric:
        """Hamming metric that matches signatures differing in at most `radius` positions."""
        return Metric(self._hamming_distances, self.radius)

    @property
    def text_metric(self) -> Metric:
        """Jaccard metric that matches texts whose full shingle sets meet the `similarity` threshold.

        The distances and the radius are each computed as a single ratio of integers, so a pair
        exactly at the threshold rounds to the same float as the radius.
        """
        return Metric(self._jaccard_distances, float(1 - self.similarity))

    def _hamming_distances(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        a, b = self._symbols(left), self._symbols(right)
        distances = [
            (a[start : start + 16, None] != b).sum(2, dtype=np.uint16)
            for start in range(0, len(a), 16)
        ]
        return np.concatenate(distances)

    def _jaccard_distances(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        shingle_sets = self.shingle_sets(
            pa.array(left if left is right else left + right, pa.large_binary())
        )
        sizes = np.array(list(map(len, shingle_sets)))
        shingles = np.concatenate(shingle_sets)
        order = shingles.argsort()
        counts = np.unique(shingles, return_counts=True)[1]
        # Only shingles in multiple texts affect intersections. They form the columns of an incidence matrix.
        rows = np.repeat(np.arange(len(shingle_sets)), sizes)[order][
            np.repeat(counts > 1, counts)
        ]
        counts = counts[counts > 1]
        columns = np.repeat(np.arange(len(counts)), counts)
        intersection = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, len(counts), _SHINGLE_BATCH_SIZE):
            batch_slice = slice(
                *np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE])
            )
            incidence = np.zeros(
                (len(shingle_sets), min(_SHINGLE_BATCH_SIZE, len(counts) - start)),
                np.float32,
            )
            incidence[rows[batch_slice], columns[batch_slice] - start] = 1
            intersection += (
                incidence[: len(left)] @ incidence[-len(right) :].T
            ).astype(np.int64)
        if left is right:
            np.fill_diagonal(intersection, sizes)
        union = sizes[: len(left), None] + sizes[-len(right) :] - intersection
        return (union - intersection) / union

    def _symbols(self, signatures: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(signatures), self.symbol_type).reshape(
            -1, len(self._factors)
        )


def _binomial_bound(n: int, p: float, tail_prob: float) -> int:
    """Return the smallest k such that P(X > k) <= `tail_prob`, where X ~ Binomial(n, p)."""
    for k in range(n, 0, -1):
        tail_prob -= math.comb(n, k) * p**k * (1 - p) ** (n - k)
        if tail_prob < 0:
            return k
    return 0
