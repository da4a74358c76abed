"""Detect license notices with an exact set-similarity join between text blocks and templates.

Tokens are word bigrams. A block matches a template if it contains a minimum fraction of the
template's tokens. With tokens sorted by ascending corpus frequency, the prefix, length and
positional filters of Xiao et al. (2008) prune nearly all candidate pairs with no false negatives.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from trackloom.llm.batches import (
    ALPHANUMERIC,
    TokenizedTexts,
    map_batches,
    map_texts,
    slice_by_bytes,
    split_words,
)
from trackloom.llm.license_notices import LICENSE_NAMES, NOTICES, Notice

_MATCH_TYPE = pa.struct(
    {
        "notice": pa.int32(),
        "label": pa.string(),
        "block": pa.int64(),
        "share": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        **dict.fromkeys(["n_words", "n_base", "first_word", "last_word"], pa.int64()),
        "base_labels": pa.string(),
        "labels": pa.string(),
        "score": pa.float64(),
        "matches": pa.list_(_MATCH_TYPE),
    }
)


def scan_licenses(
    docs: DataFrame,
    containment: float = 0.8,
    notices: Sequence[Notice] = NOTICES,
    names: Mapping[str, str] = LICENSE_NAMES,
) -> DataFrame:
    """Add or replace columns describing the license names and notices in each row's full `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Word
    offsets are 0-based. Blocks are twice as long as the longest notice and overlap by half, so a
    notice always fits in a single block regardless of line wrapping.

    - n_words: the word count.
    - n_base, base_labels: the number of mentions of any of `names`, and their labels.
    - first_word, last_word: the start offsets of the first and last mention, or null.
    - matches: every pair of notice (by index) and block (by start offset) that meets `containment`.
    - labels: base_labels plus the labels of the best matches in each family, including ties.
    - score: 1 if a license is mentioned by name, otherwise the highest match containment, or 0.

    Labels are distinct, sorted and comma-separated. Null text is treated as empty. Rows are scored
    independently. The corpus is read twice, and only the notice token counts are shuffled.
    """
    if not 0 < containment <= 1:
        raise ValueError("The containment must lie in (0, 1].")
    vocabulary = _Vocabulary(notices, names)
    join = ContainmentJoin(
        vocabulary.templates, _count_tokens(docs, vocabulary), containment
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        word_ids = vocabulary.numbers(words)
        mentions = defaultdict(list)
        matches = defaultdict(list)
        for row, start, label in vocabulary.named_places(words, word_ids):
            mentions[row].append((start, label))
        for row, start, tokens in vocabulary.blocks(words, word_ids, join.in_a_prefix):
            matches[row] += [
                (i, notices[i].label, start, score) for i, score in join.probe(tokens)
            ]
        word_counts = enumerate(np.diff(words.bounds).tolist())
        return pa.array(
            [
                _build_scan_result(n, mentions[row], matches[row], notices)
                for row, n in word_counts
            ],
            _SCAN_RESULT_TYPE,
        )

    scan_result = map_texts(
        "text", lambda: scan_batch, from_arrow_type(_SCAN_RESULT_TYPE)
    )
    return docs.withColumns(
        {name: scan_result[name] for name in _SCAN_RESULT_TYPE.names}
    )


class ContainmentJoin:
    """An inverted index of templates keyed by their rarest tokens. Tokens are indices into `counts`."""

    def __init__(
        self, templates: Sequence[np.ndarray], counts: np.ndarray, containment: float
    ) -> None:
        self._rank = np.argsort(np.argsort(counts, kind="stable"))
        self._templates = [set(self._rank[tokens].tolist()) for tokens in templates]
        self._needed = [
            math.ceil(Fraction(str(containment)) * len(ranks))
            for ranks in self._templates
        ]
        self._index = defaultdict(list)
        # Prefix filter: a block with `min_overlap` of n tokens has one of the n - min_overlap + 1 rarest.
        for template_id, (ranks, min_overlap) in enumerate(
            zip(self._templates, self._needed)
        ):
            for position, rank in enumerate(
                sorted(ranks)[: len(ranks) - min_overlap + 1]
            ):
                self._index[rank].append((template_id, len(ranks) - position))
        self.in_a_prefix = np.isin(self._rank, list(self._index))

    def probe(self, tokens: np.ndarray) -> list[tuple[int, float]]:
        """Return (template index, containment) for each template that meets the threshold in a block."""
        block = sorted(set(self._rank[tokens].tolist()))
        hits = defaultdict(int)
        pruned = set()
        for position, rank in enumerate(block):
            for template_id, n_remaining in self._index.get(rank, ()):
                min_overlap = self._needed[template_id]
                fails_length = len(block) < min_overlap
                fails_position = (
                    hits[template_id] + min(len(block) - position, n_remaining)
                    < min_overlap
                )
                if fails_length or fails_position:
                    pruned.add(template_id)
                hits[template_id] += 1
        overlaps = (
            (i, len(self._templates[i].intersection(block)))
            for i in sorted(hits.keys() - pruned)
        )
        return [
            (i, overlap / len(self._templates[i]))
            for i, overlap in overlaps
            if overlap >= self._needed[i]
        ]


class _Vocabulary:
    """The words and bigrams in the notices and license names. Only these can contribute to a match."""

    def __init__(self, notices: Sequence[Notice], names: Mapping[str, str]) -> None:
        words = split_words(
            pa.array([*(notice.text for notice in notices), *names], pa.string()),
            ALPHANUMERIC,
        )
        self._number_of = {
            term: word_id for word_id, term in enumerate(words.terms.to_pylist())
        }
        encoded_texts = [
            words.ids[start:end].astype(np.int64)
            for start, end in pairwise(words.bounds)
        ]
        bigrams = [
            word_ids[:-1] << 32 | word_ids[1:]
            for word_ids in encoded_texts[: len(notices)]
        ]
        if not (bigrams and all(map(len, bigrams + encoded_texts))):
            raise ValueError(
                "There must be a notice; each needs two words, and each name one."
            )
        self._names = list(zip(encoded_texts[len(notices) :], names.values()))
        self._stride = max(map(len, bigrams)) + 1
        self.pairs = np.unique(np.concatenate(bigrams))
        self.templates = [
            np.searchsorted(self.pairs, notice_bigrams) for notice_bigrams in bigrams
        ]

    def numbers(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's vocabulary ID, or -1 if it is out of vocabulary."""
        return words.mapped(lambda term: self._number_of.get(term, -1))

    def tokens(
        self, words: TokenizedTexts, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and token IDs of in-vocabulary bigrams."""
        positions = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        bigrams = word_ids[positions] << 32 | word_ids[positions + 1]
        tokens = np.searchsorted(self.pairs, bigrams) % len(self.pairs)
        known = (self.pairs[tokens] == bigrams) & (
            words.text_at(positions) == words.text_at(positions + 1)
        )
        return positions[known], tokens[known]

    def blocks(
        self, words: TokenizedTexts, word_ids: np.ndarray, token_mask: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (row, start offset, tokens) for each block containing a token selected by `token_mask`."""
        positions, tokens = self.tokens(words, word_ids)
        hits = positions[token_mask[tokens]]
        rows = words.text_at(hits)
        half_blocks = zip(
            rows.tolist(), ((hits - words.bounds[rows]) // self._stride).tolist()
        )
        for row, block in sorted(
            {(row, max(i - lag, 0)) for row, i in half_blocks for lag in (0, 1)}
        ):
            start = words.bounds[row] + block * self._stride
            end = min(start + 2 * self._stride, words.bounds[row + 1])
            yield row, block * self._stride, tokens[
                slice(*np.searchsorted(positions, [start, end - 1]))
            ]

    def named_places(
        self, words: TokenizedTexts, word_ids: np.ndarray
    ) -> Iterator[tuple[int, int, str]]:
        """Yield (row, start offset, label) for each mention of a license name."""
        for name_ids, label in self._names:
            positions = np.flatnonzero(word_ids == name_ids[0])
            positions = positions[
                words.text_at(positions) == words.text_at(positions + len(name_ids) - 1)
            ]
            for offset, word_id in enumerate(name_ids):
                positions = positions[word_ids[positions + offset] == word_id]
            rows = words.text_at(positions)
            for row, start in zip(
                rows.tolist(), (positions - words.bounds[rows]).tolist()
            ):
                yield row, start, label


def _count_tokens(docs: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """Count the occurrences of each notice token across `docs`."""
    n_tokens = len(vocabulary.pairs)

    def count_partition(batches):
        counts = np.zeros(n_tokens, np.int64)
        for batch in batches:
            for rows in slice_by_bytes(batch[0]):
                words = split_words(batch[0][rows], ALPHANUMERIC)
                np.add.at(
                    counts, vocabulary.tokens(words, vocabulary.numbers(words))[1], 1
                )
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    texts = docs.select(F.col("text").cast("string"))
    partial_counts = map_batches(
        texts, count_partition, pa.schema({"token": pa.int64(), "n": pa.int64()})
    )
    totals = dict(partial_counts.groupBy("token").sum("n").collect())
    return np.array([totals.get(token, 0) for token in range(n_tokens)])


def _build_scan_result(
    n_words: int, mentions: list[tuple], matches: list[tuple], notices: Sequence[Notice]
) -> tuple:
    starts = [start for start, _ in mentions]
    base_labels = {label for _, label in mentions}
    best_scores = defaultdict(float)
    for i, _, _, score in matches:
        best_scores[notices[i].family] = max(best_scores[notices[i].family], score)
    notice_labels = {
        label
        for i, label, _, score in matches
        if score == best_scores[notices[i].family]
    }
    return (
        n_words,
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base_labels)),
        ",".join(sorted(base_labels | notice_labels)),
        1.0 if base_labels else max(best_scores.values(), default=0.0),
        matches,
    )
