"""Byte-pair encoding and decoding with the vocabulary of a `tokenizer.json` file.

This module implements merging and decoding. Normalization and pre-tokenization are delegated to the
`tokenizers` package, because their results depend on its built-in Unicode tables.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackloom.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    map_texts,
    cache_per_worker,
)

_TOMBSTONE = -1
_CACHED_WORDS = 1 << 19
_MAX_CACHE_KEY_LENGTH = 48
_PLAIN_WORD = re.compile(" ?[A-ZÀ-ÖØ-Þ]?[a-zß-öø-ÿ]+")
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(
    docs_df: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each `text` in full, adding or replacing `token_ids` and optionally `decoded`.

    Null and empty texts produce no ids. Special tokens present in the text are encoded, but none are
    inserted. Rows are encoded independently, without a shuffle. Only the driver reads the
    tokenizer file.
    """

    def make_converter(vocabulary: dict) -> Callable[[pa.Array], pa.Array]:
        encode_batch = encoder(vocabulary)
        decode_batch = decoder(vocabulary)

        def convert(texts: pa.Array) -> pa.Array:
            ids = encode_batch(texts)
            decoded = (
                decode_batch(ids) if with_decoded else pa.nulls(len(ids), pa.string())
            )
            return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

        return convert

    get_converter = cache_per_worker(
        docs_df.sparkSession, make_converter, read_vocabulary(tokenizer_file)
    )
    result = map_texts("text", get_converter, "token_ids array<int>, decoded string")
    return docs_df.withColumns(
        {name: result[name] for name in ["token_ids"] + ["decoded"] * with_decoded}
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace `decoded` by decoding `token_ids` according to the tokenizer file.

    Special tokens are kept. Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_batch = decoder(broadcast.value)
        for ids in batches:
            yield from (
                decode_batch(ids[start : start + 256])
                for start in range(0, len(ids), 256)
            )

    return df.withColumn("decoded", F.arrow_udf(convert, "string")("token_ids"))


def read_vocabulary(tokenizer_file: str) -> dict:
    """Load the tokenizer data that tasks need, rejecting unsupported options that would change the ids."""
    text = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(text)
    tokenizer = Tokenizer.from_str(text)
    model = config["model"]
    added_tokens = config["added_tokens"]
    decoder_type = (config["decoder"] or {}).get("type")
    if (
        model["type"] != "BPE"
        or decoder_type not in (None, "ByteLevel")
        or tokenizer.pre_tokenizer is None
        or any(map(model.get, _UNSUPPORTED_OPTIONS))
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        or any(re.search("[ ,.]", token["content"]) for token in added_tokens)
    ):
        raise ValueError(f"{tokenizer_file} is not a plain BPE tokenizer.")
    ids = model["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    ranks = [{} for _ in range(max(ids.values()) + 2)]
    for rank, (left, right) in enumerate(merges):
        ranks[ids[left]][ids[right]] = rank
    return {
        "ids": ids,
        "special_ids": {token["content"]: token["id"] for token in added_tokens},
        "ranks": ranks,
        "merged": [ids[left + right] for left, right in merges],
        "word_end": model.get("end_of_word_suffix") or "",
        "normalizer": tokenizer.normalizer,
        "splitter": tokenizer.pre_tokenizer,
        "decodes_to_bytes": decoder_type == "ByteLevel",
    }


def merge_symbols(
    word: Sequence[int], ranks: Sequence[dict[int, int]], merged: list[int]
) -> list[int]:
    """Apply BPE merges to one word in O(n log n), lowest rank first and leftmost first on ties.

    The symbols form a doubly linked list. Each heap entry packs a rank and a position into one integer.
    An entry is skipped as stale if the current pair at its position no longer has that rank.

    Args:
        ranks: `ranks[left][right]` is the rank of a pair. The last element must be empty.
        merged: The symbol produced by each merge, indexed by rank.
    """
    n = len(word)
    # A single sentinel follows the last symbol and, as index -1, precedes the first.
    symbols = [*word, _TOMBSTONE]
    prev_links = list(range(-1, n))
    next_links = list(range(1, n + 1))
    heap = [
        rank * n + pos
        for pos in range(n - 1)
        if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
    ]
    heapify(heap)
    while heap:
        rank, left = divmod(heappop(heap), n)
        right = next_links[left]
        if ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        symbols[left] = symbol = merged[rank]
        symbols[right] = _TOMBSTONE
        prev_pos = prev_links[left]
        next_pos = next_links[right]
        next_links[left], prev_links[next_pos] = next_pos, left
        if (rank := ranks[symbols[prev_pos]].get(symbol)) is not None:
            heappush(heap, rank * n + prev_pos)
        if (rank := ranks[symbol].get(symbols[next_pos])) is not None:
            heappush(heap, rank * n + left)
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def encoder(vocabulary: dict) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes an array of texts as lists of token ids."""
    ids = vocabulary["ids"]
    special_ids = vocabulary["special_ids"]
    word_suffix = vocabulary["word_end"]
    ranks = vocabulary["ranks"]
    merged = vocabulary["merged"]
    special_tokens = sorted(special_ids, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
    )
    char_table = _build_char_table(vocabulary)

    @_memoize
    def encode_word(word: str) -> bytes:
        symbols = [*map(ids.get, word[:-1]), ids.get(word[-1] + word_suffix)]
        if None in symbols:
            symbols = [symbol for symbol in symbols if symbol is not None]
        return array("i", merge_symbols(symbols, ranks, merged)).tobytes()

    def encode_segment(text: str) -> bytes:
        if char_table and _PLAIN_WORD.fullmatch(text):
            return encode_word(text.translate(char_table))
        encoded = []
        for part in special_pattern.split(text):
            if part in special_ids:
                encoded.append(array("i", [special_ids[part]]))
            else:
                encoded += map(encode_word, _pre_tokenize(vocabulary, part))
        return b"".join(encoded)

    return make_batch_encoder(encode_segment)


def make_batch_encoder(
    encode_segment: Callable[[str], bytes],
) -> Callable[[pa.Array], pa.Array]:
    """Vectorize a function that encodes text as packed 32-bit ids, calling it once per distinct segment.

    Texts are split before each space that follows a visible one- or two-byte character, and before
    each comma or period that follows a to z. No token spans these boundaries, so the segments
    can be encoded independently and cached.
    """
    encode_cached = _memoize(lambda segment: encode_segment(segment.decode()))

    def encode_texts(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(texts)
        lead_byte = data[:-2]
        prev_byte = data[1:-1]
        current_byte = data[2:]
        after_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (
            lead_byte >= 0xC3
        ) & (lead_byte <= 0xDF)
        after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
        is_punctuation = (current_byte == ord(",")) | (current_byte == ord("."))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1] = (
            after_visible & (current_byte == ord(" ")) | after_letter & is_punctuation
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        distinct_encodings = list(
            map(encode_cached, segments.dictionary.to_numpy(zero_copy_only=False))
        )
        ids, id_offsets = flatten_to_bytes(
            pa.array(distinct_encodings, pa.large_binary()).take(segments.indices)
        )
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(boundaries, offsets)] // 4, ids.view(np.int32)
        )

    return encode_texts


def decoder(vocabulary: dict) -> Callable[[pa.Array], pa.Array]:
    """Return a function that decodes an array of token id lists into texts."""
    token_to_id = vocabulary["ids"] | vocabulary["special_ids"]
    is_byte_level = vocabulary["decodes_to_bytes"]
    # Byte-level vocabularies map bytes with no visible Latin-1 character to code points from U+0100.
    unicode_to_byte = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 0x100))
    id_to_bytes = [None] * (max(token_to_id.values()) + 2)
    for token, token_id in token_to_id.items():
        is_bytes = is_byte_level and token not in vocabulary["special_ids"]
        id_to_bytes[token_id] = (
            token.translate(unicode_to_byte).encode("latin-1")
            if is_bytes
            else token.encode()
        )
    token_bytes = pa.array(id_to_bytes, pa.binary())
    is_token = token_bytes.is_valid().to_numpy(zero_copy_only=False)

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = is_token[ids.clip(-1, len(is_token) - 1)]
        offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        offsets -= np.searchsorted(np.flatnonzero(~is_known), offsets)
        token_lists = pa.ListArray.from_arrays(offsets, token_bytes.take(ids[is_known]))
        joined = pc.binary_join(token_lists, b"" if is_byte_level else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    return decode_lists


def _pre_tokenize(vocabulary: dict, text: str) -> list[str]:
    if vocabulary["normalizer"] is not None:
        text = vocabulary["normalizer"].normalize_str(text)
    return [word for word, _ in vocabulary["splitter"].pre_tokenize_str(text)]


def _build_char_table(vocabulary: dict) -> list[str] | None:
    """Return a translation table equivalent to `_pre_tokenize` for plain words, or None if unsupported."""
    table = [
        "".join(_pre_tokenize(vocabulary, chr(code_point))) for code_point in range(256)
    ]
    letters = [
        chr(code_point)
        for code_point in range(256)
        if _PLAIN_WORD.fullmatch(chr(code_point))
    ]
    samples = [prefix + "".join(letters) for prefix in ("", " ", "A", " É")]
    is_equivalent = all(
        _pre_tokenize(vocabulary, sample) == [sample.translate(table)]
        for sample in samples
    )
    return (
        table
        if is_equivalent and not any(map(str.isalpha, vocabulary["special_ids"]))
        else None
    )


def _memoize(compute: Callable) -> Callable:
    """Wrap `compute` in a cache that limits both the number and the length of its keys."""
    return _Cache(compute).__getitem__


class _Cache(dict):
    """A cache whose hits run no Python code. It is cleared when full; common words are soon cached again."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: str | bytes) -> bytes:
        value = self._compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[key] = value
        return value
