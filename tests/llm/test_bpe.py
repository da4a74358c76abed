"""Test byte-pair encoding and decoding against the tokenizers package."""

import json
import os
import random
from hashlib import sha256
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.builders import collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_texts,
    with_conflicting_columns,
)
from trackloom.llm import bpe, jobs
from trackloom.llm.batches import cache_per_worker

WORD_ENDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aaeinst   \n\t'.,!19éAÉ×\u0301Σİß\xa0\x85\x1c\u3000語🎵",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
]


@pytest.mark.parametrize("name", [WORD_ENDS, BYTES])
def test_encode_and_decode_match_reference_on_random_texts(name):
    rng = random.Random(name)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(4000)]
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts += [
        "".join(map(chr, code_points[i : i + 50]))
        for i in range(0, len(code_points), 50)
    ]
    path = bpe.tokenizer_path(name)
    reference = Tokenizer.from_file(path)
    vocabulary = bpe.read_vocabulary(path)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = bpe.encoder(vocabulary)(pa.array(texts))
    assert ids.to_pylist() == expected
    decoded = bpe.decoder(vocabulary)(ids).to_pylist()
    assert decoded == [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]
    assert name != BYTES or decoded == texts


def test_merge_breaks_ties_left_to_right_and_skips_stale_entries():
    assert bpe.merge_symbols([1] * 5, [{}, {1: 0}, {}, {}], [2]) == [2, 2, 1]
    assert bpe.merge_symbols([1, 2, 3], [{}, {2: 1}, {3: 0}, *[{}] * 4], [4, 5]) == [
        1,
        4,
    ]
    assert bpe.merge_symbols([], [{}], []) == []


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_WORDS", 3)
    path = bpe.tokenizer_path(WORD_ENDS)
    text = "one two three four five one two " * 3
    encode = bpe.encoder(bpe.read_vocabulary(path))
    expected = [Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids]
    assert (
        encode(pa.array([text])).to_pylist()
        == encode(pa.array([text])).to_pylist()
        == expected
    )


def test_worker_cache_is_reused_across_tasks(spark):
    get_cached = cache_per_worker(spark, lambda name: f"{name} {uuid4()}", "encoder")

    def emit_cached(batches):
        for _ in batches:
            yield pa.record_batch({"worker": [os.getpid()], "built": [get_cached()]})

    seen = set(
        collect_rows(
            spark.range(40, numPartitions=40).mapInArrow(
                emit_cached, "worker long, built string"
            )
        )
    )
    assert len(seen) == len(dict(seen)) < 40


def test_sample_token_digests_match_reference(spark, data_root):
    reference = Tokenizer.from_file(bpe.tokenizer_path(WORD_ENDS))

    def compute_digests(doc_id, text):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = [
        compute_digests(*row)
        for row in read_sample_texts(data_root / "sf0.001").items()
    ]
    assert sorted(
        collect_rows(jobs.token_digests(spark, str(data_root / "sf0.001")))
    ) == sorted(expected)


def test_edge_case_rows_round_trip(spark):
    path = bpe.tokenizer_path(BYTES)
    texts = [*EDGE_CASE_TEXTS * 2, "ab" * 150_000, "many words " * 200_000]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]),
        "token_ids",
        "decoded",
    )
    assert collect_rows(bpe.decode(bpe.encode(docs, path), path), "decoded") == [
        text or "" for text in texts
    ]
    assert (
        bpe.decode(bpe.encode(make_documents_df(spark, []), path), path).collect() == []
    )
    invalid_df = spark.sql(
        "SELECT * FROM VALUES (array(64, NULL, -7, 999999, 65)), (NULL) AS t(token_ids)"
    )
    assert collect_rows(bpe.decode(invalid_df, path), "decoded") == ["ab", ""]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(bpe.tokenizer_path(BYTES)).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain BPE"):
        bpe.read_vocabulary(str(tmp_path / "dropout.json"))
