"""Tests for the keyed permutation and for round-tripping texts through shard files."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)
from trackloom.llm import jobs, shards
from trackloom.llm.bpe import tokenizer_path
from trackloom.llm.permutation import permute
from trackloom.llm.shards import load_byte_level_tokenizer, read_sequences, write_shards

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text("long", 20_000),
    "a <|endoftext|>  b",
    *(generate_text(i, i % 40) for i in range(600)),
]
ROWS = [*enumerate(TEXTS), (5, "x"), (None, "no id")]
SHARD_OPTIONS = {"sequence_length": 64, "shard_sequences": 100}


@pytest.fixture(scope="module")
def tokens(spark):
    return load_byte_level_tokenizer(spark, tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def written(spark, tokens, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards") / "with space"
    docs = with_conflicting_columns(
        make_documents_df(spark, ROWS), "slot", "pack", "tokens"
    )
    return (
        shard_dir,
        write_shards(docs, tokens, str(shard_dir), **SHARD_OPTIONS)
        .orderBy("slot")
        .collect(),
    )


def read_shard_bytes(shard_dir: Path) -> list[bytes]:
    return [path.read_bytes() for path in sorted(shard_dir.glob("*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(size):
    slots = permute(np.arange(size), size, "key")
    assert sorted(slots) == list(range(size))
    assert permute(slots, size, "key", inverse=True).tolist() == list(range(size))


def test_permutation_is_pseudorandom_and_depends_on_key():
    indices = np.arange(50_000)
    a, b = (permute(indices, len(indices), key) for key in "ab")
    assert np.abs(np.corrcoef([indices, a, b, np.roll(a, 1)]) - np.eye(4)).max() < 0.02
    assert (
        permute(permute(indices, 2**60 + 1, "a"), 2**60 + 1, "a", inverse=True)
        == indices
    ).all()
    with pytest.raises(ValueError, match="from 0 to 4"):
        permute(np.array([5]), 5, "a")


def test_shards_contain_each_text_exactly_once(written, tokens):
    shard_dir, index = written
    sequences = list(read_sequences(str(shard_dir)))
    sorted_entries = sorted(index, key=lambda entry: entry.sequence)
    stream = np.concatenate(
        [sequences[entry.slot][: entry.n_tokens] for entry in sorted_entries]
    )
    encoded_texts = np.split(
        stream, np.flatnonzero(stream == tokens.end_of_text)[:-1] + 1
    )

    reference_tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    reference_tokenizer.encode_special_tokens = True
    expected = Counter(
        tuple(reference_tokenizer.encode(text).ids) for _, text in ROWS if text
    )
    assert Counter(tuple(ids[:-1].tolist()) for ids in encoded_texts) == expected
    written_ids = {doc_id for entry in index for doc_id in entry.doc_ids}
    assert written_ids == {doc_id for doc_id, text in ROWS if text}


def test_index_has_fixed_stride_and_reads_resume_from_any_slot(written):
    shard_dir, index = written
    files = read_shard_bytes(shard_dir)
    assert [entry.slot for entry in index] == list(range(len(index)))
    assert len(files) > 3 and {len(file) for file in files[:-1]} == {100 * 128}
    checksums = [entry.crc32 for entry in index]
    assert [
        zlib.crc32(files[entry.shard][entry.offset :][:128]) for entry in index
    ] == checksums
    for slot in (99, 100, 257, len(index)):
        assert (
            list(map(zlib.crc32, read_sequences(str(shard_dir), slot)))
            == checksums[slot:]
        )


def test_shard_bytes_are_independent_of_partitioning(
    spark, written, tokens, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "2"})
    write_shards(
        make_documents_df(spark, ROWS[::-1]).repartition(5),
        tokens,
        str(tmp_path),
        n_passes=1,
        **SHARD_OPTIONS,
    )
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])


def test_interrupted_write_resumes_remaining_passes(
    spark, written, tokens, tmp_path, monkeypatch
):
    write_range, pass_starts = shards._write_range, []

    def fail_on_second_pass(entries, start, *args):
        pass_starts.append(start)
        index = write_range(entries, start, *args)
        if len(pass_starts) == 2:
            index.collect()
            raise InterruptedError
        return index

    monkeypatch.setattr(shards, "_write_range", fail_on_second_pass)
    with pytest.raises(InterruptedError):
        write_shards(
            make_documents_df(spark, ROWS), tokens, str(tmp_path), **SHARD_OPTIONS
        )
    with pytest.raises(FileNotFoundError):
        next(read_sequences(str(tmp_path)))
    with pytest.raises(FileExistsError, match="other texts"):
        write_shards(
            make_documents_df(spark, [*ROWS[:-1], (None, "no way")]),
            tokens,
            str(tmp_path),
            **SHARD_OPTIONS,
        )

    index = write_shards(
        make_documents_df(spark, ROWS), tokens, str(tmp_path), **SHARD_OPTIONS
    )
    assert pass_starts.count(0) == 1 and len(pass_starts) == 4
    assert index.orderBy("slot").collect() == written[1]
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])


def test_empty_input_writes_no_shards_and_output_is_not_overwritten(
    spark, tokens, tmp_path
):
    assert (
        write_shards(make_documents_df(spark, []), tokens, str(tmp_path)).collect()
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_shards(make_documents_df(spark, ROWS), tokens, str(tmp_path))


def test_shard_index_covers_all_sample_documents(spark, data_root):
    index = jobs.training_shards(spark, str(data_root / "sf0.001")).collect()
    assert {doc_id for entry in index for doc_id in entry.doc_ids} == set(
        read_sample_texts(data_root / "sf0.001")
    )
