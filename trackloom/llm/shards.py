"""Store token sequences in training order as binary shards for sequential reads.

The output folder contains `shard-N.bin` files, an `index` table and, once complete, `manifest.json`.
Sequences have a fixed byte size, so a reader can resume at any slot with a single seek.
During a write, the manifest is stored as `_pending.json` so that a retry can identify its own output.
"""

from __future__ import annotations

import json
import math
import uuid
from array import array
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trackloom.llm.batches import (
    rows_to_batches,
    map_batches,
    cache_per_worker,
    batches_to_rows,
    slice_by_bytes,
)
from trackloom.llm.bpe import make_batch_encoder
from trackloom.llm.permutation import permute
from trackloom.llm.tables import get_shuffle_partitions, thrifty
from trackloom.sources.files import Files
from trackloom.sources.scratch import materialize, scratch_scope

# Pre-tokenization regex for byte-level BPE vocabularies.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DOCUMENTS_PER_PACK = 256
# The driver collects one count per pack. Past this limit, the pack size grows instead.
_MAX_PACKS = 1 << 18
_MANIFEST = "manifest.json"
_PENDING = "_pending.json"

_CONTENT_FIELDS = {"n_tokens": pa.int64(), "doc_ids": pa.list_(pa.int64())}
_SEQUENCE_SCHEMA = pa.schema(
    {"pack": pa.int64(), "place": pa.int64(), **_CONTENT_FIELDS, "tokens": pa.binary()}
)
_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["shard", "slot", "offset", "sequence", "crc32"], pa.int64()),
        **_CONTENT_FIELDS,
    }
)


class TokenSource(NamedTuple):
    """Tokenizer spec. `start()` runs once per task and returns an encoder from texts to token id lists."""

    start: Callable[[], Callable[[pa.Array], pa.Array]]
    end_of_text: int
    n_ids: int

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")


def load_byte_level_tokenizer(spark: SparkSession, rank_file: str) -> TokenSource:
    """Load a lossless tokenizer from a `.tiktoken` file, using the next unused id for end-of-text."""
    lines = Path(rank_file).read_bytes().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    eot_id = max(ranks.values()) + 1
    return TokenSource(
        cache_per_worker(spark, _make_byte_level_encoder, ranks), eot_id, eot_id + 1
    )


def write_shards(
    docs: DataFrame,
    tokens: TokenSource,
    folder: str,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    shard_sequences: int = 2048,
    n_passes: int = 3,
) -> DataFrame:
    """Tokenize all texts, write them to a new `folder` shuffled by `key`, and return the index.

    Each text is followed by the end-of-text id. Documents are hash-partitioned into packs, and each
    pack is split into sequences; only its last sequence is padded, with the same id. A keyed
    permutation maps sequence numbers to slots, and each range of slots forms one shard. The output
    is byte-identical regardless of how `docs` is partitioned or which tasks are retried.

    To resume an interrupted write, repeat the same call; completed passes are skipped.
    Raises `FileExistsError` if the folder contains anything else, such as different sequences or
    a different order.

    The index has one row per sequence: shard, slot, offset (in bytes), sequence (its number before
    shuffling), crc32, n_tokens (excluding padding) and doc_ids. Null and empty texts are skipped.
    Rows are not deduplicated, null ids are recorded as null, and other columns are ignored.

    Args:
        folder: Output path. Executors write to it through Arrow filesystems: a shared mount, HDFS,
            S3 or GCS.
        n_passes: Number of passes to split the write into. More passes reduce the shuffle space
            required and the work lost to an interruption.
    """
    spark = docs.sparkSession
    files = Files(spark, folder)
    folder = files.qualified(folder)
    if files.count(f"{folder}/*") and not files.exists(f"{folder}/{_PENDING}"):
        raise FileExistsError(f"{folder} is not empty.")
    stride = sequence_length * tokens.dtype.itemsize
    with thrifty(spark), scratch_scope():
        sequences = materialize(
            _pack_documents(docs, tokens, sequence_length).withColumn(
                "crc32", F.crc32("tokens")
            )
        )
        with_slots, n_sequences = _assign_slots(sequences, key)
        manifest = {
            "n_sequences": n_sequences,
            "sequence_length": sequence_length,
            "shard_sequences": shard_sequences,
            "dtype": tokens.dtype.str,
            "end_of_text": tokens.end_of_text,
            "key": key,
            "n_passes": n_passes,
            "digest": sequences.selectExpr(
                "hex(bit_xor(xxhash64(pack, place, crc32, doc_ids)))"
            ).first()[0],
        }
        _claim(files, f"{folder}/{_PENDING}", json.dumps(manifest, indent=1))
        entries = with_slots.selectExpr(
            f"slot DIV {shard_sequences} AS shard",
            "slot",
            f"slot % {shard_sequences} * {stride} AS offset",
            "sequence",
            "crc32",
            *_CONTENT_FIELDS,
            "tokens",
        )
        n_shards = max(1, math.ceil(n_sequences / shard_sequences))
        shards_per_pass = math.ceil(n_shards / n_passes)
        for first_shard in range(0, n_shards, shards_per_pass):
            index_path, temp_path = (
                f"{folder}/index/first_shard={first_shard}",
                f"{folder}/_draft-{uuid.uuid4().hex}",
            )
            if not files.exists(index_path):
                _write_range(
                    entries, first_shard, shards_per_pass, folder
                ).write.parquet(temp_path)
                files.move(temp_path, index_path)
    files.move(f"{folder}/{_PENDING}", f"{folder}/{_MANIFEST}")
    return (
        spark.read.schema(from_arrow_schema(_INDEX_ENTRY_SCHEMA))
        .parquet(f"{folder}/index")
        .select(_INDEX_ENTRY_SCHEMA.names)
    )


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield training sequences starting at `first_slot`. Does not require a Spark session."""
    filesystem, root = _resolve_filesystem(folder)
    with filesystem.open_input_stream(f"{root}/{_MANIFEST}") as stream:
        manifest = json.loads(stream.read())
    stride = manifest["sequence_length"] * np.dtype(manifest["dtype"]).itemsize
    shard_sequences = manifest["shard_sequences"]
    for shard, slots in groupby(
        range(first_slot, manifest["n_sequences"]), lambda slot: slot // shard_sequences
    ):
        with filesystem.open_input_file(_shard_path(root, shard)) as file:
            file.seek(max(0, first_slot - shard * shard_sequences) * stride)
            for _ in slots:
                yield np.frombuffer(
                    file.read(stride), manifest["dtype"], manifest["sequence_length"]
                )


def _make_byte_level_encoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    bpe = tiktoken.Encoding(
        "shards", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return make_batch_encoder(
        lambda text: array("i", bpe.encode_ordinary(text)).tobytes()
    )


def _claim(files: Files, path: str, manifest: str) -> None:
    """Create the pending manifest, or verify that it matches the one left by an interrupted write."""
    if not files.exists(path):
        files.create_text(path, manifest)
    elif files.read_text(path) != manifest:
        raise FileExistsError(
            f"{path} belongs to a write of other texts or with other settings."
        )


def _pack_documents(
    docs: DataFrame, tokens: TokenSource, sequence_length: int
) -> DataFrame:
    n_packs = min(docs.count() // _DOCUMENTS_PER_PACK + 1, _MAX_PACKS)

    def tokenize_batches(batches):
        encode = None
        for batch in batches:
            encode = encode or tokens.start()
            for rows in slice_by_bytes(batch["text"]):
                packs, doc_ids, texts = batch[rows].columns
                for pack, doc_id, token_ids in zip(
                    packs.to_pylist(), doc_ids.to_pylist(), encode(texts)
                ):
                    yield pack, doc_id, np.append(
                        token_ids.values.to_numpy(), tokens.end_of_text
                    )

    def build_sequences(batches):
        for pack, pack_docs in groupby(tokenize_batches(batches), itemgetter(0)):
            sequences = enumerate(
                _iter_sequences((doc[1:] for doc in pack_docs), tokens, sequence_length)
            )
            yield from rows_to_batches(
                ((pack, idx, *sequence) for idx, sequence in sequences),
                _SEQUENCE_SCHEMA,
            )

    texts = docs.where("text != ''").selectExpr(
        f"pmod(xxhash64(doc_id, text), {n_packs}) AS pack",
        "bigint(doc_id)",
        "make_valid_utf8(text) AS text",
    )
    repartitioned = texts.repartition(get_shuffle_partitions(docs.sparkSession), "pack")
    return map_batches(
        repartitioned.sortWithinPartitions(*texts.columns),
        build_sequences,
        _SEQUENCE_SCHEMA,
    )


def _iter_sequences(
    tokenized_docs: Iterable[tuple], tokens: TokenSource, sequence_length: int
) -> Iterator[tuple]:
    """Pack (doc_id, token_ids) pairs into fixed-length sequences, yielding (n_tokens, doc_ids, bytes)."""
    buffer = np.empty(sequence_length, tokens.dtype)
    n_tokens = 0
    doc_ids = []
    for doc_id, token_ids in tokenized_docs:
        while len(token_ids):
            chunk = token_ids[: sequence_length - n_tokens]
            token_ids = token_ids[sequence_length - n_tokens :]
            buffer[n_tokens : n_tokens + len(chunk)] = chunk
            n_tokens += len(chunk)
            doc_ids.append(doc_id)
            if n_tokens == sequence_length:
                yield n_tokens, doc_ids, buffer.tobytes()
                n_tokens, doc_ids = 0, []
    if n_tokens:
        buffer[n_tokens:] = tokens.end_of_text
        yield n_tokens, doc_ids, buffer.tobytes()


def _assign_slots(sequences: DataFrame, key: str) -> tuple[DataFrame, int]:
    packs, counts = (
        column.to_numpy()
        for column in sequences.groupBy("pack").count().toArrow().columns
    )
    pack_offsets = np.append(0, np.cumsum(np.bincount(packs, counts))).astype(np.int64)
    n_sequences = int(pack_offsets[-1])

    @F.arrow_udf("sequence long, slot long")
    def compute_slots(pack: pa.Array, position: pa.Array) -> pa.Array:
        indices = pack_offsets[pack.to_numpy()] + position.to_numpy()
        return pa.StructArray.from_arrays(
            [indices, permute(indices, n_sequences, key)], ["sequence", "slot"]
        )

    return (
        sequences.withColumn("at", compute_slots("pack", "place")).select("*", "at.*"),
        n_sequences,
    )


def _write_range(
    entries: DataFrame, first: int, n_shards: int, folder: str
) -> DataFrame:
    """Write a range of shards. Each is renamed from a temp file once complete, so task retries are safe."""

    def write_partition(batches):
        filesystem, root = _resolve_filesystem(folder)
        for shard, rows in groupby(batches_to_rows(batches), itemgetter(0)):
            filesystem.create_dir(root)
            temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                temp_path, buffer_size=1 << 20
            ) as stream:
                for *entry, tokens in rows:
                    stream.write(tokens)
                    yield entry
            filesystem.move(temp_path, _shard_path(root, shard))

    n_tasks = min(n_shards, get_shuffle_partitions(entries.sparkSession))
    repartitioned = (
        entries.where(F.col("shard").between(first, first + n_shards - 1))
        .repartitionById(
            n_tasks, F.expr(f"int((shard - {first}) * {n_tasks} DIV {n_shards})")
        )
        .sortWithinPartitions("slot")
    )
    return map_batches(
        repartitioned,
        lambda batches: rows_to_batches(write_partition(batches), _INDEX_ENTRY_SCHEMA),
        _INDEX_ENTRY_SCHEMA,
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    if "://" not in folder:
        return FileSystem.from_uri(Path(folder.removeprefix("file:")).absolute())
    return FileSystem.from_uri(folder.replace("s3a://", "s3://"))


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:08}.bin"
