"""Backfill a stream from a table, one chunk at a time."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from trackloom.operators.frames import union_all
from trackloom.operators.parallel import run_concurrently
from trackloom.schema import to_ddl
from trackloom.sources.feeds import compute_rows_digest
from trackloom.sources.files import Files
from trackloom.sources.store import CatalogStore

MAX_BATCH_BYTES = 16 << 30


def read_inbox_stream(
    spark: SparkSession,
    inbox: str,
    columns: dict[str, str],
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read Parquet files under `inbox` recursively, as a stream with the given columns.

    Each micro-batch reads the oldest files up to `max_bytes`. Files are never skipped because of age.
    """
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": max_bytes,
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(to_ddl(columns)).options(**options).parquet(inbox)


def replay(
    store: CatalogStore,
    name: str,
    chunks: Sequence[DataFrame],
    build_writer: Callable[[CatalogStore, DataFrame], DataStreamWriter],
    delivery_id: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> None:
    """Replay `chunks` through the store's inbox `name`, running the stream after each chunk.

    The stream stops after each run and resumes from its checkpoint, like a scheduled job.
    `delivery_id` identifies the delivery and defaults to a digest of its rows. All chunks are staged
    before any reaches the inbox, so a restart reuses the staged chunks regardless of its input and
    delivers each row exactly once. A chunk larger than `max_bytes` is split, preserving row order.
    """
    files = Files(store.spark, store.root)
    delivery_id = delivery_id or compute_rows_digest(union_all(chunks))
    inbox = f"{store.root}/inbox/{name}"
    outbox = f"{store.root}/outbox/{name}/{delivery_id}"
    if not files.exists(outbox):
        temp_dir = f"{outbox}-{uuid.uuid4().hex}"
        run_concurrently(
            *(
                partial(chunk.write.parquet, f"{temp_dir}/{i:05d}")
                for i, chunk in enumerate(chunks)
            )
        )
        files.move(temp_dir, outbox)

    def process_available_files() -> None:
        stream = read_inbox_stream(
            store.spark, inbox, dict(chunks[0].dtypes), max_bytes
        )
        build_writer(store, stream).trigger(
            availableNow=True
        ).start().awaitTermination()

    if files.exists(inbox):
        process_available_files()
    for chunk_dir in sorted(files.paths(f"{outbox}/*")):
        for file_group in _group_files_by_size(
            files.sizes(f"{chunk_dir}/*.parquet"), max_bytes
        ):
            for path in file_group:
                files.move(path, "/".join([inbox, *path.split("/")[-3:]]))
            process_available_files()
    store.refresh()


def _group_files_by_size(
    file_sizes: dict[str, int], max_bytes: int
) -> Iterator[list[str]]:
    """Yield the files from one write in row order, grouped to fit into one micro-batch."""
    file_group, remaining_bytes = [], max_bytes
    for path in sorted(file_sizes, key=lambda path: (len(path), path)):
        if file_group and file_sizes[path] > remaining_bytes:
            yield file_group
            file_group, remaining_bytes = [], max_bytes
        file_group.append(path)
        remaining_bytes -= file_sizes[path]
    yield file_group
