"""Intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trackloom.sources.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "made_in_scope"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="trackloom-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, under this application's subdirectory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/trackloom-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet in the checkpoint directory and return a DataFrame that reads it back.

    Like a reliable checkpoint, this truncates the lineage and survives executor loss. Unlike one, the
    copy has size statistics, which Spark uses to choose between broadcast and shuffle joins, and
    supports column pruning. The copy is read with `spark`, if provided.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path)
    _scoped_folders.get([]).append((spark, path))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch data that `materialize` wrote within the block.

    DataFrames built in the block may depend on that data, so write or collect them inside it.
    Can also decorate a function that returns only published data.
    """
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for spark, path in created_folders:
            Files(spark, path).remove(path)
