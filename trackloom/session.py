"""SparkSession creation and tuning for the jobs."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load runs a few hundred stages and repeats them for every batch, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building fourfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

TASK_ROWS = 1_000_000
TASK_SHUFFLE_BYTES = 12 * 2**20

# Joins and exploded arrays multiply the row count. AQE coalesces the partitions that stay small.
_PARTITIONS_PER_TASK = 4


def build_session(
    app_name: str = "trackloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. The master and `spark.checkpoint.dir` come from the cluster."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def size_session_for_rows(spark: SparkSession, n_rows: int) -> SparkSession:
    """Return a session tuned for `n_rows` narrow rows, scaling task count rather than task size.

    Spark sizes tasks by compressed bytes. A row of ids takes a few bytes compressed but over a hundred
    in a hash table, so the defaults put many millions of rows in a task and leave skewed keys unsplit.
    `spark` is never modified. It is returned as is if there are at most `TASK_ROWS` per core; otherwise
    a new session inherits its config, keeping any finer partitioning, but not its temporary views.
    """
    n_tasks = math.ceil(n_rows / TASK_ROWS)
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    for key, min_partitions in (
        ("spark.sql.files.minPartitionNum", n_tasks),
        ("spark.sql.shuffle.partitions", n_tasks * _PARTITIONS_PER_TASK),
    ):
        session.conf.set(key, max(min_partitions, int(spark.conf.get(key) or 0)))
    for key in (
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(
            key, min(TASK_SHUFFLE_BYTES, _parse_byte_size(spark.conf.get(key)))
        )
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    return session


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as `64MB`, to bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)
