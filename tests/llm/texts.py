"""Shared test data and helpers for the text operators. All content is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "123 ... 456",
    "x",
    "\x00a\x1cb\x85c\xa0 d\u2028e\u3000 f",
    "İSTANBUL ΟΔΟΣ Straße e\u0301 ǅ",
    "日本語のテキスト 🎵👩‍👩‍👧 𝔸",
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns or require quoting."""
    return df.select(
        "*", *(F.lit("decoy").alias(name) for name in (*names, "row", "odd.name"))
    )


def generate_text(seed: object, n_words: int, letters: str = "abcdefghijklmnop") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def plain_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def read_sample_texts(data_dir: Path) -> dict[int, str]:
    table = pq.read_table(data_dir / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_sql(data_dir: Path, sql: str):
    connection = duckdb.connect(config={"temp_directory": "", "memory_limit": "4GB"})
    for name in ("documents", "benchmark", "pages", "conversations"):
        connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
    return connection.sql(sql).to_arrow_table()
