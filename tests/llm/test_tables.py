"""Tests that operators drop intermediate tables and restore settings, keeping results until the caller's scope exits."""

from pathlib import Path
from urllib.parse import urlparse

from trackloom.llm.tables import keeps_only_result
from trackloom.sources.scratch import materialize, scratch_scope


def test_drops_intermediate_tables_and_keeps_result_until_scope_exit(spark):
    files = {}
    codec_key = "spark.sql.parquet.compression.codec"

    def record_input_file(name, df):
        files[name] = Path(urlparse(df.inputFiles()[0]).path)
        return df

    original_codec = spark.conf.get(codec_key)
    with scratch_scope():
        result = record_input_file(
            "result",
            keeps_only_result(lambda df: record_input_file("step", materialize(df)))(
                spark.range(3)
            ),
        )
        assert result.count() == 3 and not files["step"].exists()
    assert not files["result"].exists() and spark.conf.get(codec_key) == original_codec
