"""Shared pytest options and fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from trackloom.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="What to compare the jobs with their SQL on: a folder in TEST_DATA_DIR, 'empty', or"
        " 'awkward' with an optional seed, as in 'awkward7'",
    )
    parser.addoption(
        "--accuracy-tables",
        default="sf0.01",
        help="The folder in TEST_DATA_DIR on which estimates and models are held to their accuracy",
    )
    parser.addoption(
        "--no-broadcast",
        action="store_true",
        help="Compare the jobs with their SQL on the paths that they take for large tables",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "trackloom tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms1g -Xmn512m -XX:MetaspaceSize=512m",
            "spark.sql.shuffle.partitions": "4",
            # The tests run thousands of tiny jobs, so per-job overhead dominates the runtime.
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
