"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from tests import small_catalog
from tests.builders import collect_rows, write_folder
from trackloom import cli


def test_passes_options_to_job_and_saves_result(spark, tmp_path):
    data_dir = write_folder(tmp_path, **small_catalog.TABLES)
    result_path = str(tmp_path / "result")
    options = ["--first-year", "2020", "--last-year", "2021", "--n", "1"]
    cli.main(["prolific_artists", data_dir, *options, "--save", result_path])
    assert collect_rows(spark.read.parquet(result_path)) == [(1, "Cy", 2)]


@pytest.mark.usefixtures("spark")
def test_subsequent_runs_reuse_published_catalog(tmp_path, capsys):
    data_dir = write_folder(tmp_path, user_feed=[(1, "newcomer")])
    out_dir = str(tmp_path / "out")
    for status in ("accepted", "duplicate"):
        cli.main(["load_users", data_dir, "--out-dir", out_dir])
        assert status in capsys.readouterr().out
    cli.main(["unused_entries", out_dir])
    assert "newcomer" in capsys.readouterr().out


def test_help_and_docs_list_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)
    job_list = (Path(__file__).parents[1] / "JOBS.md").read_text()
    assert re.findall(r"^\| `(\w+)`", job_list, re.MULTILINE) == list(cli.JOBS)
