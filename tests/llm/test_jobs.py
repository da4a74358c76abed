"""Test the CLI for the text jobs."""

from trackloom import cli
from trackloom.llm import jobs


def test_help_lists_all_jobs():
    help_text = cli.build_parser(cli.discover_jobs(jobs)).format_help()
    assert all(name in help_text for name in cli.discover_jobs(jobs))
