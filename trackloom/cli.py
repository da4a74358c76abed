"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from trackloom.plans.browse import catalog_jobs, feed_jobs
from trackloom.plans.discovery import jobs as discovery
from trackloom.plans.ingest import jobs as ingest
from trackloom.plans.integrity import jobs as integrity
from trackloom.plans.reports import jobs as reports
from trackloom.session import build_session
from trackloom.sources.scratch import scratch_scope
from trackloom.streaming import jobs as streaming

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    ingest, integrity, reports, discovery, streaming, catalog_jobs, feed_jobs
)

_OPTION_TYPES = {type(None): str, tuple: json.loads}
_OPTION_HELP = {
    "out_dir": "where to publish or continue; default: a new place in spark.checkpoint.dir",
    "feed_dir": "the folder with the feeds; default: data_dir",
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trackloom", description="Run a job over a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="a published catalog, or a folder of tables NAME.parquet"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result there, as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            default = parameter.default
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_OPTION_TYPES.get(type(default), type(default)),
                default=default,
                help=_OPTION_HELP.get(parameter.name, "default: %(default)s"),
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job, and write its result to a new directory or show its first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("trackloom").setLevel(logging.INFO)
    spark = build_session(f"trackloom {job_name}")
    with scratch_scope():
        result_df = jobs[job_name](spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(truncate=60)
