"""Concurrent submission of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(*actions: Callable[[], Any]) -> list:
    """Run `actions` concurrently so that small jobs do not leave the cluster underutilized.

    Results are returned in input order. An exception is raised only after all actions have finished.
    The actions inherit the caller's job group, so cancelling that group cancels them too.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with_spark_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, with_spark_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
