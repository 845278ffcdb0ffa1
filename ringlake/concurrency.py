"""Run Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(*actions: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    The actions inherit the caller's job group, so cancelling the group cancels them. Results are returned
    in input order, and an exception is raised only after all actions have finished.
    """
    with_inherited_context = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(with_inherited_context(action)) for action in actions]
    return [future.result() for future in futures]
