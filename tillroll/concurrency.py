"""Run independent job steps concurrently, so that small steps do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the steps in threads that inherit the caller's job group, and return results in order.

    If a step fails, its exception is raised after the other steps have finished.
    """
    with ThreadPoolExecutor() as pool:
        # Wrap each step separately: Spark records the running query in the inherited local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def once(step: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize a shared step. The first caller runs it; concurrent callers block until it finishes."""
    cached_step, lock = cache(step), Lock()

    def get_result() -> Result:
        with lock:
            return cached_step()

    return get_result
