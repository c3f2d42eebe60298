"""Submit independent Spark jobs concurrently, so that a small job doesn't leave the cluster idle.

The jobs inherit the caller's job group and tags, so cancelling the caller cancels them too. If a job fails,
its exception is raised once the jobs already submitted have finished.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Apply ``func`` to every item in a thread pool and return the results in input order.

    Each item is submitted as soon as it is yielded, so a generator's own work overlaps with the running calls.
    """
    futures = []
    with ThreadPoolExecutor(max_workers) as pool:
        for item in items:
            futures.append(pool.submit(inheritable_thread_target(spark)(func), item))
            if any(future.done() and future.exception() for future in futures):
                break
    return [future.result() for future in futures]
