"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")

MAX_THREADS = 16


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run the jobs in a thread pool and return their results in input order.

    The jobs inherit the caller's job group, so cancelling the caller cancels them. If one raises,
    the others finish before the exception propagates, so no writes continue in the background.
    """
    jobs = list(jobs)
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(min(len(jobs), MAX_THREADS)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def run_in_parallel_batches(
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> Iterator[T]:
    """Like ``run_in_parallel``, but run lazily in batches to limit the jobs and results held in memory."""
    remaining = iter(jobs)
    while batch := list(islice(remaining, MAX_THREADS)):
        yield from run_in_parallel(spark, batch)
