"""Run independent Spark jobs concurrently so that one job's straggler tasks do not leave the cluster idle."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply `func` to each item on up to `max_workers` threads that inherit the job group and scheduler pool."""
    tasks = [partial(inheritable_thread_target(spark)(func), item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(lambda task: task(), tasks))


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Result]) -> list[Result]:
    """Run `funcs` concurrently and return their results in input order."""
    return map_concurrently(spark, lambda func: func(), funcs)


class ResourceBudget:
    """A weighted semaphore that limits the use of a shared resource, such as cluster memory, across threads."""

    def __init__(self) -> None:
        self._taken = 0
        self._returned = threading.Condition()

    @contextmanager
    def taking(self, amount: int, limit: int) -> Iterator[None]:
        """Reserve `amount` for the duration of the context, blocking until total usage would fit within `limit`.

        A request larger than `limit` waits until nothing else is reserved, then runs exclusively.
        """
        with self._returned:
            self._returned.wait_for(
                lambda: self._taken == 0 or self._taken + amount <= limit
            )
            self._taken += amount
        try:
            yield
        finally:
            with self._returned:
                self._taken -= amount
                self._returned.notify_all()
