"""Submit independent Spark jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_in_parallel(
    spark: SparkSession, tasks: Iterable[Callable[[], T]], workers: int | None = None
) -> list[T]:
    """Run ``tasks`` on at most ``workers`` threads and return their results in order.

    The threads inherit the caller's job group and tags, so cancellation propagates to their jobs.
    On failure, running tasks finish and pending ones are cancelled before the error is raised.
    """
    tasks = list(tasks)
    workers = min(workers or len(tasks), len(tasks))
    if workers <= 1:
        return [task() for task in tasks]
    pool = ThreadPoolExecutor(workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


class ThreadSafeCache:
    """Cache that computes each value once, blocking concurrent callers on a per-key lock."""

    def __init__(self) -> None:
        self._locks: dict[Hashable, threading.Lock] = {}
        self._values: dict[Hashable, object] = {}

    def get(self, key: Hashable, factory: Callable[[], T]) -> T:
        """Return the cached value for ``key``, calling ``factory`` on a cache miss."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._values:
                self._values[key] = factory()
            return self._values[key]
