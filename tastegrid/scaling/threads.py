"""Submit independent Spark jobs concurrently to make use of otherwise idle cores."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class BackgroundExecutor:
    """Run actions on background threads that inherit the caller's job group and scratch scope."""

    def __init__(self, spark: SparkSession, max_workers: int = 4) -> None:
        self._spark = spark
        self._pool = ThreadPoolExecutor(max_workers)
        self._started: list[Future] = []

    def start(self, action: Callable) -> None:
        thread_target = inheritable_thread_target(self._spark)(action)
        self._started.append(self._pool.submit(copy_context().run, thread_target))

    def finish(self) -> list:
        """Wait for all actions, then return their results or raise the first error."""
        self._pool.shutdown()
        return [future.result() for future in self._started]


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run actions concurrently and return their results in order."""
    executor = BackgroundExecutor(spark)
    for action in actions:
        executor.start(action)
    return executor.finish()
