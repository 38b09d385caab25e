"""Submit independent Spark jobs concurrently, so that small jobs do not leave cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class JobPool(ThreadPoolExecutor):
    """A thread pool whose jobs inherit the caller's job group and tags to support cancellation."""

    def __init__(self, spark: SparkSession, max_workers: int):
        super().__init__(max_workers=max_workers)
        self._spark = spark

    def submit(self, job: Callable, /, *args, **kwargs) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(job), *args, **kwargs
        )
