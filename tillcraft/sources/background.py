"""Run independent Spark jobs concurrently within one application."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


class BackgroundJobs:
    """Runs jobs in a thread pool. They inherit the caller's job group and tags, so cancellation propagates to them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._threads = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
        self._started: list[Future] = []

    def start[T](self, job: Callable[[], T]) -> Future[T]:
        """Submit a job without blocking and return its future."""
        self._started.append(
            self._threads.submit(inheritable_thread_target(self._spark)(job))
        )
        return self._started[-1]

    def wait(self) -> None:
        """Block until all jobs finish, then raise the first failure in submission order, if any."""
        self._threads.shutdown()
        self._threads = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
        for future in self._started:
            future.result()
