"""Partition sizing, concurrent Spark actions and timeouts."""

import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from datetime import timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_PARTITION = 2_000_000

# How often to cancel a timed-out action's jobs, and how long to wait for it to stop.
_CANCEL_INTERVAL_SECONDS = 0.05
_GRACE_PERIOD_SECONDS = 3


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate a partition count, at least the default parallelism, for a stage AQE cannot size."""
    return max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_PARTITION)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently in the caller's job group.

    All actions finish before the first error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def run_with_timeout(
    spark: SparkSession, limit: timedelta, action: Callable[[], object]
) -> None:
    """Run an action, cancelling its Spark jobs and raising `TimeoutError` if it exceeds `limit`.

    A thread cannot be killed, so jobs that the action submits after the timeout are also cancelled.
    """
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    future = Future()

    def run_action() -> None:
        try:
            sc.addJobTag(job_tag)
            sc.setInterruptOnCancel(True)
            future.set_result(action())
        except BaseException as error:
            future.set_exception(error)

    def cancel_jobs() -> None:
        while not future.done():
            sc.cancelJobsWithTag(job_tag)
            wait([future], _CANCEL_INTERVAL_SECONDS)

    threading.Thread(
        target=inheritable_thread_target(spark)(run_action), daemon=True
    ).start()
    try:
        completed = wait([future], limit.total_seconds()).done
    finally:
        threading.Thread(target=cancel_jobs, daemon=True).start()
    if not completed:
        wait([future], _GRACE_PERIOD_SECONDS)
        raise TimeoutError(f"not finished within {limit}")
    future.result()
