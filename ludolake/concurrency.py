"""Helpers to retry Spark jobs and run them concurrently, so small jobs do not leave cores idle."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PARALLEL_LOADS_SETTING = "spark.ludolake.parallelLoads"
DEFAULT_PARALLEL_LOADS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")

logger = logging.getLogger(__name__)


def retry_once(load_fn: Callable[[], Result], name: str) -> Result:
    """Run an idempotent load, retrying once on failure. A second failure is raised."""
    try:
        return load_fn()
    except Exception:
        logger.warning("Loading %s failed; trying once more", name, exc_info=True)
        return load_fn()


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit one job per item to a thread pool, in order, and return the results in that order.

    After a failure, pending jobs are skipped. Running jobs finish before the exception is raised.
    """
    failed = threading.Event()

    def run_unless_failed(item: Item) -> Result | None:
        if failed.is_set():
            return None
        try:
            return job(item)
        except BaseException:
            failed.set()
            raise

    max_workers = int(
        spark.conf.get(PARALLEL_LOADS_SETTING, str(DEFAULT_PARALLEL_LOADS))
    )
    with ThreadPoolExecutor(max_workers) as pool:
        # Each job gets its own copy of the caller's job group and other thread-local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_unless_failed), item)
            for item in items
        ]
    return [future.result() for future in futures]
