"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in submission order.

    A small dimension table cannot saturate a cluster, so writing tables sequentially leaves
    executors idle. All actions finish before the first failure is raised, so no write is still in
    flight when a caller retries.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
    return [future.result() for future in futures]
