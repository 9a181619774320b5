"""Run independent Spark actions concurrently to keep cores busy during query planning and straggler tasks."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` concurrently and return their results in order.

    The first runs in the calling thread; the rest run in worker threads that inherit its job group.
    Exceptions propagate only after all actions finish, so no write is still in flight when the caller retries.
    """
    first_action, *other_actions = actions
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        return [first_action(), *(future.result() for future in futures)]
