"""Run independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions concurrently and return their results in input order.

    Executors left idle by one write can then work on another. The actions inherit the caller's
    job group, so cancelling the group also cancels them. Waits for all actions to finish before
    propagating any exception.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        # Wrap each action separately so it gets its own copy of the caller's local properties.
        wrapped_actions = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
    return [future.result() for future in futures]
