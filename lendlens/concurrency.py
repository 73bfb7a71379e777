"""Run independent Spark actions concurrently, as MLlib's tuners do."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 6

# Fraction of Spark memory for caching. Leaves headroom for execution and uneven block placement.
_CACHE_MEMORY_FRACTION = 1 / 3

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run the actions under the caller's job group and return their results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        return list(
            pool.map(operator.call, map(inheritable_thread_target(spark), actions))
        )


def max_concurrency_for_cache(spark: SparkSession, cached_bytes: int) -> int:
    """Return how many concurrent actions can each cache ``cached_bytes`` without eviction."""
    capacity = int(
        _CACHE_MEMORY_FRACTION * _storage_bytes(spark) / max(cached_bytes, 1)
    )
    return min(max(capacity, 1), MAX_CONCURRENT_ACTIONS)


def _storage_bytes(spark: SparkSession) -> int:
    """Return the total storage memory of the driver and executors, in bytes."""
    statuses = spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    return sum(statuses.apply(i)._1() for i in range(statuses.size()))
