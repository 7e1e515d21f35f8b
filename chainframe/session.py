"""SparkSession configuration and parallelism helpers."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Without this, adaptive query execution leaves a skewed join key in a single task whenever the
# join is followed by an aggregation on the same key.
_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_DEFAULT_CONF = {
    _FORCE_SKEW_JOIN_CONF: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A sync overflows the default codegen cache, which would force recompilation on every run.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``."""
    conf = {**_DEFAULT_CONF, **(settings or {})}
    return SparkSession.builder.appName("chainframe").config(map=conf).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization on an external session, unless it is explicitly configured."""
    if spark.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_CONF, "true")


def compute_task_count(
    spark: SparkSession, total_work: int, least: int, most: int
) -> int:
    """Return a task count that caps the work per task at ``most``.

    Scales up to one task per core as long as each task gets at least ``least`` units of work.
    """
    usable_cores = min(spark.sparkContext.defaultParallelism, total_work // least)
    return max(math.ceil(total_work / most), usable_cores, 1)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that their Spark jobs run concurrently.

    Results preserve the order of ``items``. All calls finish before any exception is raised, and
    cancelling the caller's job group cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
