"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only. Results don't depend on these, so externally created sessions also work.
SPARK_TUNING_CONFIG = {
    "spark.ui.enabled": "false",
    # Let AQE avoid both sorts with a shuffled hash join when every partition of one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A warehouse build compiles more than the default 100 classes, most of them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few years of monthly partitions is faster on the driver than in a separate job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def start_session(
    name: str = "cofferlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's tuning defaults, overridden by `settings`."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SPARK_TUNING_CONFIG, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item concurrently, so that small Spark jobs do not leave the cluster idle.

    Results are returned in input order. If a job fails, its exception is raised after the others
    finish. Jobs inherit the caller's context, job group and tags, and can be cancelled by group or tag.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
