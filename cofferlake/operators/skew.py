"""Detect data skew by finding hot keys, which have too many rows for one task.

The data is treated as a set of equal shares, a few per shuffle partition, and a key is hot if its
rows exceed one share. There are therefore fewer hot keys than shares at any data size, so they are
safe to collect and broadcast. Detection uses a sample, which only affects where rows are
processed: results are the same whichever keys are detected.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from math import ceil
from operator import and_
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, equal_null

SHARES_PER_PARTITION = 8
SAMPLED_PER_SHARE = 16

# Sorting or grouping this many rows uses 100 to 200 MB of memory per task.
ROWS_PER_TASK = 500_000

_HOT_KEY_CACHE: ContextVar[dict] = ContextVar("hot keys found in this job")


def share_count(spark: SparkSession) -> int:
    """Return the number of shares, an upper bound on both the number of hot keys and their splits."""
    partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return SHARES_PER_PARTITION * int(
        partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by non-skewed keys, using enough partitions for `row_count` rows to fit in task memory.

    Adaptive query execution sizes tasks by compressed bytes and never exceeds the shuffle partition count.
    """
    if row_count <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, ceil(row_count / ROWS_PER_TASK)), *keys)


@contextmanager
def sampling_once() -> Iterator[None]:
    """Cache hot keys within this block or decorated job, so that repeated lookups sample a table only once."""
    token = _HOT_KEY_CACHE.set(_HOT_KEY_CACHE.get({}))
    try:
        yield
    finally:
        _HOT_KEY_CACHE.reset(token)


def describe_hot_keys(
    rows: DataFrame, keys: Sequence[str], summary: Column
) -> DataFrame | None:
    """Return one row per hot key with `summary` aggregated over its sampled rows, or None if no key is hot.

    This scans `rows` eagerly. The result is held in memory so that every stage and every retried
    task sees the same hot keys.
    """
    # `DataFrame.semanticHash` differs between two uses of functions like `nullif`; the optimized plan's does not.
    plan_hash = rows._jdf.queryExecution().optimizedPlan().semanticHash()
    lock, cached = _HOT_KEY_CACHE.get({}).setdefault(
        (plan_hash, *keys, str(summary)), (Lock(), [])
    )
    with lock:
        if not cached:
            cached.append(_sample_hot_keys(rows, keys, summary))
    return cached[0]


def _sample_hot_keys(
    rows: DataFrame, keys: Sequence[str], summary: Column
) -> DataFrame | None:
    spark = rows.sparkSession
    fraction = min(1.0, SAMPLED_PER_SHARE * share_count(spark) / max(rows.count(), 1))
    hot_keys = (
        rows.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_sampled"), summary)
        .where(f"_sampled > {SAMPLED_PER_SHARE}")
        .drop("_sampled")
    )
    arrow_table = hot_keys.toArrow()
    return (
        spark.createDataFrame(arrow_table, hot_keys.schema)
        if arrow_table.num_rows
        else None
    )


def join_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `rows` to the broadcast `hot_keys` table, which has at most one row per share.

    The join is null-safe, because null is often the most frequent key.
    """
    aliases = {key: f"_hot_{key}" for key in keys}
    condition = reduce(and_, [equal_null(key, alias) for key, alias in aliases.items()])
    return rows.join(
        broadcast(hot_keys.withColumnsRenamed(aliases)), condition, "left"
    ).drop(*aliases.values())
