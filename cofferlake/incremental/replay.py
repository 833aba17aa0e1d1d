"""Replay a schedule over a folder of extracts to reproduce what its runs would have stored.

Extracts record each row's landing time, so each run reads only the rows available at that point. A
warehouse passed instead of a folder already has its own run history and is returned unchanged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col

from cofferlake.functions.dates import timestamp_ntz_literal
from cofferlake.incremental.schedule import CATCH_UP_RUNS, Run
from cofferlake.plans.adhoc import DataSource, open_warehouse
from cofferlake.plans.warehouse import Warehouse


def replay_runs(
    spark: SparkSession,
    data: DataSource,
    *jobs: Callable[[Warehouse, Run], None],
    runs: Sequence[Run] = CATCH_UP_RUNS
) -> Warehouse:
    """Create a warehouse over the folder and execute the jobs in order for each run."""
    if isinstance(data, Warehouse):
        return data
    warehouse = open_warehouse(spark, data)
    for run in runs:
        for job in jobs:
            job(warehouse, run)
    return warehouse


def with_run_numbers(log_df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Replace a log's `run_time` column with `run_no`, the run's 1-based position in `runs`."""
    run_number = array_position(
        array(*[timestamp_ntz_literal(run.time) for run in runs]), col("run_time")
    ).cast("int")
    return log_df.withColumn("run_time", run_number).withColumnRenamed(
        "run_time", "run_no"
    )
