"""Predefined queries on account history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cofferlake.history import snapshots
from cofferlake.history.backfill import build_account_history, history_table
from cofferlake.incremental.loads import merge_accounts
from cofferlake.incremental.replay import replay_runs
from cofferlake.incremental.schedule import CATCH_UP_RUNS, Run
from cofferlake.plans.adhoc import DataSource, open_warehouse
from cofferlake.sources.declarations import ACCOUNT


def snapshot_scd2(
    spark: SparkSession, data: DataSource, runs: Sequence[Run] = CATCH_UP_RUNS
) -> DataFrame:
    """Merge and snapshot accounts for each run, then return the stored SCD Type 2 history."""
    warehouse = replay_runs(
        spark, data, merge_accounts, snapshots.take_snapshot, runs=runs
    )
    return snapshots.snapshot_table(warehouse).read().drop("is_open")


def snapshot_current(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each account's current version and version count from the snapshot table."""
    return snapshots.get_current_versions(snapshot_scd2(spark, data))


def account_history(
    spark: SparkSession, data: DataSource, account_id: str = "AC00000001"
) -> DataFrame:
    """Return one account's versions from the snapshot table, oldest first."""
    return snapshots.get_balance_history(snapshot_scd2(spark, data), account_id)


def snapshot_as_of(
    spark: SparkSession, data: DataSource, time: datetime = CATCH_UP_RUNS[1].time
) -> DataFrame:
    """Return each account's snapshot version as of `time`, for reproducing point-in-time reports."""
    return snapshots.get_versions_as_of(snapshot_scd2(spark, data), time)


def snapshot_movements(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count new, closed and reopened accounts, and branch, product and balance changes, per snapshot."""
    return snapshots.count_snapshot_changes(snapshot_scd2(spark, data))


def history_backfill(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rebuild and return the full account history from all raw account states, versioned by change timestamp."""
    warehouse = open_warehouse(spark, data)
    table = history_table(warehouse)
    table.replace(build_account_history(warehouse.source(ACCOUNT)))
    return table.read()
