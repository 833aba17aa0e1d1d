"""Predefined queries that replay incremental runs over a folder of extracts into a new warehouse."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cofferlake.incremental.lateness import profile_arrival_delays
from cofferlake.incremental.loads import (
    append_transactions,
    select_changed_accounts,
    merge_accounts,
    select_recent_transactions,
)
from cofferlake.incremental.replay import replay_runs, with_run_numbers
from cofferlake.incremental.schedule import CATCH_UP_RUNS, Run
from cofferlake.plans.adhoc import DataSource, open_warehouse
from cofferlake.plans.warehouse import Warehouse
from cofferlake.sources.declarations import TRANSACTION

# Two schema versions of a minimal account model. V2 drops the scheme code, widens the balance type and adds the lien.
ACCOUNT_COLUMNS_V1 = (
    "account_id",
    "branch_id",
    "schm_code",
    "account_balance",
    "lchg_time",
)
ACCOUNT_COLUMNS_V2 = (
    "account_id",
    "branch_id",
    "CAST(account_balance AS decimal(18,2)) AS account_balance",
    "lchg_time",
    "lien_amt",
)


def incremental_merge(
    spark: SparkSession, folder: str, runs: Sequence[Run] = CATCH_UP_RUNS
) -> DataFrame:
    """Return Silver accounts after every run has upserted the records changed since the high watermark."""
    return replay_runs(spark, folder, merge_accounts, runs=runs)["stg_account"]


def incremental_append(
    spark: SparkSession, folder: str, runs: Sequence[Run] = CATCH_UP_RUNS
) -> DataFrame:
    """Return Silver transactions after every run has appended new records, with a lookback for late arrivals."""
    return replay_runs(spark, folder, merge_accounts, append_transactions, runs=runs)[
        "stg_hist_transactional"
    ]


def incremental_watermark(
    spark: SparkSession, folder: str, runs: Sequence[Run] = CATCH_UP_RUNS
) -> DataFrame:
    """Dry-run the last merge: return the raw account records it would select after the preceding runs."""
    warehouse = replay_runs(spark, folder, merge_accounts, runs=runs[:-1])
    return select_changed_accounts(warehouse, runs[-1]).selected


def incremental_lookback(
    spark: SparkSession, folder: str, runs: Sequence[Run] = CATCH_UP_RUNS
) -> DataFrame:
    """Dry-run the last append: return the raw transactions it would select after the preceding runs."""
    warehouse = replay_runs(
        spark, folder, merge_accounts, append_transactions, runs=runs[:-1]
    )
    return select_recent_transactions(warehouse, runs[-1]).selected


def incremental_schema_sync(
    spark: SparkSession,
    folder: str,
    runs: Sequence[Run] = CATCH_UP_RUNS,
    old_columns: Sequence[str] = ACCOUNT_COLUMNS_V1,
    new_columns: Sequence[str] = ACCOUNT_COLUMNS_V2,
) -> DataFrame:
    """Preview schema evolution: return the account table after the last run merges with `new_columns`."""

    def merge(warehouse: Warehouse, run: Run) -> None:
        merge_accounts(
            warehouse, run, columns=new_columns if run == runs[-1] else old_columns
        )

    return replay_runs(spark, folder, merge, runs=runs)["stg_account"]


def late_arrival_profile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return transaction arrival delays in days and the share that each lookback length would capture."""
    return profile_arrival_delays(open_warehouse(spark, data).source(TRANSACTION))
