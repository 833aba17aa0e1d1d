"""Predefined queries that stream all files of an extract into a new warehouse and return the resulting data.

`files_per_batch` limits the micro-batch size; by default, all available files are processed in one batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cofferlake.plans.adhoc import open_warehouse
from cofferlake.plans.warehouse import Warehouse
from cofferlake.sources.declarations import ACCOUNT, TRANSACTION, RawTable
from cofferlake.sources.extracts import read_parquet_stream
from cofferlake.streaming import accounts, monitor, transactions


def _run_stream_to_completion(
    spark: SparkSession,
    folder: str,
    table: RawTable,
    job: Callable[[DataFrame, Warehouse], StreamingQuery],
    files_per_batch: int | None,
) -> Warehouse:
    warehouse = open_warehouse(spark, folder)
    job(
        read_parquet_stream(spark, folder, table, files_per_batch), warehouse
    ).awaitTermination()
    return warehouse


def stream_account_merge(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream accounts into Silver and return the latest valid state of each."""
    return _run_stream_to_completion(
        spark, folder, ACCOUNT, accounts.merge_accounts, files_per_batch
    )["stg_account"]


def stream_account_history(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the account history, with each state inserted at its change time regardless of how late it arrived."""
    return accounts.read_live_history(
        _run_stream_to_completion(
            spark, folder, ACCOUNT, accounts.maintain_history, files_per_batch
        )
    )


def stream_transaction_append(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return Silver transactions, deduplicated by earliest arrival. Late rows are quarantined."""
    warehouse = _run_stream_to_completion(
        spark, folder, TRANSACTION, transactions.append_transactions, files_per_batch
    )
    return warehouse["stg_hist_transactional"]


def stream_monthly_kpis(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the monthly transaction KPIs, accounting for duplicates and corrections."""
    warehouse = _run_stream_to_completion(
        spark, folder, TRANSACTION, transactions.maintain_monthly_kpis, files_per_batch
    )
    return transactions.read_live_monthly_kpis(warehouse)


def stream_branch_daily_flows(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return each branch's daily inflow and outflow in NPR, excluding late transactions."""
    warehouse = _run_stream_to_completion(
        spark, folder, TRANSACTION, transactions.maintain_daily_flows, files_per_batch
    )
    return transactions.read_live_daily_flows(warehouse)


def stream_quality_monitor(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the raw transaction row count and the violation count for each quality check, per landing date."""
    return monitor.get_daily_quality_table(
        _run_stream_to_completion(
            spark, folder, TRANSACTION, monitor.monitor_quality, files_per_batch
        )
    ).read()
