"""Check that streaming jobs produce the expected results regardless of micro-batch boundaries and restarts."""

import os
import random
import shutil
from bisect import bisect
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cofferlake.plans.adhoc import open_warehouse
from cofferlake.sources.declarations import ACCOUNT, RAW_TABLES_BY_NAME, TRANSACTION
from cofferlake.sources.extracts import read_parquet_stream
from cofferlake.streaming import accounts, monitor, queries, transactions
from tests import bank
from tests.bank import account, at, rate, transaction
from tests.compare import (
    assert_matches_sql,
    run_duckdb_query,
    collect_rows,
    collect_values,
)

ROWS = bank.tangled(seed=2)


@pytest.fixture(scope="module")
def extracts(tmp_path_factory):
    return bank.write_extracts(tmp_path_factory.mktemp("extracts"), ROWS)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes each list of rows to a file and runs a job over all files, one per micro-batch."""

    def run(job, warehouse, table, *batches):
        source_dir = tmp_path / f"{table.name}.parquet"
        source_dir.mkdir(exist_ok=True)
        for rows in batches:
            file_index = len(list(source_dir.iterdir()))
            pq.write_table(
                bank.make_arrow_table(table, rows),
                Path(source_dir, f"{file_index}.parquet"),
            )
            os.utime(
                Path(source_dir, f"{file_index}.parquet"),
                (file_index + 1, file_index + 1),
            )
        job(
            read_parquet_stream(spark, str(tmp_path), table, files_per_batch=1),
            warehouse,
        ).awaitTermination()

    return run


@pytest.fixture
def streamed(spark, extracts, feed, stopped_at):
    """Return a helper that streams a table in three batches, failing the second just before it writes `fail_at_table`."""

    def run(job, table, fail_at_table, in_landing_order):
        rng, batches = random.Random(0), [[], [], []]
        for row in ROWS:
            if row[0] is table:
                batch_index = bisect(
                    [datetime(2025, 1, 1), datetime(2025, 7, 1)], row[1]["landed_at"]
                )
                batches[batch_index if in_landing_order else rng.randrange(3)].append(
                    row
                )
        warehouse = open_warehouse(spark, extracts)
        feed(job, warehouse, table, batches[0])
        with stopped_at(fail_at_table):
            feed(job, warehouse, table, batches[1])
        feed(job, warehouse, table, batches[2])
        return warehouse

    return run


def test_account_merge(streamed, extracts):
    warehouse = streamed(
        accounts.merge_accounts, ACCOUNT, "stg_account", in_landing_order=False
    )
    assert_matches_sql(warehouse["stg_account"], extracts, "stream_account_merge")


def test_account_history(streamed, extracts):
    warehouse = streamed(
        accounts.maintain_history,
        ACCOUNT,
        "live_account_history",
        in_landing_order=False,
    )
    assert_matches_sql(
        accounts.read_live_history(warehouse), extracts, "history_backfill"
    )


def test_monthly_kpis(streamed, extracts, nothing_fits_broadcast):
    job = transactions.maintain_monthly_kpis
    warehouse = streamed(
        job, TRANSACTION, "latest_transaction_versions", in_landing_order=False
    )
    assert_matches_sql(
        transactions.read_live_monthly_kpis(warehouse), extracts, "monthly_flows"
    )


@pytest.mark.parametrize("in_landing_order", [True, False])
def test_transaction_append(streamed, extracts, in_landing_order):
    warehouse = streamed(
        transactions.append_transactions,
        TRANSACTION,
        "stg_hist_transactional",
        in_landing_order,
    )
    assert_matches_sql(
        warehouse["stg_hist_transactional"], extracts, "stream_transaction_append"
    )
    late_count = sum(
        row["is_late"] for row in run_duckdb_query(extracts, "transaction_rows")
    )
    assert transactions.late_rows(warehouse).read().count() == late_count


@pytest.mark.parametrize("in_landing_order", [True, False])
def test_daily_flows(streamed, extracts, in_landing_order):
    warehouse = streamed(
        transactions.maintain_daily_flows,
        TRANSACTION,
        "daily_flows_counted",
        in_landing_order,
    )
    assert_matches_sql(
        transactions.read_live_daily_flows(warehouse),
        extracts,
        "stream_branch_daily_flows",
    )


@pytest.mark.parametrize(
    "name", ["stream_transaction_append", "stream_branch_daily_flows"]
)
def test_builtin_streams_process_out_of_order_files_one_per_batch(
    spark, extracts, tmp_path, nothing_fits_broadcast, name
):
    for table in RAW_TABLES_BY_NAME.keys() - {TRANSACTION.name}:
        shutil.copy(Path(extracts, f"{table}.parquet"), tmp_path)
    source_dir = tmp_path / f"{TRANSACTION.name}.parquet"
    arrow_table = bank.make_arrow_table(TRANSACTION, ROWS)
    source_dir.mkdir()
    for file_index in range(3):
        pq.write_table(arrow_table[file_index::3], source_dir / f"{file_index}.parquet")
    assert_matches_sql(
        getattr(queries, name)(spark, str(tmp_path), files_per_batch=1), extracts, name
    )


def test_daily_flows_use_earliest_landed_version_when_files_are_out_of_order(
    feed, warehouse_of
):
    warehouse = warehouse_of(account("A1"))
    batches = [[transaction("T1", day, at(day))] for day in (5, 3, 4, 1)]
    feed(transactions.maintain_daily_flows, warehouse, TRANSACTION, *batches)
    assert collect_rows(transactions.read_live_daily_flows(warehouse)) == [
        ("B1", at(1).date(), 1, 1, 0)
    ]


def test_raw_accounts_are_read_once_across_batches(feed, warehouse_of):
    base_warehouse = warehouse_of(account("A1"))
    tables_read = []
    warehouse = replace(
        base_warehouse,
        source=lambda table: tables_read.append(table) or base_warehouse.source(table),
    )
    feed(
        transactions.append_transactions,
        warehouse,
        TRANSACTION,
        [transaction("T1")],
        [transaction("T2")],
    )
    assert tables_read.count(ACCOUNT) == 1


def test_running_monitor_picks_up_accounts_added_after_start(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of(account("A1"))
    source_dir = tmp_path / f"{TRANSACTION.name}.parquet"
    source_dir.mkdir()
    streaming_query = monitor.monitor_quality(
        read_parquet_stream(spark, str(tmp_path), TRANSACTION),
        warehouse,
        "100 milliseconds",
    )
    try:
        for day in (1, 2):
            batch = bank.make_arrow_table(
                TRANSACTION, [transaction("T1", created=at(day), account_id="A2")]
            )
            pq.write_table(batch, tmp_path / "landing")
            (tmp_path / "landing").rename(source_dir / f"{day}.parquet")
            streaming_query.processAllAvailable()
            warehouse_of(account("A1"), account("A2")).publish("stg_account")
    finally:
        streaming_query.stop()
    unknown_account_counts = collect_rows(
        monitor.get_daily_quality_table(warehouse).read(),
        "landed_date",
        "unknown_account",
    )
    assert unknown_account_counts == [(at(1).date(), 1), (at(2).date(), 0)]


def test_quality_monitor(streamed, extracts):
    warehouse = streamed(
        monitor.monitor_quality,
        TRANSACTION,
        "transactions_by_landing_day",
        in_landing_order=False,
    )
    assert_matches_sql(
        monitor.get_daily_quality_table(warehouse).read(),
        extracts,
        "stream_quality_monitor",
    )


def test_late_arriving_records_split_or_remove_history_versions(feed, warehouse_of):
    warehouse = warehouse_of()
    on_time_rows = [
        account("A1", 1, at(1)),
        account("A1", 1, at(3)),
        account("A2", 1, at(1)),
        account("A2", 2, at(2)),
    ]
    feed(
        accounts.maintain_history,
        warehouse,
        ACCOUNT,
        on_time_rows,
        [account("A1", 2, at(2)), account("A2", 1, at(2))],
    )
    assert collect_rows(
        accounts.read_live_history(warehouse),
        "account_id",
        "valid_from",
        "valid_to",
        "account_balance",
    ) == [
        ("A1", at(1), at(2), 1),
        ("A1", at(2), at(3), 2),
        ("A1", at(3), None, 1),
        ("A2", at(1), None, 1),
    ]


def test_corrections_drop_empty_months_and_null_totals_without_fx_rate(
    feed, warehouse_of
):
    warehouse = warehouse_of(account("A1"))
    original_rows = [transaction("T1", 5, at(1)), transaction("T2", 7, at(40))]
    corrected_rows = [
        transaction("T1", -5, at(1), modified_date=at(50)),
        transaction("T2", 7, at(41), tran_crncy="CHF"),
    ]
    feed(
        transactions.maintain_monthly_kpis,
        warehouse,
        TRANSACTION,
        original_rows,
        corrected_rows,
    )
    assert collect_rows(transactions.read_live_monthly_kpis(warehouse)) == [
        ("2024-04", 1, None, None)
    ]


def test_corrected_transaction_is_retracted_at_original_fx_rate(feed, warehouse_of):
    for day, usd_rate in [(1, 100), (2, 120)]:
        warehouse = warehouse_of(account("A1"), rate("USD", usd_rate))
        version = transaction("T1", day, at(day), tran_crncy="USD")
        feed(transactions.maintain_monthly_kpis, warehouse, TRANSACTION, [version])
    assert collect_rows(transactions.read_live_monthly_kpis(warehouse)) == [
        ("2024-03", 1, 240, 240)
    ]


def test_new_file_with_old_modification_time_is_not_skipped(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of()
    source_dir = tmp_path / f"{ACCOUNT.name}.parquet"
    source_dir.mkdir()
    for account_id, modified_at in {"A1": at(100), "A2": at(1)}.items():
        pq.write_table(
            bank.make_arrow_table(ACCOUNT, [account(account_id)]),
            source_dir / f"{account_id}.parquet",
        )
        os.utime(source_dir / f"{account_id}.parquet", (modified_at.timestamp(),) * 2)
        accounts.merge_accounts(
            read_parquet_stream(spark, str(tmp_path), ACCOUNT), warehouse
        ).awaitTermination()
    assert collect_values(warehouse["stg_account"], "account_id") == ["A1", "A2"]
