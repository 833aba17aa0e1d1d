"""Check that large-input code paths match small-input results while limiting shuffle volume and task size."""

import pytest

from cofferlake.operators.changes import count_changes
from cofferlake.plans import purge
from cofferlake.plans.adhoc import open_warehouse
from cofferlake.quality.failures import failing_rows, store_failing_rows
from cofferlake.quality.suite import CHECKS, run_checks
from cofferlake.reports.queries import cash_flow_cube
from cofferlake.silver import customers, transactions
from cofferlake.sources.declarations import TRANSACTION
from cofferlake.sources.extracts import read_parquet_stream
from cofferlake.sources.tables import Table
from cofferlake.storage import Folder
from cofferlake.streaming.queries import stream_transaction_append
from cofferlake.streaming.transactions import (
    read_live_daily_flows,
    maintain_daily_flows,
)
from tests.bank import account, at, customer, transaction, write_extracts
from tests.compare import (
    measure_sql_metric,
    get_physical_plan,
    collect_rows,
    collect_values,
)


def test_count_changes_skips_map_side_aggregation(spark):
    old_df = spark.range(6).selectExpr("nullif(id % 3, 0) AS value")
    new_df = spark.range(5).selectExpr("nullif(id % 4, 0) AS value")
    changes_df = count_changes(old_df, new_df)
    assert (
        "HashAggregate"
        not in get_physical_plan(changes_df).split("Exchange hashpartitioning")[-1]
    )
    assert collect_rows(changes_df) == [(6, 5, 2, 1)]


def make_transactions(count):
    return [transaction(f"T{i}") for i in range(count)]


def test_deduplication_shuffles_only_transactions_with_duplicate_ids(
    spark, tmp_path, setting
):
    dirty_rows = [
        transaction(" t1", 20, modified_date=at(3)),
        transaction("T2"),
        transaction(None),
    ]
    warehouse = open_warehouse(
        spark, write_extracts(tmp_path, [*make_transactions(500), *dirty_rows])
    )
    with setting("spark.sql.autoBroadcastJoinThreshold", "1k"):
        staged_df = transactions.stage(
            warehouse.source(TRANSACTION),
            spark.sql("SELECT 'A1' account_id"),
            warehouse.rules,
        )
        assert measure_sql_metric(staged_df, "shuffleRecordsWritten") < 50
        assert collect_rows(staged_df, "tran_id", "tran_amount") == sorted(
            (f"T{n}", 20 if n == 1 else 10) for n in range(500)
        )


@pytest.fixture
def replacements(monkeypatch):
    """Capture the last DataFrame passed to `Table.replace`, keyed by table name."""
    captured, original_replace = {}, Table.replace

    def replace_spy(table, df, *args):
        captured[table.path.rpartition("/")[2]] = df
        original_replace(table, df, *args)

    monkeypatch.setattr(Table, "replace", replace_spy)
    return captured


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_purge_does_not_shuffle_retained_rows(
    spark, tmp_path, nothing_fits_broadcast, monkeypatch, replacements, broadcast_keys
):
    monkeypatch.setattr("cofferlake.operators.joins.MAX_BROADCAST_KEYS", broadcast_keys)
    table = Table(spark, str(tmp_path / "held"))
    table.replace(
        spark.range(500).selectExpr("id", "' a' || nullif(id % 100, 0) AS account_id")
    )
    purge._delete_rows(
        table,
        spark.range(3).selectExpr("'A' || nullif(id, 0) AS account_id"),
        "account_id",
    )
    assert measure_sql_metric(replacements["held"], "shuffleRecordsWritten") < 50
    assert collect_values(table.read(), "id") == [
        i for i in range(500) if i % 100 not in (1, 2)
    ]


def test_large_fact_table_is_written_without_range_repartitioning(
    warehouse_of, nothing_fits_broadcast, many_partitions, monkeypatch, replacements
):
    monkeypatch.setattr("cofferlake.plans.warehouse.FEW_TRANSACTIONS_BYTES", 0)
    warehouse = warehouse_of(
        account("A1"), *make_transactions(500), transaction("LATER", created=at(40))
    )
    warehouse.publish_all(["stg_account", "stg_hist_transactional", "fct_transactions"])
    assert "rangepartitioning" not in get_physical_plan(
        replacements["fct_transactions"]
    )
    fact_df = warehouse["fct_transactions"]
    assert collect_rows(
        fact_df.groupBy("tran_month", "cust_id").count(), "cust_id", "count"
    ) == [("C1", 1), ("C1", 500)]
    assert (
        len([path for path in fact_df.inputFiles() if "tran_month=2024-03" in path])
        > 10
    )


def test_cube_partition_count_scales_with_customer_count(
    spark, warehouse_of, monkeypatch
):
    monkeypatch.setattr("cofferlake.operators.skew.ROWS_PER_TASK", 8)
    customer_indices = range(spark.sparkContext.defaultParallelism + 10)
    account_rows = [account(f"A{i}", customer_id=f"C{i}") for i in customer_indices]
    transaction_rows = [
        transaction(f"T{i}", account_id=f"A{i}") for i in customer_indices
    ]
    cube_df = cash_flow_cube(spark, warehouse_of(*account_rows, *transaction_rows))
    assert f", {len(customer_indices)}), REPARTITION_BY_NUM" in get_physical_plan(
        cube_df
    )
    assert collect_rows(cube_df, "rolled_up", "customer_count") == [
        (grouping_id, len(customer_indices)) for grouping_id in range(8)
    ]


@pytest.mark.parametrize(("broadcast_keys", "is_shuffled"), [(0, True), (10, False)])
def test_validation_avoids_shuffle_when_unknown_accounts_fit_broadcast(
    warehouse_of, nothing_fits_broadcast, monkeypatch, broadcast_keys, is_shuffled
):
    monkeypatch.setattr("cofferlake.operators.joins.MAX_BROADCAST_KEYS", broadcast_keys)
    invalid_rows = [
        transaction("X1", account_id="A9"),
        transaction("X2", account_id=None),
        transaction("X3", -1),
    ]
    warehouse = warehouse_of(account("A1"), *make_transactions(200), *invalid_rows)
    cleaned_df = transactions.clean(warehouse.source(TRANSACTION))
    validated_df = transactions.validate(
        cleaned_df, warehouse.accounts().select("account_id")
    )
    assert (
        measure_sql_metric(validated_df, "shuffleRecordsWritten") > 0
    ) == is_shuffled
    assert collect_values(validated_df, "reject_reason") == [
        "NEGATIVE_AMOUNT",
        *["UNKNOWN_ACCOUNT"] * 2,
        *[None] * 200,
    ]


def test_large_append_limits_task_size_despite_hot_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cofferlake.operators.skew.ROWS_PER_TASK", 40)
    duplicates = [transaction("T1", 99, landed_at=at(3))] * 300
    stored_df = stream_transaction_append(
        spark,
        write_extracts(tmp_path, [account("A1"), *make_transactions(500), *duplicates]),
    )
    assert collect_rows(stored_df, "tran_id", "tran_amount") == sorted(
        (f"T{i}", 10) for i in range(500)
    )
    assert (
        max(collect_values(stored_df.groupBy("_metadata.file_name").count(), "count"))
        < 60
    )


def test_table_uses_less_storage_than_default_parquet_write(spark, tmp_path):
    df = spark.range(0, 50_000, 1, 1).selectExpr("'TX' || lpad(id, 13, '0') AS tran_id")
    df.write.parquet(str(tmp_path / "plain"))
    Table(spark, str(tmp_path / "table")).replace(df)
    folder = Folder(spark, str(tmp_path))
    assert folder.size("table") < 0.7 * folder.size("plain")


@pytest.mark.parametrize("job", [run_checks, store_failing_rows])
def test_checks_clean_customers_once(
    warehouse_of, nothing_fits_broadcast, monkeypatch, job
):
    clean_calls, original_clean = [], customers.clean
    monkeypatch.setattr(
        customers,
        "clean",
        lambda raw_df: clean_calls.append(raw_df) or original_clean(raw_df),
    )
    checks = [
        check
        for check in CHECKS
        if check.column == "cust_id" and check.model != "dim_customer"
    ]
    warehouse = warehouse_of(
        customer("C1"), customer(" c1"), account("A1"), account("A2", customer_id="C9")
    )
    failure_counts = job(warehouse, checks)
    assert len(clean_calls) == 1
    assert (
        sum(failure_counts.values())
        if failure_counts
        else failing_rows(warehouse).count()
    ) == 1


def test_large_daily_flows_batch_limits_task_size(
    spark, tmp_path, nothing_fits_broadcast, monkeypatch
):
    monkeypatch.setattr("cofferlake.operators.skew.ROWS_PER_TASK", 25)
    dirty_rows = [
        transaction("T1", 99, landed_at=at(3)),
        transaction("X1", account_id="A9"),
    ]
    extracts = write_extracts(
        tmp_path, [account("A1"), *make_transactions(500), *dirty_rows]
    )
    warehouse = open_warehouse(spark, extracts)
    maintain_daily_flows(
        read_parquet_stream(spark, extracts, TRANSACTION), warehouse
    ).awaitTermination()
    assert collect_rows(
        read_live_daily_flows(warehouse), "txn_count", "inflow_npr"
    ) == [(500, 5000)]
    processed_df = warehouse.table_in("streams", "daily_flows_counted").read()
    assert (
        max(
            collect_values(processed_df.groupBy("_metadata.file_name").count(), "count")
        )
        < 60
    )
