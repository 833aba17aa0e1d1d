from dataclasses import dataclass, field
from datetime import date

import pytest
from pyspark.sql.functions import lit

from cofferlake import Warehouse, parquet_source
from cofferlake.gold import queries as gold
from cofferlake.history.snapshots import snapshot_table
from cofferlake.incremental.schedule import Run
from cofferlake.plans.catalog import MODELS, group_by_dependency_level, with_descendants
from cofferlake.quality.generic import CheckFailed
from cofferlake.quality.suite import CHECKS, get_report_table
from tests.bank import account, at, card, customer, transaction, write_extracts
from tests.compare import measure_sql_metric, get_physical_plan, collect_values

VALID_BANK_ROWS = [
    customer("C1"),
    account("A1"),
    account("A2", -50, scheme="LD"),
    card("K1"),
    transaction("T1"),
]


@dataclass(frozen=True)
class CorruptedWarehouse(Warehouse):
    """A warehouse that overrides selected models with replacement DataFrames."""

    replacements: dict = field(default_factory=dict)

    def __getitem__(self, name):
        return (
            self.replacements[name]
            if name in self.replacements
            else super().__getitem__(name)
        )


def with_value(column, value):
    return lambda df: df.withColumn(column, lit(value).cast(df.schema[column].dataType))


def test_models_are_topologically_sorted():
    visited = set()
    for level in group_by_dependency_level(MODELS):
        assert all(visited.issuperset(MODELS[name].parents) for name in level)
        visited.update(level)
    assert visited == set(MODELS)
    assert with_descendants(["stg_card"]) == {
        "stg_card",
        "dim_card",
        "kpi_account",
        "kpi_summary",
    }


# Synthetic corruption cases: (check name, checked model, checked column, model to corrupt, corruption function).
CORRUPTION_CASES = [
    ("unique", "dim_card", "card_number", "dim_card", lambda df: df.union(df)),
    (
        "not_null",
        "fx_rates",
        "rate_to_npr",
        "fx_rates",
        with_value("rate_to_npr", None),
    ),
    (
        "accepted_values",
        "stg_card",
        "card_type",
        "stg_card",
        with_value("card_type", ""),
    ),
    (
        "relationships",
        "fct_transactions",
        "account_id",
        "dim_account",
        lambda df: df.limit(0),
    ),
    ("fx_rates_positive", "fx_rates", "*", "fx_rates", with_value("rate_to_npr", 0)),
    (
        "no_negative_non_loan",
        "stg_account",
        "*",
        "stg_account",
        with_value("schm_type", "SA"),
    ),
    ("accounts_reconcile", "stg_account", "*", "stg_account", lambda df: df.limit(1)),
    (
        "scheme_matches_product",
        "stg_account",
        "*",
        "stg_product",
        with_value("schm_type", "RD"),
    ),
    (
        "transactions_reconcile",
        "stg_hist_transactional",
        "*",
        "stg_hist_transactional",
        with_value("tran_id", "X"),
    ),
    (
        "fx_coverage",
        "stg_hist_transactional",
        "*",
        "stg_account",
        with_value("acct_crncy_code", "CHF"),
    ),
    (
        "converted_amounts_not_null",
        "fct_transactions",
        "*",
        "fct_account_balance",
        with_value("balance_npr", None),
    ),
    (
        "deposits_reconcile",
        "kpi_account",
        "*",
        "kpi_account",
        lambda df: df.where("grain <> 'BRANCH'"),
    ),
    (
        "casa_ratio_bounds",
        "kpi_summary",
        "*",
        "kpi_summary",
        with_value("kpi_value", 1.0001),
    ),
    (
        "all_kpis_present",
        "kpi_summary",
        "*",
        "kpi_transactions",
        lambda df: df.where("kpi_code <> 'TXN_VALUE'"),
    ),
]


def test_corruption_cases_cover_every_check_type():
    assert {case[0] for case in CORRUPTION_CASES} == {check.name for check in CHECKS}


def test_lookup_prunes_by_month_and_large_partitions_have_multiple_files(
    spark, warehouse_of, many_partitions
):
    transactions = [transaction(f"T{i}", created=at(40 if i else 1)) for i in range(64)]
    warehouse = warehouse_of(account("A1"), *transactions)
    small_month, large_month = (
        gold.transaction_lookup(spark, warehouse, "T0", month)
        for month in ("2024-03", "2024-04")
    )
    assert "PartitionFilters: [isnotnull(tran_month" in get_physical_plan(small_month)
    assert measure_sql_metric(small_month, "numFiles") == 1 and collect_values(
        small_month, "tran_id"
    ) == ["T0"]
    assert measure_sql_metric(large_month, "numFiles") > 10 and large_month.isEmpty()


def test_fact_with_account_missing_from_stored_dimension_is_not_published(
    spark, warehouse_of
):
    warehouse_of(account("A2")).publish("dim_account")
    warehouse = warehouse_of(*VALID_BANK_ROWS)
    with pytest.raises(CheckFailed, match="1 missing from dim_account"):
        gold.fct_transactions(spark, warehouse)
    assert not warehouse.is_stored("fct_transactions")


def test_gold_table_with_duplicate_key_is_not_published(spark, warehouse_of):
    warehouse = warehouse_of(account("A1"))
    gold.dim_account(spark, warehouse)
    warehouse.table("stg_account").replace(
        warehouse["stg_account"].union(warehouse["stg_account"])
    )
    with pytest.raises(CheckFailed, match="1 repeated account_id"):
        gold.dim_account(spark, warehouse)
    assert warehouse["dim_account"].count() == 1
