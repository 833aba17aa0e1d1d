"""Predefined queries that each overwrite one Gold table and return it.

Writes follow the write-audit-publish pattern: new rows are validated before they become visible to readers.
If a check fails, `CheckFailed` is raised and the existing table is left unchanged.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cofferlake.functions.dates import day
from cofferlake.plans.adhoc import DataSource, open_warehouse
from cofferlake.plans.catalog import MODELS
from cofferlake.plans.warehouse import Warehouse
from cofferlake.quality.generic import (
    find_key_violations,
    find_orphan_rows,
    require_no_violations,
)


def _validate_and_publish(
    warehouse: Warehouse, name: str, dimension: str | None = None
) -> DataFrame:
    def validate(df: DataFrame) -> None:
        violations = find_key_violations(df, MODELS[name].key)
        if dimension:
            violations[f"missing from {dimension}"] = find_orphan_rows(
                df, MODELS[dimension].key, warehouse[dimension]
            )
        require_no_violations(name, violations)

    warehouse.publish(name, before_publish=validate)
    return warehouse[name]


def dim_customer(spark: SparkSession, data: DataSource) -> DataFrame:
    """Publish the customer dimension, excluding parents' names."""
    return _validate_and_publish(open_warehouse(spark, data), "dim_customer")


def dim_branch(spark: SparkSession, data: DataSource) -> DataFrame:
    """Publish the branch dimension, with province, cluster and city."""
    return _validate_and_publish(open_warehouse(spark, data), "dim_branch")


def dim_product(spark: SparkSession, data: DataSource) -> DataFrame:
    """Publish the product dimension, with the category and group used to aggregate KPIs."""
    return _validate_and_publish(open_warehouse(spark, data), "dim_product")


def dim_account(spark: SparkSession, data: DataSource) -> DataFrame:
    """Publish the account dimension, with an ACTIVE or CLOSED status."""
    return _validate_and_publish(open_warehouse(spark, data), "dim_account")


def dim_card(spark: SparkSession, data: DataSource) -> DataFrame:
    """Publish the card dimension, with a masked card number and a VALID or EXPIRED status."""
    return _validate_and_publish(open_warehouse(spark, data), "dim_card")


def fct_account_balance(spark: SparkSession, data: DataSource) -> DataFrame:
    """Publish the balance fact table, with balances in both the account currency and NPR."""
    return _validate_and_publish(open_warehouse(spark, data), "fct_account_balance")


def fct_transactions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Publish the transaction fact table, with customer, product, and unsigned and signed NPR amounts.

    Every referenced account must exist in the stored account dimension, which is published first only if missing.
    """
    warehouse = open_warehouse(spark, data)
    warehouse.publish_missing(["stg_account", "dim_account"])
    return _validate_and_publish(
        warehouse, "fct_transactions", dimension="dim_account"
    ).drop("tran_month")


def transaction_lookup(
    spark: SparkSession,
    data: DataSource,
    tran_id: str = "TX0000000000001",
    month: str = "",
) -> DataFrame:
    """Look up one transaction in the stored fact table, which is partitioned by month and sorted by ID within files.

    Args:
        month: Optional booking month as `yyyy-MM`. Enables partition pruning, so only that month's files are read.
    """
    warehouse = open_warehouse(spark, data)
    warehouse.publish_missing(["fct_transactions"])
    transactions_df = warehouse["fct_transactions"]
    if month:
        transactions_df = transactions_df.where(
            transactions_df.tran_month == day(date.fromisoformat(f"{month}-01"))
        )
    return transactions_df.where(transactions_df.tran_id == tran_id).select(
        "tran_id",
        "account_id",
        "tran_amount",
        "tran_direction",
        "tran_amount_npr",
        "signed_amount_npr",
    )
