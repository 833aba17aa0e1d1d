"""Built-in queries on the Silver layer."""

from pyspark.sql import DataFrame, SparkSession

from cofferlake.operators.frames import union_all
from cofferlake.plans.adhoc import DataSource, open_warehouse
from cofferlake.plans.warehouse import Warehouse
from cofferlake.silver import (
    accounts,
    audit,
    branches,
    cards,
    customers,
    products,
    transactions,
)
from cofferlake.sources.declarations import (
    ACCOUNT,
    BRANCH,
    CARD,
    CUSTOMER,
    PRODUCT,
    TRANSACTION,
)


def _build_view(spark: SparkSession, data: DataSource, name: str) -> DataFrame:
    open_warehouse(spark, data).publish(name)
    return spark.table(name)


def _build_table(spark: SparkSession, data: DataSource, name: str) -> DataFrame:
    warehouse = open_warehouse(spark, data)
    warehouse.publish(name)
    return warehouse[name]


def _get_validation_results(warehouse: Warehouse) -> list[audit.ValidationResult]:
    staged_accounts = warehouse.accounts()
    models = [
        ("stg_customer", CUSTOMER, customers.screened),
        ("stg_branch", BRANCH, branches.screened),
        ("stg_product", PRODUCT, products.screened),
        ("stg_account", ACCOUNT, accounts.screened),
        ("stg_card", CARD, lambda raw: cards.screened(raw, staged_accounts)),
        (
            "stg_hist_transactional",
            TRANSACTION,
            lambda raw: transactions.screened(raw, staged_accounts),
        ),
    ]
    return [
        audit.ValidationResult(
            name, table.key, raw := warehouse.source(table), validate(raw)
        )
        for name, table, validate in models
    ]


def stg_customer(spark: SparkSession, data: DataSource) -> DataFrame:
    """Publish the view of cleaned, deduplicated customers, with invalid phones and emails flagged."""
    return _build_view(spark, data, "stg_customer")


def stg_branch(spark: SparkSession, data: DataSource) -> DataFrame:
    """Publish the view of cleaned, deduplicated branches, with main branches flagged."""
    return _build_view(spark, data, "stg_branch")


def stg_product(spark: SparkSession, data: DataSource) -> DataFrame:
    """Publish the view of cleaned, deduplicated products with a supported scheme type."""
    return _build_view(spark, data, "stg_product")


def stg_card(spark: SparkSession, data: DataSource) -> DataFrame:
    """Publish the view of cleaned, deduplicated cards, with their cardholder and expiry status."""
    return _build_view(spark, data, "stg_card")


def stg_account(spark: SparkSession, data: DataSource) -> DataFrame:
    """Run a full load of Silver accounts, keeping each one's latest state unless it is an overdrawn deposit."""
    return _build_table(spark, data, "stg_account")


def stg_hist_transactional(spark: SparkSession, data: DataSource) -> DataFrame:
    """Run a full load of Silver transactions, keeping each one's latest version, if valid, with its direction."""
    return _build_table(spark, data, "stg_hist_transactional")


def classify_direction(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the direction and row count for each transaction description, including those classified as OTHER."""
    warehouse = open_warehouse(spark, data)
    return transactions.summarize_description_coverage(
        warehouse.source(TRANSACTION), warehouse.rules
    )


def silver_rejects(spark: SparkSession, data: DataSource) -> DataFrame:
    """Quarantine the records that fail Silver validation, and list each with its reject reason."""
    warehouse = open_warehouse(spark, data)
    quarantine = warehouse.table_in("quarantine", "silver_rejects")
    quarantine.replace(
        union_all(
            audit.get_rejected_records(result)
            for result in _get_validation_results(warehouse)
        )
    )
    return quarantine.read().select("model", "record_id", "reason")


def silver_row_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Break each table's raw row count down into keyless, superseded, rejected and kept rows."""
    return union_all(
        audit.build_row_audit(result)
        for result in _get_validation_results(open_warehouse(spark, data))
    )
