"""Predefined KPI queries. Ratios and means are exact quotients, rounded once to four decimal places."""

from pyspark.sql import DataFrame, SparkSession

from cofferlake.kpis import accounts
from cofferlake.kpis.transactions import transaction_kpis
from cofferlake.plans.adhoc import DataSource, open_warehouse
from cofferlake.plans.catalog import ACCOUNT_KPI_INPUTS


def kpi_summary(spark: SparkSession, data: DataSource) -> DataFrame:
    """Publish the summary report of all twelve KPIs, with their names and definitions."""
    warehouse = open_warehouse(spark, data)
    warehouse.publish_missing(ACCOUNT_KPI_INPUTS)
    warehouse.publish_all(
        ["kpi_account", "kpi_transactions", "kpi_definitions", "kpi_summary"]
    )
    return warehouse["kpi_summary"]


def kpi_account(spark: SparkSession, data: DataSource) -> DataFrame:
    """Publish the nine account KPIs by branch, province, product category and overall."""
    warehouse = open_warehouse(spark, data)
    warehouse.publish_missing(ACCOUNT_KPI_INPUTS)
    warehouse.publish("kpi_account")
    return warehouse["kpi_account"]


def kpi_transactions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Publish each month's transaction count, transaction value and net cash flow."""
    warehouse = open_warehouse(spark, data)
    warehouse.publish("kpi_transactions")
    return warehouse["kpi_transactions"]


def kpi_lookup(
    spark: SparkSession,
    data: DataSource,
    kpi_name: str = "CASA Ratio",
    grain: str = "OVERALL",
) -> DataFrame:
    """Read one KPI at one grain from the stored summary."""
    warehouse = open_warehouse(spark, data)
    report = (
        warehouse["kpi_summary"]
        if warehouse.is_stored("kpi_summary")
        else kpi_summary(spark, warehouse)
    )
    return report.where((report.kpi_name == kpi_name) & (report.grain == grain))


def kpi_geo_rollup(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return deposit, loan and open account KPIs in wide format, per branch, province and overall."""
    return accounts.geo_rollup(open_warehouse(spark, data).book())


def kpi_casa_ratio(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the share of deposits in current and savings accounts, per branch, province and overall."""
    return accounts.geo_kpis(open_warehouse(spark, data).book(), ["CASA_RATIO"])


def kpi_total_deposits(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the total NPR balance of open deposit accounts, per branch, province and overall."""
    return accounts.geo_kpis(open_warehouse(spark, data).book(), ["TOTAL_DEPOSITS"])


def kpi_loan_portfolio(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the outstanding NPR balance of open loans, per branch, province and overall."""
    return accounts.geo_kpis(open_warehouse(spark, data).book(), ["LOAN_PORTFOLIO"])


def kpi_loan_to_deposit_ratio(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the loan-to-deposit ratio, per branch, province and overall; null where there are no deposits."""
    return accounts.geo_kpis(
        open_warehouse(spark, data).book(), ["LOAN_TO_DEPOSIT_RATIO"]
    )


def kpi_active_accounts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the number of open accounts, including loans, per branch, province and overall."""
    return accounts.geo_kpis(open_warehouse(spark, data).book(), ["ACTIVE_ACCOUNTS"])


def kpi_avg_deposit_balance(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the mean NPR balance of open deposit accounts per product category."""
    return accounts.average_deposit_balance(open_warehouse(spark, data).book())


def kpi_account_closure_rate(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the share of closed accounts per product category."""
    return accounts.closure_rate(open_warehouse(spark, data).book())


def kpi_accounts_per_customer(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the mean number of open accounts among customers with at least one."""
    return accounts.accounts_per_customer(open_warehouse(spark, data).book())


def kpi_card_penetration(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the share of open accounts that have been issued a card."""
    warehouse = open_warehouse(spark, data)
    return accounts.card_penetration(warehouse.accounts(), warehouse["dim_card"])


def kpi_txn_count(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the transaction count per booking month."""
    return transaction_kpis(
        open_warehouse(spark, data)["fct_transactions"], ["TXN_COUNT"]
    )


def kpi_txn_value(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the monthly gross transaction value in NPR, regardless of direction."""
    return transaction_kpis(
        open_warehouse(spark, data)["fct_transactions"], ["TXN_VALUE"]
    )


def kpi_net_cash_flow(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the monthly net cash flow (credits minus debits) in NPR."""
    return transaction_kpis(
        open_warehouse(spark, data)["fct_transactions"], ["NET_CASH_FLOW"]
    )
