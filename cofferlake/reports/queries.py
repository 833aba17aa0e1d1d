"""Built-in reports. Input tables are read from a built warehouse, or derived when given a folder."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cofferlake.history.backfill import (
    build_account_history,
    get_timestamped_states,
    version_starts,
)
from cofferlake.plans.adhoc import DataSource, open_warehouse
from cofferlake.reports import activity, balances, customers, estimates, flows, networks
from cofferlake.silver import transactions
from cofferlake.sources.declarations import ACCOUNT, TRANSACTION


def customer_position(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarize each customer's accounts, deposits, loans, cards and activity."""
    warehouse = open_warehouse(spark, data)
    return customers.positions(
        warehouse["dim_customer"],
        warehouse["fct_account_balance"],
        warehouse["dim_product"],
        warehouse["dim_card"],
        warehouse["fct_transactions"],
    )


def top_depositors(spark: SparkSession, data: DataSource, top: int = 10) -> DataFrame:
    """Return each branch's largest depositors and their share of its deposits."""
    return customers.rank_top_depositors(open_warehouse(spark, data).book(), top)


def account_statement(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build account statements: transactions numbered in booking order, with a running net flow."""
    warehouse = open_warehouse(spark, data)
    return activity.build_statement_lines(
        warehouse["fct_transactions"], warehouse.transaction_traffic()
    )


def duplicate_postings(
    spark: SparkSession, data: DataSource, within: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find suspected duplicate payments, posted under a different ID shortly after the original."""
    warehouse = open_warehouse(spark, data)
    return activity.find_duplicate_postings(
        warehouse.transactions(), within, warehouse.transaction_traffic()
    )


def transactions_as_of(spark: SparkSession, data: DataSource) -> DataFrame:
    """Join each transaction to its account's home branch, product and status as of the transaction time."""
    warehouse = open_warehouse(spark, data)
    states = warehouse.source(ACCOUNT)
    # An account can be a hot key because of frequent state changes as well as high transaction volume.
    changes = get_timestamped_states(states).selectExpr(
        "account_id", "lchg_time AS created_date"
    )
    traffic = warehouse.transaction_traffic().unionByName(
        changes, allowMissingColumns=True
    )
    return activity.join_account_as_of(
        warehouse.transactions(), version_starts(states), traffic
    )


def dormant_accounts(
    spark: SparkSession, data: DataSource, idle_limit_days: int = 365
) -> DataFrame:
    """Return open accounts with no recent transactions, along with their balances."""
    warehouse = open_warehouse(spark, data)
    as_of = warehouse.rules.as_of
    return activity.find_dormant_accounts(
        warehouse["fct_account_balance"],
        warehouse.transactions(),
        as_of,
        idle_limit_days,
    )


def average_daily_balance(
    spark: SparkSession, data: DataSource, year: int = 2025
) -> DataFrame:
    """Compute each account's monthly average and minimum end-of-day balance, the basis for interest and fees."""
    return balances.aggregate_daily_balances_by_month(
        build_account_history(open_warehouse(spark, data).source(ACCOUNT)), year
    )


def casa_month_end_trend(
    spark: SparkSession,
    data: DataSource,
    first: date = date(2023, 1, 1),
    last: date = date(2025, 12, 1),
) -> DataFrame:
    """Compute the bank's deposits, loans and CASA ratio as of each month end."""
    warehouse = open_warehouse(spark, data)
    history = build_account_history(warehouse.source(ACCOUNT))
    return balances.compute_month_end_totals(
        history,
        warehouse["dim_branch"],
        warehouse["dim_product"],
        warehouse["fx_rates"],
        first,
        last,
    )


def currency_exposure(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the bank's deposits, loans and net position by currency."""
    warehouse = open_warehouse(spark, data)
    return balances.compute_currency_exposure(
        warehouse["fct_account_balance"], warehouse["dim_product"]
    )


def branch_monthly_flows(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute gap-filled monthly metrics per branch, with month-over-month change and year-to-date totals."""
    warehouse = open_warehouse(spark, data)
    return flows.compute_branch_trends(
        warehouse["fct_transactions"], warehouse["dim_branch"]
    )


def cash_flow_cube(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate transaction KPIs and active customers by month, province and product category, with all subtotals."""
    warehouse = open_warehouse(spark, data)
    return flows.build_flow_cube(
        warehouse["fct_transactions"], warehouse["dim_branch"], warehouse["dim_product"]
    )


def customer_contact_groups(spark: SparkSession, data: DataSource) -> DataFrame:
    """Group customers transitively linked by phone or email, for review as duplicates or related parties."""
    return networks.assign_contact_groups(open_warehouse(spark, data)["dim_customer"])


def transfer_trace(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find every account that funds from an account under lien could have reached, with the hop count."""
    warehouse = open_warehouse(spark, data)
    warehouse.publish_missing(["stg_account"])
    return networks.trace_transfers_from_lien_accounts(
        warehouse["stg_hist_transactional"], warehouse.accounts()
    )


def approx_active_customers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate distinct customers per branch, monthly and over a rolling twelve-month window."""
    warehouse = open_warehouse(spark, data)
    return estimates.estimate_active_customers(
        warehouse.transactions("cust_id"), warehouse["dim_branch"]
    )


def approx_amount_percentiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the median and upper percentiles of transaction amounts by month and direction."""
    return estimates.estimate_amount_percentiles(
        open_warehouse(spark, data)["fct_transactions"]
    )


def approx_busiest_accounts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the most frequent accounts in each branch's raw transactions, including duplicates."""
    return estimates.estimate_busiest_accounts(
        transactions.clean(open_warehouse(spark, data).source(TRANSACTION))
    )
