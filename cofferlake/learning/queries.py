"""Predefined queries that train and apply models on warehouse data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cofferlake.gold.facts import build_balance_fact
from cofferlake.learning.anomalies import rank_anomalies
from cofferlake.learning.closure import build_closure_examples, out_of_fold_closure_risk
from cofferlake.learning.direction import suggest_directions
from cofferlake.learning.forecast import forecast_linear_trends
from cofferlake.learning.segments import segment_customers
from cofferlake.plans.adhoc import DataSource, open_warehouse
from cofferlake.reports.flows import aggregate_branch_monthly_flows
from cofferlake.reports.queries import customer_position
from cofferlake.silver import accounts, transactions
from cofferlake.sources.declarations import ACCOUNT, TRANSACTION
from cofferlake.sources.extracts import landed_before


def learn_account_closure(
    spark: SparkSession, data: DataSource, cutoff: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Predict closure risk for each account open at the cutoff, using features from data landed before it."""
    warehouse = open_warehouse(spark, data)
    read_as_of_cutoff = landed_before(warehouse.source, cutoff)
    accounts_at_cutoff = accounts.current(read_as_of_cutoff(ACCOUNT))
    transactions_at_cutoff = transactions.stage(
        transactions.without_remarks(read_as_of_cutoff(TRANSACTION)),
        accounts_at_cutoff,
        warehouse.rules,
    )
    examples = build_closure_examples(
        build_balance_fact(accounts_at_cutoff, warehouse["fx_rates"]),
        transactions_at_cutoff,
        cutoff,
        warehouse.accounts(),
    )
    return out_of_fold_closure_risk(examples)


def learn_direction(
    spark: SparkSession, data: DataSource, trained_before: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict the direction of transactions that the rules classify as OTHER, and of the holdout set."""
    staged_df = open_warehouse(spark, data).transactions("schm_type", remarks=True)
    return suggest_directions(staged_df, trained_before)


def learn_customer_segments(
    spark: SparkSession, data: DataSource, segments: int = 5
) -> DataFrame:
    """Cluster customers into segments by open accounts, deposits, loans and transaction count."""
    return segment_customers(customer_position(spark, data), segments)


def learn_transaction_anomalies(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank all transactions for review by deviation from their account's amount, hour, branch and pace baselines."""
    warehouse = open_warehouse(spark, data)
    return rank_anomalies(
        warehouse["fct_transactions"], warehouse.transaction_traffic()
    )


def forecast_branch_value(
    spark: SparkSession, data: DataSource, months_ahead: int = 3
) -> DataFrame:
    """Forecast each branch's monthly transaction value by extrapolating its linear trend."""
    warehouse = open_warehouse(spark, data)
    return forecast_linear_trends(
        aggregate_branch_monthly_flows(
            warehouse["fct_transactions"], warehouse["dim_branch"]
        ),
        months_ahead,
    )
