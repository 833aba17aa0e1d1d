"""Predefined data quality queries. Most return the failing rows, so an empty result means the check passed."""

from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

from cofferlake.history.backfill import get_timestamped_states
from cofferlake.incremental.loads import append_transactions, merge_accounts
from cofferlake.incremental.replay import replay_runs
from cofferlake.kpis.accounts import geo_kpis
from cofferlake.operators.frames import union_all
from cofferlake.operators.skew import sampling_once
from cofferlake.plans.adhoc import DataSource, open_warehouse
from cofferlake.plans.catalog import ACCOUNT_KPI_INPUTS, MODELS
from cofferlake.plans.warehouse import Warehouse
from cofferlake.quality import business, failures, kpis, movements, raw, suite
from cofferlake.session import run_concurrently
from cofferlake.silver import accounts, transactions
from cofferlake.sources.declarations import ACCOUNT, BANK_TABLES, TRANSACTION, RawTable


def _find_rule_violations(
    warehouse: Warehouse, rule: suite.AcceptedValues | suite.Relationship
) -> DataFrame:
    violations = rule.violations(warehouse[rule.model], warehouse)
    return violations.selectExpr(
        f"'{rule.model}' AS model", f"'{rule.column}' AS column_name", "*"
    )


def _get_or_compute_geo_kpi(
    spark: SparkSession, data: DataSource, kpi_code: str
) -> DataFrame:
    """Read one KPI from `kpi_account`, or compute only that KPI if the table is not stored."""
    warehouse = open_warehouse(spark, data)
    df = (
        warehouse["kpi_account"]
        if warehouse.is_stored("kpi_account")
        else geo_kpis(warehouse.book(), [kpi_code])
    )
    return df.where(df.kpi_code == kpi_code)


@sampling_once()
def dq_suite(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build any missing models, run all declared checks, then upsert and return the report."""
    warehouse = open_warehouse(spark, data)
    warehouse.publish_missing(MODELS)
    suite.upsert_report(warehouse, suite.run_checks(warehouse))
    return suite.get_report_table(warehouse).read()


@sampling_once()
def dq_failing_rows(
    spark: SparkSession, data: DataSource, checks: str = "*"
) -> DataFrame:
    """Build any missing models, then store and return the rows that fail the selected checks.

    Args:
        checks: Glob pattern matching the IDs of the checks to run, such as `stg_account.*` or `*.unique.*`.
    """
    selected_checks = [check for check in suite.CHECKS if fnmatchcase(check.id, checks)]
    if not selected_checks:
        raise ValueError(f"no check is called {checks}")
    warehouse = open_warehouse(spark, data)
    warehouse.publish_missing(MODELS)
    failures.store_failing_rows(warehouse, selected_checks)
    return failures.failing_rows(warehouse, selected_checks)


def dq_bronze_constraints(spark: SparkSession, data: DataSource) -> DataFrame:
    """Store and return the raw records that violate a declared key, length, foreign key or value constraint."""
    warehouse = open_warehouse(spark, data)

    def validate_table(table: RawTable) -> DataFrame:
        violations_table = warehouse.table_in("quality", f"{table.name}_violations")
        violations_table.replace(
            raw.count_constraint_violations(warehouse.source, table)
        )
        return violations_table.read()

    return union_all(run_concurrently(spark, validate_table, BANK_TABLES))


def dq_unique(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find duplicate keys in the raw tables, including those that differ only in case or padding."""
    source = open_warehouse(spark, data).source
    return union_all(raw.find_duplicate_keys(source, table) for table in BANK_TABLES)


def dq_not_null(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the null and blank values in each raw column."""
    source = open_warehouse(spark, data).source
    return union_all(raw.profile_completeness(source, table) for table in BANK_TABLES)


def dq_accepted_values(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find Silver codes outside their column's accepted values, such as the direction OTHER."""
    warehouse = open_warehouse(spark, data)
    return union_all(
        _find_rule_violations(warehouse, rule) for rule in suite.ACCEPTED_VALUES
    )


def dq_relationships(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find Silver and Gold rows that reference a missing customer, branch, product or account."""
    warehouse = open_warehouse(spark, data)
    warehouse.publish_missing(["stg_account", "stg_hist_transactional"])
    return union_all(
        _find_rule_violations(warehouse, rule) for rule in suite.RELATIONSHIPS
    )


def dq_scheme_matches_product(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find accounts that have no product or whose scheme type differs from their product's."""
    warehouse = open_warehouse(spark, data)
    return business.find_scheme_mismatches(
        warehouse.accounts(), warehouse["stg_product"]
    )


def dq_no_negative_non_loan(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find source account states with a negative non-loan balance. These are never loaded into Silver."""
    states = accounts.clean(open_warehouse(spark, data).source(ACCOUNT))
    return business.find_negative_deposits(states).select(
        "account_id", "schm_type", "account_balance", "lchg_time"
    )


def dq_transaction_currency(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find transactions whose currency differs from their account's."""
    return business.find_currency_mismatches(
        open_warehouse(spark, data).transactions("acct_crncy_code")
    )


def balance_movement_reconcile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Reconcile each account balance change with the period's transactions and report the unexplained amount."""
    warehouse = open_warehouse(spark, data)
    periods = movements.build_balance_periods(
        get_timestamped_states(warehouse.source(ACCOUNT))
    )
    return movements.reconcile_movements(periods, warehouse.transactions())


def dq_converted_amounts_not_null(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find balances and transactions that could not be converted to NPR."""
    warehouse = open_warehouse(spark, data)
    return business.find_unconverted_amounts(
        warehouse["fct_account_balance"], warehouse["fct_transactions"]
    )


def dq_fx_coverage(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find currencies that have no FX rate, with their account and transaction counts."""
    warehouse = open_warehouse(spark, data)
    return business.find_currencies_without_rate(
        warehouse.accounts(), warehouse.transactions(), warehouse["fx_rates"]
    )


def dq_fx_rates_positive(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find non-positive FX rates, with counts of the affected accounts and transactions."""
    warehouse = open_warehouse(spark, data)
    usage = business.summarize_currency_usage(
        warehouse.accounts(), warehouse.transactions()
    )
    invalid_rates = business.find_non_positive_rates(warehouse["fx_rates"])
    return invalid_rates.join(usage, "currency_code", "left").fillna(
        0, ["account_count", "txn_count"]
    )


def dq_casa_ratio_bounds(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find CASA ratios outside [0, 1], which can result from a negative balance on a deposit product."""
    return kpis.find_out_of_bounds_ratios(
        _get_or_compute_geo_kpi(spark, data, "CASA_RATIO")
    )


def dq_all_kpis_present(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the row count of each of the twelve KPIs and whether it is present."""
    warehouse = open_warehouse(spark, data)
    warehouse.publish_missing([*ACCOUNT_KPI_INPUTS, "kpi_account", "kpi_transactions"])
    return kpis.check_kpi_presence(warehouse.kpis())


def dq_deposits_reconcile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return one row indicating whether branch deposits sum to the bank total."""
    return kpis.reconcile_deposits(
        _get_or_compute_geo_kpi(spark, data, "TOTAL_DEPOSITS")
    )
