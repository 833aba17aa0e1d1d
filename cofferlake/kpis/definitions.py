"""KPI definitions and the summary report that joins them to KPI values."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cofferlake.operators.frames import literal_table
from cofferlake.operators.joins import join_lookup


class KpiDefinition(NamedTuple):
    """KPI metadata shown in the summary report. The formula is documentation and is never evaluated."""

    kpi_code: str
    kpi_name: str
    business_definition: str
    formula: str
    aggregation_grouping: str


_GEO_GRAIN = "Each branch, each province and the whole bank"
_CATEGORY_GRAIN = "Each product category"
_OVERALL_GRAIN = "The whole bank"
_MONTH_GRAIN = "Each booking month"

# The twelve KPIs, with the codes and names used in reports.
KPI_DEFINITIONS = (
    KpiDefinition(
        "CASA_RATIO",
        "CASA Ratio",
        "How much of the deposit base lies in current and savings accounts, the bank's cheapest funding.",
        "current and savings balances / all deposit balances",
        _GEO_GRAIN,
    ),
    KpiDefinition(
        "TOTAL_DEPOSITS",
        "Total Deposits",
        "What customers hold in open deposit accounts, in NPR.",
        "current and savings balances + term deposit balances",
        _GEO_GRAIN,
    ),
    KpiDefinition(
        "LOAN_PORTFOLIO",
        "Loan Portfolio",
        "What customers owe on open loans, in NPR.",
        "sum of loan balances without their sign",
        _GEO_GRAIN,
    ),
    KpiDefinition(
        "LOAN_TO_DEPOSIT_RATIO",
        "Loan to Deposit Ratio",
        "How much is lent out for each rupee on deposit.",
        "loan portfolio / total deposits",
        _GEO_GRAIN,
    ),
    KpiDefinition(
        "ACTIVE_ACCOUNTS",
        "Active Accounts",
        "How many deposit and loan accounts are open.",
        "number of accounts not flagged as closed",
        _GEO_GRAIN,
    ),
    KpiDefinition(
        "AVG_DEPOSIT_BALANCE",
        "Average Deposit Balance",
        "What an open deposit account holds on average, in NPR.",
        "deposit balances / deposit accounts whose currency has a rate",
        _CATEGORY_GRAIN,
    ),
    KpiDefinition(
        "ACCOUNT_CLOSURE_RATE",
        "Account Closure Rate",
        "The share of all accounts on the books that have been closed.",
        "closed accounts / (open accounts + closed accounts)",
        _CATEGORY_GRAIN,
    ),
    KpiDefinition(
        "ACCOUNTS_PER_CUSTOMER",
        "Accounts per Customer",
        "How many open accounts a customer who has any holds on average.",
        "open accounts / different customers holding them",
        _OVERALL_GRAIN,
    ),
    KpiDefinition(
        "CARD_PENETRATION",
        "Card Penetration",
        "The share of open accounts to which a card has been issued, expired or not.",
        "open accounts with at least one card / all open accounts",
        _OVERALL_GRAIN,
    ),
    KpiDefinition(
        "TXN_COUNT",
        "Transaction Count",
        "How many transactions were booked.",
        "number of transactions, with or without an exchange rate",
        _MONTH_GRAIN,
    ),
    KpiDefinition(
        "TXN_VALUE",
        "Transaction Value",
        "How much money moved in either direction, in NPR.",
        "sum of converted amounts",
        _MONTH_GRAIN,
    ),
    KpiDefinition(
        "NET_CASH_FLOW",
        "Net Cash Flow",
        "How much more came into accounts than went out of them, in NPR.",
        "converted credits - converted debits",
        _MONTH_GRAIN,
    ),
)

KPI_CODES = tuple(definition.kpi_code for definition in KPI_DEFINITIONS)


def build_definitions_table(spark: SparkSession) -> DataFrame:
    """Build a DataFrame with one row per KPI definition."""
    return literal_table(
        spark,
        KPI_DEFINITIONS,
        ", ".join(f"{name} string" for name in KpiDefinition._fields),
    )


def summary(kpis: DataFrame, definitions: DataFrame) -> DataFrame:
    """Join each KPI row to its name and definition."""
    definition_columns = [name for name in definitions.columns if name != "kpi_code"]
    return join_lookup(kpis, definitions, "kpi_code").select(
        *definition_columns, "grain", "grain_value", "kpi_value"
    )
