"""The nine account KPIs.

Accounts are classified by their product's scheme, not the denormalised copy on the account. Accounts with
an unknown branch or product are excluded from every KPI except card penetration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from cofferlake.functions.money import TOTAL_AMOUNT_TYPE, exact_ratio
from cofferlake.gold.dimensions import IS_DEPOSIT
from cofferlake.kpis.long_form import unpivot_kpis
from cofferlake.operators.frames import union_all
from cofferlake.operators.joins import join_lookup

# KPIs reported by branch, by province and overall, mapped to their columns in `geo_rollup`.
GEO_KPIS = {
    "CASA_RATIO": "casa_ratio",
    "TOTAL_DEPOSITS": "total_deposits",
    "LOAN_PORTFOLIO": "loan_npr",
    "LOAN_TO_DEPOSIT_RATIO": "loan_to_deposit_ratio",
    "ACTIVE_ACCOUNTS": "active_accounts",
}

# An account's contribution to each product group's total. Loans are stored as negative balances.
BALANCE_EXPRESSIONS = {
    "casa_npr": "IF(product_group = 'CASA', balance_npr, 0)",
    "term_npr": "IF(product_group = 'TERM_DEPOSIT', balance_npr, 0)",
    "loan_npr": "IF(product_group = 'LOAN', abs(balance_npr), 0)",
}


def with_dimensions(
    balances: DataFrame, branches: DataFrame, products: DataFrame
) -> DataFrame:
    """Join balances to the branch and product attributes that KPIs group by, dropping unmatched rows."""
    with_branch_df = join_lookup(
        balances, branches.select("branch_id", "province", "branch_name"), "branch_id"
    )
    return join_lookup(
        with_branch_df,
        products.select("product_id", "product_category", "product_group"),
        "product_id",
    )


def geo_rollup(enriched_balances: DataFrame) -> DataFrame:
    """Roll up deposits, loans, open accounts, CASA ratio and loan-to-deposit ratio by branch name, province and overall.

    `enriched_balances` comes from `with_dimensions`. The OVERALL row is returned even if no account is open.
    """
    by_branch = (
        enriched_balances.where("NOT is_closed")
        .groupBy("province", "branch_name")
        .agg(
            *[
                expr(f"sum({amount}) AS {name}")
                for name, amount in BALANCE_EXPRESSIONS.items()
            ],
            count("*").alias("active_accounts"),
        )
    )
    # Spark's rollup returns no grand total for empty input, so always include a zero-count placeholder row.
    placeholder_df = enriched_balances.sparkSession.sql("SELECT 0L AS active_accounts")
    rollup_df = (
        union_all([by_branch, placeholder_df], fill_missing=True)
        .rollup("province", "branch_name")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'BRANCH' WHEN 1 THEN 'PROVINCE' ELSE 'OVERALL' END AS geo_level"
            ),
            *[
                expr(f"CAST(sum({name}) AS {TOTAL_AMOUNT_TYPE}) AS {name}")
                for name in BALANCE_EXPRESSIONS
            ],
            F.sum("active_accounts").alias("active_accounts"),
        )
        .where("active_accounts > 0 OR geo_level = 'OVERALL'")
        .withColumn(
            "total_deposits", expr(f"CAST(casa_npr + term_npr AS {TOTAL_AMOUNT_TYPE})")
        )
    )
    return rollup_df.select(
        "geo_level",
        "province",
        "branch_name",
        *BALANCE_EXPRESSIONS,
        "total_deposits",
        "active_accounts",
        exact_ratio("casa_npr", "total_deposits").alias("casa_ratio"),
        exact_ratio("loan_npr", "total_deposits").alias("loan_to_deposit_ratio"),
    )


def geo_kpis(
    enriched_balances: DataFrame, kpi_codes: Sequence[str] = tuple(GEO_KPIS)
) -> DataFrame:
    """Unpivot `geo_rollup` into KPI rows, each labelled by its most specific non-null location name.

    A null branch name therefore produces a second row for its province, and a null province a second
    OVERALL row. The deposit reconciliation detects both cases, and `geo_rollup` distinguishes the rows.
    """
    grain = expr(
        "IF(branch_name IS NOT NULL, 'BRANCH', IF(province IS NOT NULL, 'PROVINCE', 'OVERALL'))"
    )
    grain_value = coalesce("branch_name", "province", lit("ALL"))
    return unpivot_kpis(
        geo_rollup(enriched_balances),
        grain,
        grain_value,
        {kpi_code: GEO_KPIS[kpi_code] for kpi_code in kpi_codes},
    )


def average_deposit_balance(enriched_balances: DataFrame) -> DataFrame:
    """Return the mean NPR balance of open deposit accounts per product category."""
    deposits = enriched_balances.where(
        f"NOT is_closed AND {IS_DEPOSIT} AND balance_npr IS NOT NULL"
    )
    return _ratio_by_category(
        deposits, "AVG_DEPOSIT_BALANCE", "sum(balance_npr)", "count(*)"
    )


def closure_rate(enriched_balances: DataFrame) -> DataFrame:
    """Return the ratio of closed accounts to all accounts per product category."""
    return _ratio_by_category(
        enriched_balances, "ACCOUNT_CLOSURE_RATE", "count_if(is_closed)", "count(*)"
    )


def accounts_per_customer(enriched_balances: DataFrame) -> DataFrame:
    """Return the number of open accounts divided by the exact distinct count of their customers."""
    account_counts = (
        enriched_balances.where("NOT is_closed")
        .groupBy("cust_id")
        .agg(count("*").alias("held"))
    )
    return _overall_ratio(
        account_counts, "ACCOUNTS_PER_CUSTOMER", "sum(held)", "count(cust_id)"
    )


def card_penetration(accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the share of open accounts that have a card, including expired cards."""
    accounts_with_cards = cards.selectExpr("account_id", "true AS has_card").distinct()
    open_accounts = accounts.where("NOT is_closed").join(
        accounts_with_cards, "account_id", "left"
    )
    return _overall_ratio(
        open_accounts, "CARD_PENETRATION", "count(has_card)", "count(*)"
    )


def account_kpis(
    balances: DataFrame, branches: DataFrame, products: DataFrame, cards: DataFrame
) -> DataFrame:
    """Return all nine account KPIs in long format."""
    enriched_balances = with_dimensions(balances, branches, products)
    return union_all(
        [
            geo_kpis(enriched_balances),
            average_deposit_balance(enriched_balances),
            closure_rate(enriched_balances),
            accounts_per_customer(enriched_balances),
            card_penetration(balances, cards),
        ]
    )


def _ratio_by_category(
    df: DataFrame, kpi_code: str, numerator: str, denominator: str
) -> DataFrame:
    aggregated_df = df.groupBy("product_category").agg(
        expr(f"{numerator} AS part"), expr(f"{denominator} AS whole")
    )
    ratio = {kpi_code: exact_ratio("part", "whole")}
    return unpivot_kpis(
        aggregated_df, lit("PRODUCT_CATEGORY"), col("product_category"), ratio
    )


def _overall_ratio(
    df: DataFrame, kpi_code: str, numerator: str, denominator: str
) -> DataFrame:
    aggregated_df = df.selectExpr(f"{numerator} AS part", f"{denominator} AS whole")
    return unpivot_kpis(
        aggregated_df,
        lit("OVERALL"),
        lit("ALL"),
        {kpi_code: exact_ratio("part", "whole")},
    )
