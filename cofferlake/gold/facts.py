"""Gold fact tables, with amounts converted to NPR row by row.

Rows with no exchange rate are kept. Their converted amount is null and never falls back to the original amount.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cofferlake.functions.money import convert_currency
from cofferlake.operators.joins import join_lookup

_SIGNED_AMOUNT = """
    CASE WHEN tran_direction = 'CREDIT' THEN tran_amount_npr
         WHEN tran_direction = 'DEBIT' THEN -tran_amount_npr
         WHEN tran_amount_npr IS NOT NULL THEN 0 END
"""


def _with_converted_amount(
    df: DataFrame,
    rates_df: DataFrame,
    amount_col: str,
    currency_col: str,
    output_col: str,
) -> DataFrame:
    joined_df = join_lookup(
        df,
        rates_df.selectExpr(f"currency_code AS {currency_col}", "rate_to_npr"),
        currency_col,
        "left",
    )
    return joined_df.select(
        *df.columns, convert_currency(amount_col, "rate_to_npr").alias(output_col)
    )


def with_balance_npr(accounts_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add `balance_npr` to accounts or account versions."""
    return _with_converted_amount(
        accounts_df, rates_df, "account_balance", "acct_crncy_code", "balance_npr"
    )


def with_amounts_npr(transactions_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add `tran_amount_npr` and `signed_amount_npr`. The signed amount is negative for DEBIT and 0 for OTHER."""
    converted_df = _with_converted_amount(
        transactions_df, rates_df, "tran_amount", "tran_crncy", "tran_amount_npr"
    )
    return converted_df.withColumn("signed_amount_npr", expr(_SIGNED_AMOUNT))


def build_balance_fact(accounts_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Build the balance fact table: one row per account, open or closed, with its balance in NPR."""
    return with_balance_npr(accounts_df, rates_df).selectExpr(
        "account_id",
        "cust_id",
        "branch_id",
        "product_id",
        "schm_type",
        "acct_crncy_code",
        "account_balance",
        "lien_amt",
        "balance_npr",
        "is_closed",
        "lchg_time",
    )


def build_transaction_fact(
    transactions_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Build one fact row per Silver transaction. The input must include the account's `cust_id` and `product_id`.

    Branch and currency come from the transaction, not the account. `tran_month` is the first
    day of the booking month.
    """
    return with_amounts_npr(transactions_df, rates_df).selectExpr(
        "tran_id",
        "account_id",
        "cust_id",
        "branch_id",
        "product_id",
        "tran_date",
        "tran_amount",
        "tran_crncy",
        "tran_amount_npr",
        "tran_particular",
        "tran_direction",
        "signed_amount_npr",
        "created_date",
        "modified_date",
        "trunc(tran_date, 'month') AS tran_month",
    )
