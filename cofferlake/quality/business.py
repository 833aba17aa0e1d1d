"""Business rule checks for accounts, transactions and exchange rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cofferlake.operators.joins import join_lookup

IS_NEGATIVE_DEPOSIT = "account_balance < 0 AND schm_type IS DISTINCT FROM 'LD'"
IS_NON_POSITIVE_RATE = "rate_to_npr <= 0"


def find_scheme_mismatches(accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Return accounts whose product is unknown or whose scheme type differs from the product's current one."""
    account_schemes = accounts.selectExpr(
        "account_id", "product_id", "schm_type AS account_scheme_type"
    )
    product_schemes = products.selectExpr(
        "product_id", "schm_type AS product_scheme_type"
    )
    joined = join_lookup(account_schemes, product_schemes, "product_id", "left").select(
        *account_schemes.columns, "product_scheme_type"
    )
    return joined.where("(account_scheme_type = product_scheme_type) IS NOT TRUE")


def find_negative_deposits(accounts: DataFrame) -> DataFrame:
    """Return non-loan accounts with a negative balance."""
    return accounts.where(IS_NEGATIVE_DEPOSIT)


def find_currency_mismatches(transactions: DataFrame) -> DataFrame:
    """Return transactions whose currency differs from their account's. The input must include `acct_crncy_code`."""
    return transactions.where("tran_crncy <> acct_crncy_code").select(
        "tran_id", "account_id", "tran_amount", "tran_crncy", "acct_crncy_code"
    )


def summarize_currency_usage(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count the accounts and transactions for each currency in use."""
    usage = accounts.selectExpr(
        "acct_crncy_code AS currency_code", "true AS is_account"
    ).unionByName(
        transactions.selectExpr("tran_crncy AS currency_code", "false AS is_account")
    )
    return usage.groupBy("currency_code").agg(
        expr("count_if(is_account) AS account_count"),
        expr("count_if(NOT is_account) AS txn_count"),
    )


def find_currencies_without_rate(
    accounts: DataFrame, transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the rows of `summarize_currency_usage` that have no exchange rate."""
    return join_lookup(
        summarize_currency_usage(accounts, transactions),
        rates,
        "currency_code",
        "left_anti",
    )


def find_non_positive_rates(rates: DataFrame) -> DataFrame:
    """Return rates of 0 or less, which would zero out converted amounts or flip their sign."""
    return rates.where(IS_NON_POSITIVE_RATE)


def find_unconverted_amounts(balances: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return balance and transaction fact rows that have no NPR amount and are therefore missing from totals."""
    null_balances = balances.where("balance_npr IS NULL")
    null_transactions = transactions.where(
        "tran_amount_npr IS NULL OR signed_amount_npr IS NULL"
    )
    return null_balances.selectExpr(
        "'fct_account_balance' AS model_name", "account_id AS record_id"
    ).unionByName(
        null_transactions.selectExpr(
            "'fct_transactions' AS model_name", "tran_id AS record_id"
        )
    )
