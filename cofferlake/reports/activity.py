"""Reports on transaction activity per account."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr

from cofferlake.functions.dates import day, interval_literal
from cofferlake.functions.money import TOTAL_AMOUNT_TYPE
from cofferlake.operators.sequences import OrderedGroups, join_as_of

# Two postings must match on all of these columns to be considered duplicates.
PAYMENT_MATCH_COLUMNS = ("account_id", "tran_amount", "tran_crncy", "tran_particular")


def build_statement_lines(
    transactions: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Build statement lines from the transaction fact, numbered per account in booking order, with a running net flow.

    A transaction without an FX rate still gets a line but contributes 0. See `OrderedGroups.of` for `sample_from`.
    """
    ordered = OrderedGroups.of(
        transactions,
        ["account_id"],
        ["tran_date", "created_date", "tran_id"],
        sample_from,
    )
    lines = ordered.with_running_sums(
        {"line_no": "1", "net": "coalesce(signed_amount_npr, 0)"}
    )
    return lines.to_frame().selectExpr(
        "tran_id",
        "account_id",
        "tran_date",
        "signed_amount_npr",
        "line_no",
        f"CAST(net AS {TOTAL_AMOUNT_TYPE}) AS running_net_npr",
    )


def find_duplicate_postings(
    transactions: DataFrame, max_gap: timedelta, sample_from: DataFrame | None = None
) -> DataFrame:
    """Find transactions created within `max_gap` of the previous matching payment, along with that payment's ID.

    Each posting is compared only with its predecessor, so a burst of n postings returns n - 1 rows.
    See `OrderedGroups.of` for `sample_from`.
    """
    payments = transactions.where("created_date IS NOT NULL AND tran_amount > 0")
    payment_pairs = (
        OrderedGroups.of(
            payments, PAYMENT_MATCH_COLUMNS, ["created_date", "tran_id"], sample_from
        )
        .with_previous("previous", "struct(tran_id, created_date)")
        .to_frame()
    )
    return payment_pairs.where(
        expr("created_date - previous.created_date") <= interval_literal(max_gap)
    ).selectExpr(
        "tran_id",
        "previous.tran_id AS previous_tran_id",
        "account_id",
        "tran_amount",
        "created_date",
    )


def join_account_as_of(
    transactions: DataFrame, history: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Join each transaction to its account's home branch, product and status as of the transaction's creation time.

    These columns are null if the account had no version yet. See `join_as_of` for `sample_from`.
    """
    versions = history.selectExpr(
        "account_id",
        "valid_from AS created_date",
        "valid_from AS version_from",
        "branch_id AS home_branch_id",
        "product_id",
        "acct_cls_flg = 'Y' AS was_closed",
    )
    events = transactions.select("tran_id", "account_id", "created_date")
    return join_as_of(
        events, versions, "account_id", "created_date", "tran_id", sample_from
    )


def find_dormant_accounts(
    balances: DataFrame, transactions: DataFrame, as_of: date, idle_limit_days: int
) -> DataFrame:
    """Find open accounts that, on `as_of`, have been idle for over `idle_limit_days` or have never transacted."""
    booked = transactions.where(col("tran_date") <= day(as_of))
    last_activity = booked.groupBy("account_id").agg(
        F.max("tran_date").alias("last_tran_date")
    )
    return (
        balances.where("NOT is_closed")
        .select("account_id", "cust_id", "branch_id", "balance_npr")
        .join(last_activity, "account_id", "left")
        .withColumn("idle_days", datediff(day(as_of), "last_tran_date"))
        .where(f"idle_days IS NULL OR idle_days > {idle_limit_days:d}")
    )
