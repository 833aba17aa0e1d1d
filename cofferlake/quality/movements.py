"""Reconcile account balance changes against transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, struct

from cofferlake.functions.money import TOTAL_AMOUNT_TYPE, total
from cofferlake.history.backfill import build_timeline
from cofferlake.operators.frames import union_all
from cofferlake.operators.sequences import OrderedGroups
from cofferlake.storage import materialize


def build_balance_periods(states: DataFrame) -> DataFrame:
    """Return one row per account balance change in `get_timestamped_states`, with the previous time and balance."""
    return (
        build_timeline(states)
        .states.with_previous("earlier_balance", "account_balance")
        .where("earlier_balance IS DISTINCT FROM account_balance")
        .with_previous("period_start", "lchg_time")
        .to_frame()
        .where("period_start IS NOT NULL")
        .selectExpr(
            "account_id",
            "period_start",
            "lchg_time AS period_end",
            "acct_crncy_code",
            "earlier_balance AS opening_balance",
            "account_balance AS closing_balance",
        )
    )


def reconcile_movements(periods: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate the transactions created in each period's (start, end] and compute the unexplained balance change.

    Transactions in another currency or with an unknown direction are counted as skipped. Periods and transactions
    are unioned into one timeline instead of joined, so the cost per account scales with their sum, not their product.
    """
    period = struct(*periods.drop("account_id").columns)
    period_ends = periods.select(
        "account_id", col("period_end").alias("time"), period.alias("own_period")
    )
    postings = transactions.where("created_date IS NOT NULL").selectExpr(
        "account_id",
        "created_date AS time",
        "tran_id",
        "tran_crncy",
        "CASE tran_direction WHEN 'CREDIT' THEN tran_amount WHEN 'DEBIT' THEN -tran_amount END AS signed",
    )
    events = materialize(union_all([postings, period_ends], fill_missing=True))
    # Period ends have a null `tran_id`, so they sort after transactions with the same timestamp.
    return (
        OrderedGroups.of(events, ["account_id"], ["time", "tran_id"])
        .with_next("next_period", "own_period")
        .to_frame()
        .withColumn("period", coalesce("own_period", "next_period"))
        .where("time > period.period_start")
        .selectExpr(
            "account_id",
            "period.*",
            "tran_id",
            "IF(tran_crncy = period.acct_crncy_code, signed, NULL) AS net",
        )
        .groupBy(*periods.columns)
        .agg(
            count("tran_id").alias("txn_count"),
            expr("count(tran_id) - count(net) AS skipped_count"),
            total("net").alias("net_amount"),
        )
        .withColumn(
            "unexplained_amount",
            expr("closing_balance - opening_balance - net_amount").cast(
                TOTAL_AMOUNT_TYPE
            ),
        )
    )
