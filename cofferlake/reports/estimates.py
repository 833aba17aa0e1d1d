"""Approximate reports based on sketches. Every row is scanned, but only a fixed-size summary per group is shuffled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from cofferlake.functions.dates import month_label, month_index, month_start
from cofferlake.functions.money import CONVERTED_AMOUNT_TYPE
from cofferlake.operators.joins import join_lookup, join_skewed
from cofferlake.storage import materialize

# 2 ** 14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
HLL_BITS = 14

PERCENTILES = {"p50_npr": 0.5, "p90_npr": 0.9, "p99_npr": 0.99}
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000
# Breaking ties among amounts that cast to the same double adds up to 1 / TIE_BREAK_STEPS of rank error.
TIE_BREAK_STEPS = 1000

# Minimum estimated share of a branch's rows for an account to be reported. At this sketch size the error
# is under 0.2% of the rows, so every account with at least 1% is reported and none with under 0.5%.
HEAVY_HITTER_MIN_SHARE = 0.0075
MAX_TRACKED_ACCOUNTS = 1500


def estimate_active_customers(
    transactions: DataFrame, branches: DataFrame
) -> DataFrame:
    """Estimate the distinct customers served by each known branch, per month and over the trailing 12 months.

    The 12-month estimate merges the monthly HyperLogLog sketches, so the transactions are scanned once.
    """
    customer_txns = transactions.where("cust_id IS NOT NULL")
    known_branch_txns = join_lookup(
        customer_txns, branches.select("branch_id"), "branch_id", "left_semi"
    )
    monthly_sketches = known_branch_txns.groupBy(
        "branch_id", month_start("tran_date").alias("month")
    ).agg(
        count("*").alias("txn_count"),
        hll_sketch_agg("cust_id", HLL_BITS).alias("customers"),
    )
    trailing_year = (
        Window.partitionBy("branch_id")
        .orderBy(month_index("month"))
        .rangeBetween(-11, Window.currentRow)
    )
    return monthly_sketches.select(
        "branch_id",
        month_label("month").alias("tran_month"),
        "txn_count",
        hll_sketch_estimate("customers").alias("month_customers"),
        hll_sketch_estimate(hll_union_agg("customers").over(trailing_year)).alias(
            "year_customers"
        ),
    )


def estimate_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the NPR amounts per month and direction.

    Each result is an actual amount. The first pass estimates it as a double, but very large amounts can cast to
    the same double. A second pass ranks these ties by their offset in cents and selects the one at the target rank.
    """
    group_keys = ["month", "tran_direction"]
    amounts = materialize(
        transactions.where("tran_amount_npr IS NOT NULL").select(
            month_start("tran_date").alias("month"),
            "tran_direction",
            col("tran_amount_npr").alias("amount"),
        )
    )
    approx_percentiles = percentile_approx(
        expr("double(amount)"), list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    estimates = amounts.groupBy(*group_keys).agg(approx_percentiles.alias("doubles"))
    decimal_estimates = materialize(
        estimates.withColumn("anchors", col("doubles").cast("array<decimal(24,2)>"))
    )

    quantile_grid = f"array({', '.join(f'{step / TIE_BREAK_STEPS}D' for step in range(TIE_BREAK_STEPS + 1))})"
    tie_stats_exprs, percentile_exprs = [], []
    for i, (name, quantile) in enumerate(PERCENTILES.items()):
        is_tied = f"double(amount) = doubles[{i}]"
        base_amount = f"anchors[{i}]"
        offset_cents = f"IF({is_tied}, bigint((amount - {base_amount}) * 100), NULL)"
        offset_quantiles = (
            f"percentile_approx({offset_cents}, {quantile_grid}, {PERCENTILE_ACCURACY})"
        )
        tie_stats_exprs.append(
            f"struct(first({base_amount}) AS anchor, count_if(double(amount) < doubles[{i}]) AS below, "
            f"count_if({is_tied}) AS tied, {offset_quantiles} AS cents) AS {name}"
        )
        tie_quantile = f"least(1, greatest(0, ({quantile}D * txn_count - {name}.below) / {name}.tied))"
        percentile_exprs.append(
            f"CAST({name}.anchor + {name}.cents[int({tie_quantile} * {TIE_BREAK_STEPS})] * 0.01 AS {CONVERTED_AMOUNT_TYPE}) AS {name}"
        )
    grouped = join_skewed(amounts, decimal_estimates, group_keys).groupBy(*group_keys)
    tie_stats = grouped.agg(expr("count(*) AS txn_count"), *map(expr, tie_stats_exprs))
    return tie_stats.select(
        month_label("month").alias("tran_month"),
        "tran_direction",
        "txn_count",
        *map(expr, percentile_exprs),
    )


def estimate_busiest_accounts(df: DataFrame) -> DataFrame:
    """Find accounts with roughly 1% or more of a branch's cleaned rows, using a frequent-items sketch per branch."""
    # The sketch overestimates by less than half the threshold, which bounds how many accounts can reach it.
    max_candidates = int(2 / HEAVY_HITTER_MIN_SHARE)
    top_k = expr(
        f"approx_top_k(account_id, {max_candidates}, {MAX_TRACKED_ACCOUNTS}) AS top"
    )
    valid_rows = df.where("branch_id IS NOT NULL AND account_id IS NOT NULL")
    top_by_branch = valid_rows.groupBy("branch_id").agg(
        count("*").alias("branch_rows"), top_k
    )
    return (
        top_by_branch.selectExpr(
            "branch_id", "branch_rows", "inline(top) AS (account_id, estimated_rows)"
        )
        .where(f"estimated_rows >= {HEAVY_HITTER_MIN_SHARE} * branch_rows")
        .select("branch_id", "account_id", "branch_rows", "estimated_rows")
    )
