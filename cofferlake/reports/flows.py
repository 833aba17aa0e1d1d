"""Reports on cash flow by branch, province and product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    grouping_id,
    lag,
    lead,
    lit,
    year,
)

from cofferlake.functions.dates import month_label, month_start, month_range
from cofferlake.functions.money import TOTAL_AMOUNT_TYPE
from cofferlake.kpis.transactions import MONTHLY_KPIS, flow_measures
from cofferlake.operators.frames import union_all
from cofferlake.operators.joins import join_lookup
from cofferlake.operators.skew import repartition_by_row_count
from cofferlake.storage import materialize

CUBE_DIMENSIONS = ("tran_month", "province", "product_category")


def aggregate_branch_monthly_flows(
    transactions: DataFrame, branches: DataFrame
) -> DataFrame:
    """Aggregate flow measures by known serving branch and `month`, zero-filling gaps between active months."""
    known_branch_txns = join_lookup(
        transactions, branches.select("branch_id"), "branch_id", "left_semi"
    )
    monthly_flows = known_branch_txns.groupBy(
        "branch_id", month_start("tran_date").alias("active_month")
    ).agg(*flow_measures())
    next_active_month = lead("active_month").over(
        Window.partitionBy("branch_id").orderBy("active_month")
    )
    return (
        monthly_flows.withColumn(
            "quiet_until", coalesce(add_months(next_active_month, -1), "active_month")
        )
        .withColumn("month", explode(month_range("active_month", "quiet_until")))
        .selectExpr(
            "branch_id",
            "month",
            *[
                f"IF(month = active_month, coalesce({name}, 0), 0) AS {name}"
                for name in MONTHLY_KPIS.values()
            ],
        )
    )


def compute_branch_trends(transactions: DataFrame, branches: DataFrame) -> DataFrame:
    """Extend `aggregate_branch_monthly_flows` with month-over-month value change and year-to-date net flow."""
    previous_value = lag("txn_value").over(
        Window.partitionBy("branch_id").orderBy("month")
    )
    net_flow_ytd = F.sum("net_cash_flow").over(
        Window.partitionBy("branch_id", year("month")).orderBy("month")
    )
    return aggregate_branch_monthly_flows(transactions, branches).select(
        "branch_id",
        month_label("month").alias("tran_month"),
        *MONTHLY_KPIS.values(),
        (col("txn_value") - previous_value)
        .cast(TOTAL_AMOUNT_TYPE)
        .alias("value_change"),
        net_flow_ytd.cast(TOTAL_AMOUNT_TYPE).alias("net_flow_ytd"),
    )


def build_flow_cube(
    transactions: DataFrame, branches: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate flow measures and exact distinct customer counts by month, province and category, with subtotals.

    An unknown province or category is null, as is a rolled-up dimension. The `rolled_up` bitmask
    distinguishes them by flagging each rolled-up dimension: 4 for month, 2 for province, 1 for category.
    """
    with_province = join_lookup(
        transactions, branches.select("branch_id", "province"), "branch_id", "left"
    )
    enriched = join_lookup(
        with_province,
        products.select("product_id", "product_category"),
        "product_id",
        "left",
    )
    by_customer = enriched.withColumn("tran_month", month_start("tran_date")).groupBy(
        *CUBE_DIMENSIONS, "cust_id"
    )
    customer_flows = materialize(by_customer.agg(*flow_measures()))
    sum_exprs = [F.sum(name).alias(name) for name in MONTHLY_KPIS.values()]
    # The cube expands each input row into eight, so pre-aggregate to one row per cell.
    cell_totals = customer_flows.groupBy(*CUBE_DIMENSIONS).agg(*sum_exprs)
    flow_cube = cell_totals.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().alias("rolled_up"), *sum_exprs
    )
    return (
        union_all(
            [flow_cube, _count_customers_per_subtotal(customer_flows)],
            fill_missing=True,
        )
        .groupBy(expr("int(rolled_up) AS rolled_up"), *CUBE_DIMENSIONS)
        .agg(
            F.max("txn_count").alias("txn_count"),
            F.max("customer_count").alias("customer_count"),
            F.max("txn_value").cast(TOTAL_AMOUNT_TYPE).alias("txn_value"),
            F.max("net_cash_flow").cast(TOTAL_AMOUNT_TYPE).alias("net_cash_flow"),
        )
        .withColumn("tran_month", month_label("tran_month"))
    )


def _count_customers_per_subtotal(customer_flows: DataFrame) -> DataFrame:
    """Count distinct customers for every cube row, given one input row per cell and customer.

    A distinct count inside a cube would shuffle eight copies of the input. Instead, the input is
    repartitioned once by customer (each has at most one row per cell), then exploded and deduplicated
    within partitions sized for the exploded row count.
    """
    dimension_bits = {name: 2**i for i, name in enumerate(reversed(CUBE_DIMENSIONS))}
    dimension_exprs = [
        f"IF(rolled_up & {bit} = 0, {name}, NULL) AS {name}"
        for name, bit in dimension_bits.items()
    ]
    return (
        repartition_by_row_count(
            customer_flows,
            ["cust_id"],
            customer_flows.count() * 2 ** len(dimension_bits),
        )
        .withColumn("rolled_up", explode(lit(list(range(2 ** len(dimension_bits))))))
        .selectExpr("cust_id", "rolled_up", *dimension_exprs)
        .distinct()
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(count("cust_id").alias("customer_count"))
    )
