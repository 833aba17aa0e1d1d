"""Streaming data quality monitoring for incoming transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, isnull
from pyspark.sql.streaming import StreamingQuery

from cofferlake.incremental.totals import add_to_totals
from cofferlake.operators.joins import join_lookup, join_skewed, prefilter_by_batch_keys
from cofferlake.plans.warehouse import Warehouse
from cofferlake.silver import transactions
from cofferlake.sources.declarations import LANDED_AT
from cofferlake.sources.tables import WriteStep, Table
from cofferlake.streaming.runner import start


def get_daily_quality_table(warehouse: Warehouse) -> Table:
    """Return the daily metrics table maintained by `monitor_quality`."""
    return warehouse.table_in("quality", "transactions_by_landing_day", ["landed_date"])


def monitor_quality(
    stream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count raw rows, including duplicates, and violations of each quality check per landing date.

    Each micro-batch is validated against the Silver accounts and rates as of processing time, and its
    counts are added to the daily totals. The accounts table is published first if it does not exist.
    """
    warehouse.publish_missing(["stg_account"])

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        add_to_totals(
            get_daily_quality_table(warehouse),
            _count_daily_violations(batch_df, warehouse),
            step,
        )

    return start(stream, warehouse, "quality_monitor", write_batch, every)


def _count_daily_violations(batch_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    cleaned_df = transactions.clean(batch_df, keep=[LANDED_AT])
    accounts_df = prefilter_by_batch_keys(
        warehouse.accounts().selectExpr("account_id", "true AS has_account"),
        cleaned_df,
        "account_id",
    )
    with_accounts_df = join_skewed(cleaned_df, accounts_df, ["account_id"], "left")
    rates_df = warehouse["fx_rates"].withColumnRenamed("currency_code", "tran_crncy")
    with_rates_df = join_lookup(with_accounts_df, rates_df, "tran_crncy", "left")
    violation_conditions = {
        "no_id": isnull("tran_id"),
        "bad_value": expr("tran_date IS NULL OR tran_amount < 0"),
        "unknown_account": isnull("has_account"),
        "no_rate": isnull("rate_to_npr"),
        "unclassified": transactions.derive_direction(warehouse.rules) == "OTHER",
        "late_rows": transactions.is_late(warehouse.rules.lookback),
    }
    return with_rates_df.groupBy(expr(f"CAST({LANDED_AT} AS DATE) AS landed_date")).agg(
        count("*").alias("row_count"),
        *[
            count_if(condition).alias(name)
            for name, condition in violation_conditions.items()
        ],
    )
