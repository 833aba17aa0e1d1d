"""Profile late-arriving transactions to size the lookback window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from cofferlake.operators.dedup import build_sort_order
from cofferlake.silver import transactions
from cofferlake.silver.screening import deduplicate_by_key

_DAYS_LATE = """
    IF(landed_at > created_date, (landed_at - created_date - INTERVAL 1 MICROSECOND) DIV INTERVAL 1 DAY + 1, 0)
"""


def profile_arrival_delays(raw_df: DataFrame) -> DataFrame:
    """Count transactions, including invalid ones, by the delay of their first arrival in days, rounded up.

    `covered_share` is the cumulative fraction of transactions that a lookback of `days_late` days would capture.
    """
    arrivals_df = transactions.clean(raw_df, keep=["landed_at"]).where(
        "created_date IS NOT NULL"
    )
    first_arrivals_df = deduplicate_by_key(
        arrivals_df, "tran_id", build_sort_order(smallest=["landed_at", "created_date"])
    )
    histogram_df = first_arrivals_df.groupBy(
        expr(_DAYS_LATE).cast("int").alias("days_late")
    ).agg(count("*").alias("txn_count"))
    # An unpartitioned window is safe here because the histogram has only one row per `days_late` value.
    cumulative_window = Window.orderBy("days_late")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    transaction_count = F.sum("txn_count")
    return histogram_df.withColumn(
        "covered_share",
        transaction_count.over(cumulative_window)
        / transaction_count.over(total_window),
    )
