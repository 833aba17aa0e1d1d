"""Linear trend forecasts of transaction value per branch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    explode,
    expr,
    lit,
    regr_slope,
    sequence,
)

from cofferlake.functions.dates import month_label, month_index

MIN_MONTHS = 6


def forecast_linear_trends(monthly_totals: DataFrame, months_ahead: int) -> DataFrame:
    """Fit a least-squares line to each branch's gapless `(month, txn_value)` series and extrapolate it.

    Branches with fewer than `MIN_MONTHS` months are excluded. A downward trend may yield negative forecasts.
    """
    points = monthly_totals.select(
        "branch_id",
        "month",
        month_index("month").alias("x"),
        expr("double(txn_value) AS y"),
    )
    trends = points.groupBy("branch_id").agg(
        expr("CAST(count(*) AS INT) AS months_used"),
        F.max("month").alias("last_month"),
        avg("y").alias("level"),
        regr_slope("y", "x").alias("slope"),
    )
    horizon = explode(sequence(lit(1), lit(months_ahead)))
    forecast_steps = trends.where(f"months_used >= {MIN_MONTHS}").withColumn(
        "months_ahead", horizon
    )
    return forecast_steps.select(
        "branch_id",
        "months_ahead",
        month_label(add_months("last_month", "months_ahead")).alias("forecast_month"),
        "months_used",
        # The fitted line passes through the mean value at the midpoint of the series.
        expr("level + slope * ((months_used - 1) / 2 + months_ahead) AS forecast_npr"),
    )
