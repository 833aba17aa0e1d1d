"""Completeness, range and reconciliation checks for KPIs."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from cofferlake.functions.money import TOTAL_AMOUNT_TYPE
from cofferlake.kpis.definitions import KPI_CODES
from cofferlake.operators.frames import literal_table

DEPOSIT_TOLERANCE = Decimal("0.01")


def check_kpi_presence(kpis: DataFrame) -> DataFrame:
    """Return the row count of every defined KPI. `passed` is true if it has any row, even one with a null value."""
    expected_kpis = literal_table(
        kpis.sparkSession, [(code,) for code in KPI_CODES], "kpi_code string"
    )
    return expected_kpis.join(
        kpis.groupBy("kpi_code").count(), "kpi_code", "left"
    ).selectExpr(
        "kpi_code", "coalesce(count, 0) AS row_count", "count IS NOT NULL AS passed"
    )


def find_out_of_bounds_ratios(ratio_kpis: DataFrame) -> DataFrame:
    """Return the ratio KPI rows whose value is below 0 or above 1."""
    return ratio_kpis.where("kpi_value NOT BETWEEN 0 AND 1").select(
        "grain", "grain_value", "kpi_value"
    )


def reconcile_deposits(
    kpis: DataFrame, tolerance: Decimal = DEPOSIT_TOLERANCE
) -> DataFrame:
    """Return one row that reconciles the sum of branch deposits with the bank's overall total.

    `passed` is true if there is exactly one overall row, no value is null, and the branch total matches
    the overall total within `tolerance`. If there are no branch rows, the overall total must be exactly 0.
    """
    deposits = kpis.where(
        "kpi_code = 'TOTAL_DEPOSITS' AND grain IN ('BRANCH', 'OVERALL')"
    ).selectExpr("grain = 'BRANCH' AS is_branch", "kpi_value")
    totals = deposits.selectExpr(
        "count_if(NOT is_branch) AS overall_row_count",
        "count_if(is_branch) AS branch_row_count",
        "count(*) - count(kpi_value) AS null_value_count",
        f"CAST(sum(IF(is_branch, kpi_value, NULL)) AS {TOTAL_AMOUNT_TYPE}) AS branch_total",
        f"CAST(max(IF(is_branch, NULL, kpi_value)) AS {TOTAL_AMOUNT_TYPE}) AS overall_total",
    )
    is_well_formed = expr("overall_row_count = 1 AND null_value_count = 0")
    totals_match = coalesce(
        expr("abs(branch_total - overall_total)") <= tolerance,
        expr("overall_total = 0"),
    )
    return totals.withColumns(
        {
            "difference": expr("branch_total - overall_total").cast(TOTAL_AMOUNT_TYPE),
            "passed": is_well_formed & totals_match,
        }
    )
