"""The long-format schema shared by all KPIs: `(kpi_code, grain, grain_value, kpi_value)`."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from cofferlake.functions.columns import ColumnOrName, as_column
from cofferlake.functions.money import KPI_VALUE_TYPE


def unpivot_kpis(
    metrics: DataFrame,
    grain: Column,
    grain_value: Column,
    kpis: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Unpivot each row of `metrics` into one row per KPI code, retaining null values."""
    wide_df = metrics.select(
        grain.alias("grain"),
        grain_value.alias("grain_value"),
        *[
            as_column(value).cast(KPI_VALUE_TYPE).alias(kpi_code)
            for kpi_code, value in kpis.items()
        ],
    )
    long_df = wide_df.unpivot(
        ["grain", "grain_value"], list(kpis), "kpi_code", "kpi_value"
    )
    return long_df.select("kpi_code", "grain", "grain_value", "kpi_value")
