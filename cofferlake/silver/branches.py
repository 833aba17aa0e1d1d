"""Silver branches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cofferlake.functions.text import normalize_id, title_case
from cofferlake.operators.dedup import build_sort_order
from cofferlake.silver.screening import (
    filter_accepted,
    deduplicate_by_key,
    with_reject_reason,
)

LOCATION_COLUMNS = ("province", "cluster_name", "city_name", "branch_name")

# Columns that break ties between records with the same ID, in priority order.
TIE_BREAKERS = ("branch_name", "province", "cluster_name", "city_name")


def clean(raw: DataFrame) -> DataFrame:
    """Normalize raw branch records."""
    location_exprs = [title_case(name).alias(name) for name in LOCATION_COLUMNS]
    return raw.select(normalize_id("branch_id").alias("branch_id"), *location_exprs)


def screened(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate branches. None are rejected, even if the name is missing."""
    return with_reject_reason(
        deduplicate_by_key(
            clean(raw), "branch_id", build_sort_order(smallest=TIE_BREAKERS)
        ),
        {},
    )


def stage(raw: DataFrame) -> DataFrame:
    """Return one row per branch, flagged as a main branch if its name contains the substring `main`."""
    return filter_accepted(screened(raw)).withColumn(
        "is_main_branch", col("branch_name").ilike("%main%")
    )
