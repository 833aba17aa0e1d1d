"""Deduplication and validation steps shared by all Silver models.

Each model cleans its raw rows, deduplicates them by key, and only then validates them. If the
selected record is rejected, its key is dropped: there is no fallback to an older or duplicate record.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from cofferlake.operators.dedup import first_per_key

REJECT_REASON = "reject_reason"


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key according to `order_by`. Rows with a null key are dropped before the shuffle."""
    return first_per_key(df.where(f"{key} IS NOT NULL"), [key], order_by)


def with_reject_reason(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Add `reject_reason`: the name of the first check whose SQL condition is not true, or null if all pass."""
    reason_exprs = [
        expr(f"IF({condition}, NULL, '{reason}')")
        for reason, condition in checks.items()
    ]
    return df.withColumn(
        REJECT_REASON, coalesce(*reason_exprs, expr("CAST(NULL AS STRING)"))
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    """Keep the rows that passed validation and drop the `reject_reason` column."""
    return df.where(f"{REJECT_REASON} IS NULL").drop(REJECT_REASON)
