"""Silver products."""

from pyspark.sql import DataFrame

from cofferlake.functions.text import normalize_code, normalize_id, title_case
from cofferlake.operators.dedup import build_sort_order
from cofferlake.rules import SCHEME_TYPES
from cofferlake.silver.screening import (
    filter_accepted,
    deduplicate_by_key,
    with_reject_reason,
)

# Columns that break ties between records with the same ID, in priority order.
TIE_BREAKERS = ("schm_type", "schm_code", "product_desc")


def clean(raw: DataFrame) -> DataFrame:
    """Normalize raw product records."""
    return raw.select(
        normalize_id("product_id").alias("product_id"),
        normalize_code("schm_type").alias("schm_type"),
        normalize_code("schm_code").alias("schm_code"),
        title_case("product_desc").alias("product_desc"),
    )


def screened(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate products, setting a reject reason where the scheme type is unsupported."""
    deduplicated = deduplicate_by_key(
        clean(raw), "product_id", build_sort_order(smallest=TIE_BREAKERS)
    )
    return with_reject_reason(
        deduplicated, {"BAD_TYPE": f"schm_type IN {SCHEME_TYPES}"}
    )


def stage(raw: DataFrame) -> DataFrame:
    """Return one row per product with a supported scheme type."""
    return filter_accepted(screened(raw))
