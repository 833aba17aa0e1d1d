"""Silver customers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, length, lower, trim

from cofferlake.functions.text import digits_only, normalize_id, is_email, title_case
from cofferlake.operators.dedup import build_sort_order
from cofferlake.silver.screening import (
    filter_accepted,
    deduplicate_by_key,
    with_reject_reason,
)

PHONE_DIGITS = 10

# Customer records have no timestamp, so these columns break ties between duplicates, in priority order.
TIE_BREAKERS = (
    "name",
    "email",
    "phone_number",
    "address",
    "postal_code",
    "country",
    "father_name",
    "mother_name",
    "occupation",
    "education",
    "nationality",
)


def _coalesce_unknown(name: str) -> str:
    return f"coalesce({name}, 'Unknown')"


def clean(raw: DataFrame) -> DataFrame:
    """Normalize raw customer records. The `Unknown` default applies only to nulls, not empty strings."""
    return raw.select(
        normalize_id("cust_id").alias("cust_id"),
        title_case("name").alias("name"),
        trim("address").alias("address"),
        digits_only("phone_number").alias("phone_number"),
        trim("postal_code").alias("postal_code"),
        title_case(_coalesce_unknown("country")).alias("country"),
        lower(trim("email")).alias("email"),
        title_case("father_name").alias("father_name"),
        title_case("mother_name").alias("mother_name"),
        title_case(_coalesce_unknown("occupation")).alias("occupation"),
        trim(expr(_coalesce_unknown("education"))).alias("education"),
        title_case(_coalesce_unknown("nationality")).alias("nationality"),
    )


def screened(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate customers, setting a reject reason where the name is null."""
    deduplicated = deduplicate_by_key(
        clean(raw), "cust_id", build_sort_order(smallest=TIE_BREAKERS)
    )
    return with_reject_reason(deduplicated, {"NO_NAME": "name IS NOT NULL"})


def stage(raw: DataFrame) -> DataFrame:
    """Return one row per customer, with phone and email validity flags."""
    return filter_accepted(screened(raw)).withColumns(
        {
            "is_valid_phone": length("phone_number") == PHONE_DIGITS,
            "is_valid_email": is_email("email"),
        }
    )
