"""Silver accounts. Each raw row is a snapshot of an account's state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from cofferlake.functions.text import normalize_code, normalize_id
from cofferlake.operators.dedup import build_sort_order
from cofferlake.operators.joins import join_lookup
from cofferlake.rules import REPORTING_CURRENCY
from cofferlake.silver.screening import (
    filter_accepted,
    deduplicate_by_key,
    with_reject_reason,
)

# All state columns except the account ID and change timestamp, in tie-breaking order.
ATTRIBUTES = (
    "cust_id",
    "branch_id",
    "product_id",
    "schm_type",
    "schm_code",
    "acct_crncy_code",
    "account_balance",
    "lien_amt",
    "acct_cls_flg",
)


def latest_first_order() -> list[Column]:
    """Return a deterministic sort order for an account's states, latest first."""
    return build_sort_order(latest=["lchg_time"], smallest=ATTRIBUTES)


def clean(raw: DataFrame) -> DataFrame:
    """Normalize raw account states and fill nulls with defaults."""
    return raw.select(
        normalize_id("account_id").alias("account_id"),
        normalize_id("customer_id").alias("cust_id"),
        normalize_id("branch_id").alias("branch_id"),
        normalize_id("product_id").alias("product_id"),
        normalize_code("schm_type").alias("schm_type"),
        normalize_code("schm_code").alias("schm_code"),
        normalize_code(f"coalesce(acct_crncy_code, '{REPORTING_CURRENCY}')").alias(
            "acct_crncy_code"
        ),
        coalesce("account_balance", lit(0)).alias("account_balance"),
        coalesce("lien_amt", lit(0)).alias("lien_amt"),
        normalize_code("coalesce(acct_cls_flg, 'N')").alias("acct_cls_flg"),
        "lchg_time",
    )


def validate(states: DataFrame) -> DataFrame:
    """Add `reject_reason` to cleaned states. Only loans may have a negative balance."""
    return with_reject_reason(
        states, {"NEGATIVE_BALANCE": "account_balance >= 0 OR schm_type = 'LD'"}
    )


def screened(raw: DataFrame) -> DataFrame:
    """Return each account's latest state with its reject reason, if any."""
    return validate(deduplicate_by_key(clean(raw), "account_id", latest_first_order()))


def get_valid_states(raw: DataFrame) -> DataFrame:
    """Return all cleaned states, including historical ones, that have an account ID and pass validation."""
    return filter_accepted(validate(clean(raw))).where("account_id IS NOT NULL")


def with_status(states: DataFrame) -> DataFrame:
    """Add `is_closed`. An unknown closure flag counts as open."""
    return states.withColumn("is_closed", expr("acct_cls_flg = 'Y'"))


def current(raw: DataFrame) -> DataFrame:
    """Return each account's latest state, if valid. Same as `stage` without the two product columns."""
    return with_status(filter_accepted(screened(raw)))


def with_product_scheme(accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's scheme type and a flag for whether the account's scheme type matches it."""
    schemes = products.selectExpr("product_id", "schm_type AS product_schm_type")
    return join_lookup(accounts, schemes, "product_id", "left").selectExpr(
        *accounts.columns,
        "product_schm_type",
        "schm_type = product_schm_type AS is_schm_type_consistent",
    )


def stage(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Return each account's latest state, if valid. Rows with an unknown customer, branch or product are kept."""
    return with_product_scheme(current(raw), products)
