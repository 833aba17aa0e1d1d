"""Silver cards."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cofferlake.functions.dates import day
from cofferlake.functions.text import blank_to_null, normalize_code, normalize_id
from cofferlake.operators.dedup import build_sort_order
from cofferlake.operators.joins import join_skewed
from cofferlake.rules import CARD_TYPES
from cofferlake.silver.screening import (
    filter_accepted,
    deduplicate_by_key,
    with_reject_reason,
)

# Columns that break ties between records with the same card number and expiry date, in priority order.
TIE_BREAKERS = ("account_id", "card_type", "card_balance", "closing_balance")


def clean(raw: DataFrame) -> DataFrame:
    """Normalize raw card records. Unlike other keys, card numbers keep their case."""
    return raw.select(
        blank_to_null("card_number").alias("card_number"),
        normalize_id("account_id").alias("account_id"),
        coalesce("balance", lit(0)).alias("card_balance"),
        normalize_code("card_type").alias("card_type"),
        "closing_balance",
        "card_expiry_date",
    )


def screened(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the latest-expiring record for each card, with its cardholder and reject reason, if any."""
    cleaned = clean(raw)
    deduplicated = deduplicate_by_key(
        cleaned,
        "card_number",
        build_sort_order(latest=["card_expiry_date"], smallest=TIE_BREAKERS),
    )
    holders = accounts.selectExpr("account_id", "cust_id", "true AS _has_account")
    joined = join_skewed(
        deduplicated, holders, ["account_id"], "left", sample_from=cleaned
    )
    return with_reject_reason(
        joined.select(*deduplicated.columns, "cust_id", "_has_account"),
        {"UNKNOWN_ACCOUNT": "_has_account", "BAD_TYPE": f"card_type IN {CARD_TYPES}"},
    ).drop("_has_account")


def stage(raw: DataFrame, accounts: DataFrame, as_of: date) -> DataFrame:
    """Return one row per debit or credit card of a Silver account. Cards are valid through their expiry date."""
    return filter_accepted(screened(raw, accounts)).withColumn(
        "is_expired", col("card_expiry_date") < day(as_of)
    )
