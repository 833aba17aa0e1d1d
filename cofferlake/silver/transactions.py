"""Silver transactions. Each raw row is one version of a transaction."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, trim, when

from cofferlake.functions.dates import interval_literal
from cofferlake.functions.text import normalize_code, normalize_id
from cofferlake.operators.dedup import deduplicate_mostly_unique, build_sort_order
from cofferlake.operators.joins import join_with_match_flag
from cofferlake.rules import REPORTING_CURRENCY, Rules
from cofferlake.silver.screening import (
    REJECT_REASON,
    filter_accepted,
    with_reject_reason,
)

# Columns that break ties between versions with the same modified and created timestamps, in priority order.
TIE_BREAKERS = (
    "account_id",
    "branch_id",
    "tran_amount",
    "tran_crncy",
    "tran_date",
    "tran_particular",
    "tran_remarks",
)


def latest_first_order() -> list[Column]:
    """Return a deterministic sort order for a transaction's versions, latest first."""
    return build_sort_order(
        latest=["modified_date", "created_date"], smallest=TIE_BREAKERS
    )


def derive_direction(rules: Rules) -> Column:
    """Derive CREDIT, DEBIT or OTHER from an exact match on `tran_particular`, since amounts are unsigned."""
    description = col("tran_particular")
    return (
        when(description.isin(*rules.credit_descriptions), "CREDIT")
        .when(description.isin(*rules.debit_descriptions), "DEBIT")
        .otherwise("OTHER")
    )


def is_late(lookback: timedelta) -> Column:
    """Flag rows that landed more than `lookback` after creation, or where either timestamp is null."""
    return coalesce(
        col("created_date") < col("landed_at") - interval_literal(lookback), lit(True)
    )


def without_remarks(raw: DataFrame) -> DataFrame:
    """Set `tran_remarks` to null to avoid reading or shuffling the widest column.

    It is the last tie-breaker, so the other columns of the deduplicated result are unaffected.
    """
    return raw.withColumn("tran_remarks", expr("CAST(NULL AS STRING)"))


def clean(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalize raw transaction versions and fill nulls with defaults, passing through the columns in `keep`."""
    return raw.select(
        normalize_id("tran_id").alias("tran_id"),
        normalize_id("account_id").alias("account_id"),
        normalize_id("branch_id").alias("branch_id"),
        coalesce("tran_amount", lit(0)).alias("tran_amount"),
        normalize_code(f"coalesce(tran_crncy, '{REPORTING_CURRENCY}')").alias(
            "tran_crncy"
        ),
        "tran_date",
        trim("tran_particular").alias("tran_particular"),
        trim("tran_remarks").alias("tran_remarks"),
        "created_date",
        "modified_date",
        *keep,
    )


def validate(
    versions: DataFrame, accounts: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Join cleaned versions to `accounts`, adding all of its columns and the reject reason, if any.

    Pass only the account columns you need. See `join_with_match_flag` for how `keys_from` is used.
    """
    joined = join_with_match_flag(
        versions,
        accounts,
        "account_id",
        "_has_account",
        versions if keys_from is None else keys_from,
    )
    checks = {
        "UNKNOWN_ACCOUNT": "_has_account",
        "NO_DATE": "tran_date IS NOT NULL",
        "NEGATIVE_AMOUNT": "tran_amount >= 0",
    }
    account_columns = [name for name in accounts.columns if name != "account_id"]
    return with_reject_reason(joined, checks).select(
        *versions.columns, *account_columns, REJECT_REASON
    )


def screened(
    raw: DataFrame, accounts: DataFrame, account_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each transaction's latest version with its reject reason, if any."""
    cleaned = clean(raw)
    latest = deduplicate_mostly_unique(
        cleaned.where("tran_id IS NOT NULL"), "tran_id", latest_first_order()
    )
    return validate(
        latest, accounts.select("account_id", *account_columns), keys_from=cleaned
    )


def with_derived_columns(versions: DataFrame, rules: Rules) -> DataFrame:
    """Add `tran_direction` and an `is_modified` flag for transactions modified after creation."""
    is_modified = expr("modified_date > created_date")
    return versions.withColumns(
        {"tran_direction": derive_direction(rules), "is_modified": is_modified}
    )


def stage(
    raw: DataFrame,
    accounts: DataFrame,
    rules: Rules,
    account_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each transaction's latest version, if valid. Rows with an unknown branch or currency are kept.

    Args:
        account_columns: Account columns to include from the validation join.
    """
    return with_derived_columns(
        filter_accepted(screened(raw, accounts, account_columns)), rules
    )


def summarize_description_coverage(raw: DataFrame, rules: Rules) -> DataFrame:
    """Return each distinct description with its direction and raw row count."""
    counts = raw.groupBy(trim("tran_particular").alias("tran_particular")).agg(
        count("*").alias("row_count")
    )
    return counts.select(
        "tran_particular", derive_direction(rules).alias("tran_direction"), "row_count"
    )
