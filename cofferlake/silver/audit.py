"""Rejected records and row count reconciliation for the Silver layer."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from cofferlake.operators.frames import union_all
from cofferlake.silver.screening import REJECT_REASON

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class ValidationResult(NamedTuple):
    """A Silver model's raw rows and its deduplicated rows with reject reasons. `key` is the key column of both."""

    model: str
    key: str
    raw: DataFrame
    screened: DataFrame


def get_rejected_records(result: ValidationResult) -> DataFrame:
    """Return the deduplicated records that failed validation, with their reason and cleaned values as JSON."""
    value_columns = [name for name in result.screened.columns if name != REJECT_REASON]
    return result.screened.where(f"{REJECT_REASON} IS NOT NULL").select(
        lit(result.model).alias("model"),
        col(result.key).alias("record_id"),
        col(REJECT_REASON).alias("reason"),
        to_json(struct(*value_columns), _JSON_OPTIONS).alias("record"),
    )


def build_row_audit(result: ValidationResult) -> DataFrame:
    """Return one row breaking the model's raw row count down into keyless, superseded, rejected and kept."""
    raw_counts = result.raw.selectExpr(
        "count(*) AS raw", f"count_if(coalesce(trim({result.key}), '') = '') AS keyless"
    )
    validation_counts = result.screened.selectExpr(
        "count(*) AS winning", f"count({REJECT_REASON}) AS rejected"
    )
    return union_all([raw_counts, validation_counts], fill_missing=True).selectExpr(
        f"'{result.model}' AS model",
        "sum(raw) AS raw_rows",
        "sum(keyless) AS keyless_rows",
        "sum(raw) - sum(keyless) - sum(winning) AS superseded_rows",
        "sum(rejected) AS rejected_rows",
        "sum(winning) - sum(rejected) AS kept_rows",
    )
