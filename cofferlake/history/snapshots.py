"""SCD Type 2 account history from periodic Silver snapshots. `valid_from` is the time of the run that detected the change."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    row_number,
    struct,
)

from cofferlake.functions.dates import timestamp_ntz_literal
from cofferlake.incremental.schedule import Run
from cofferlake.operators.versioning import create_initial_versions, apply_scd2_snapshot
from cofferlake.plans.warehouse import Warehouse
from cofferlake.sources.tables import Table

# A change in any of these columns creates a new version.
TRACKED_COLUMNS = ("account_balance", "acct_cls_flg", "branch_id", "product_id")

# Columns stored in each version. Untracked columns keep their values from when the version was created.
SNAPSHOT_COLUMNS = (
    "account_id",
    "cust_id",
    "branch_id",
    "product_id",
    "schm_type",
    "account_balance",
    "lien_amt",
    "acct_cls_flg",
    "acct_crncy_code",
)


def snapshot_table(warehouse: Warehouse) -> Table:
    """Return the snapshot table. Each account has at most one version per run, which limits key skew.

    The table is partitioned by `is_open`, so a snapshot never reads or rewrites closed versions.
    """
    return warehouse.table_in(
        "snapshots",
        "snap_account",
        ["account_id", "valid_from"],
        partitioned_by="is_open",
    )


def take_snapshot(warehouse: Warehouse, run: Run) -> None:
    """Close the current versions of changed accounts and insert versions for changed and new accounts.

    Both happen in a single write, so every account always has exactly one open version.
    """
    table = snapshot_table(warehouse)
    current_df = warehouse.accounts().select(*SNAPSHOT_COLUMNS, "lchg_time")
    if table.exists():
        versions_df = apply_scd2_snapshot(
            table.read().where("is_open"),
            current_df,
            "account_id",
            TRACKED_COLUMNS,
            run.time,
        )
    else:
        versions_df = create_initial_versions(current_df, run.time)
    snapshot_df = versions_df.selectExpr(
        "*",
        "valid_from AS updated_at",
        "account_id || '@' || valid_from AS scd_id",
        "valid_to IS NULL AS is_open",
    )
    table.append(snapshot_df, run.step, replacing=["true"])


def get_current_versions(history_df: DataFrame) -> DataFrame:
    """Return each account's current version and total version count."""
    with_counts_df = history_df.withColumn(
        "version_count", count("*").over(Window.partitionBy("account_id"))
    )
    return with_counts_df.where("valid_to IS NULL").select(
        *SNAPSHOT_COLUMNS, "lchg_time", "valid_from", "version_count"
    )


def get_balance_history(history_df: DataFrame, account_id: str) -> DataFrame:
    """Return one account's balance for each version, numbered and sorted oldest first."""
    version_number = row_number().over(
        Window.partitionBy("account_id").orderBy("valid_from")
    )
    return (
        history_df.where(col("account_id") == account_id)
        .select(
            "account_id",
            version_number.alias("version_no"),
            "account_balance",
            "valid_from",
            "valid_to",
        )
        .orderBy("version_no")
    )


def get_versions_as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each account that was valid at `as_of`. `valid_from` is inclusive, `valid_to` exclusive."""
    has_ended = coalesce(col("valid_to") <= timestamp_ntz_literal(as_of), lit(False))
    return history_df.where(
        (col("valid_from") <= timestamp_ntz_literal(as_of)) & ~has_ended
    ).select(*SNAPSHOT_COLUMNS, "valid_from", "valid_to")


def count_snapshot_changes(history_df: DataFrame) -> DataFrame:
    """Count new accounts and each type of account change per snapshot. Snapshots with no changes are omitted."""
    previous_values = lag(struct(*TRACKED_COLUMNS)).over(
        Window.partitionBy("account_id").orderBy("valid_from")
    )
    change_conditions = {
        "closed": "old.acct_cls_flg <> 'Y' AND acct_cls_flg = 'Y'",
        "reopened": "old.acct_cls_flg = 'Y' AND acct_cls_flg <> 'Y'",
        "moved_branch": "old.branch_id IS DISTINCT FROM branch_id",
        "changed_product": "old.product_id IS DISTINCT FROM product_id",
        "changed_balance": "old.account_balance <> account_balance",
    }
    count_exprs = [
        expr(f"count_if(old IS NOT NULL AND {condition}) AS {name}")
        for name, condition in change_conditions.items()
    ]
    by_snapshot = history_df.withColumn("old", previous_values).groupBy(
        col("valid_from").alias("snapshot_time")
    )
    return by_snapshot.agg(expr("count_if(old IS NULL) AS new_accounts"), *count_exprs)
