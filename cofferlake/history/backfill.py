"""Backfill SCD Type 2 account history from all raw account states. `valid_from` is the source change timestamp.

Unlike snapshots, this also captures intermediate changes between runs.
"""

from pyspark.sql import DataFrame

from cofferlake.history.snapshots import SNAPSHOT_COLUMNS, TRACKED_COLUMNS
from cofferlake.operators.sequences import OrderedGroups
from cofferlake.operators.versioning import Timeline
from cofferlake.plans.warehouse import Warehouse
from cofferlake.silver import accounts
from cofferlake.sources.tables import Table


def history_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the backfilled account history."""
    return warehouse.table_in(
        "snapshots", "account_history", ["account_id", "valid_from"]
    )


def get_timestamped_states(raw_df: DataFrame) -> DataFrame:
    """Return valid account states with a non-null change timestamp, including conflicting and duplicate records."""
    return accounts.get_valid_states(raw_df).where("lchg_time IS NOT NULL")


def build_timeline(states_df: DataFrame) -> Timeline:
    """Build a timeline from `get_timestamped_states` output, breaking timestamp ties the same way as Silver."""
    return Timeline(
        OrderedGroups.of(states_df, ["account_id"], ["lchg_time"]).without_ties(
            accounts.latest_first_order()
        ),
        TRACKED_COLUMNS,
    )


def to_history_schema(versions_df: DataFrame) -> DataFrame:
    """Project account versions, which must already have `valid_to`, to the history table schema."""
    return versions_df.selectExpr(
        *SNAPSHOT_COLUMNS, "lchg_time AS valid_from", "valid_to"
    )


def build_account_history(raw_df: DataFrame) -> DataFrame:
    """Build the full account history. Reverting to earlier values also creates a new version."""
    return to_history_schema(build_timeline(get_timestamped_states(raw_df)).versions())


def version_starts(raw_df: DataFrame) -> DataFrame:
    """Return the same versions as `build_account_history` without `valid_to`, saving one pass over the data."""
    return (
        build_timeline(get_timestamped_states(raw_df))
        .version_starts()
        .selectExpr(*SNAPSHOT_COLUMNS, "lchg_time AS valid_from")
    )
