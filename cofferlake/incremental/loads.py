"""Incremental Silver loads: upsert accounts and append transactions.

Each load reads a high watermark from its target table and uses it to filter the raw rows before cleaning.
The watermark is pushed down to the scan as a literal. This keeps runs cheap, but misses rows that arrive
too late. The checks in `quality.reconcile` detect those rows, and `plans.refresh` backfills them.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cofferlake.functions.dates import interval_literal, timestamp_ntz_literal
from cofferlake.incremental.schedule import Run
from cofferlake.operators.changes import diff_schemas, conform_to_schema
from cofferlake.operators.joins import prefilter_by_batch_keys
from cofferlake.plans.warehouse import Warehouse
from cofferlake.silver import accounts, transactions
from cofferlake.sources.declarations import ACCOUNT, TRANSACTION
from cofferlake.sources.tables import PrePublishHook, Table

logger = logging.getLogger(__name__)

# Fallback watermark for a table that exists but has no non-null timestamps.
MIN_WATERMARK = datetime(1900, 1, 1)


@dataclass(frozen=True)
class IncrementalSelection:
    """The raw rows visible to a load and the subset it selects. The watermark `mark` is None on the initial load."""

    mark: datetime | None
    seen: DataFrame
    selected: DataFrame


@dataclass(frozen=True)
class PendingLoad:
    """A load that is written but not yet committed. `before` is the target table prior to the commit."""

    model: str
    run: Run
    selection: IncrementalSelection
    before: DataFrame
    written: DataFrame


# Called before a load commits, and again if the run is interrupted at that point and restarted.
LoadListener = Callable[[Warehouse, PendingLoad], None]


def get_high_watermark(table: Table, column: str) -> datetime | None:
    """Return the latest timestamp in a column, or None if the table does not exist."""
    return (table.latest_time(column) or MIN_WATERMARK) if table.exists() else None


def select_changed_accounts(warehouse: Warehouse, run: Run) -> IncrementalSelection:
    """Select the account records that changed strictly after the table-wide high watermark."""
    source_df = warehouse.seeing_until(run.landed_before).source(ACCOUNT)
    watermark = get_high_watermark(warehouse.table("stg_account"), "lchg_time")
    return IncrementalSelection(
        watermark,
        source_df,
        (
            source_df.where(col("lchg_time") > timestamp_ntz_literal(watermark))
            if watermark
            else source_df
        ),
    )


def select_recent_transactions(warehouse: Warehouse, run: Run) -> IncrementalSelection:
    """Select the transaction records created at or after the high watermark minus the lookback."""
    source_df = warehouse.seeing_until(run.landed_before).source(TRANSACTION)
    watermark = get_high_watermark(
        warehouse.table("stg_hist_transactional"), "created_date"
    )
    since = timestamp_ntz_literal(watermark) - interval_literal(
        warehouse.rules.lookback
    )
    return IncrementalSelection(
        watermark,
        source_df,
        source_df.where(col("created_date") >= since) if watermark else source_df,
    )


def sync_schema(table: Table, batch: DataFrame) -> None:
    """Rewrite a table with the batch's schema if it differs. New columns are null in existing rows."""
    if table.exists() and (changes := diff_schemas(table.read(), batch)):
        logger.info("bringing %s to new columns: %s", table.path, changes)
        table.replace(conform_to_schema(table.read(), batch))


def filter_new_records(
    table: Table, batch: DataFrame, keys_from: DataFrame
) -> DataFrame:
    """Return the batch rows whose key is not in the table, conformed to the table's schema.

    All existing keys are checked, since an id can reappear years later with a new date. `keys_from` must
    contain all the batch's keys and be cheap to scan; only existing keys that may match it are shuffled.
    """
    if not table.exists():
        return batch
    existing_df = table.read_for(keys_from)
    return conform_to_schema(
        batch.join(existing_df.select(*table.key), table.key, "left_anti"), existing_df
    )


def merge_accounts(
    warehouse: Warehouse,
    run: Run,
    listeners: Sequence[LoadListener] = (),
    columns: Sequence[str] = ("*",),
) -> None:
    """Upsert the latest record of each changed account into Silver, if it is valid.

    Rows are never deleted: if an account's latest record is invalid, the existing row is retained.

    Args:
        columns: SQL expressions selecting the Silver model columns to store. Must include `account_id`
            and `lchg_time`. If they differ from the previous run's, the table schema is updated to match.
    """
    table = warehouse.table("stg_account")
    if _is_run_committed(table, run):
        return
    selection = select_changed_accounts(warehouse, run)
    batch = accounts.stage(selection.selected, warehouse["stg_product"]).selectExpr(
        *columns
    )
    sync_schema(table, batch)
    table.upsert(
        batch,
        run.step,
        _make_publish_hook(listeners, warehouse, "stg_account", run, selection),
    )


def append_transactions(
    warehouse: Warehouse, run: Run, listeners: Sequence[LoadListener] = ()
) -> None:
    """Deduplicate and validate recent transactions, then append those with new ids to Silver.

    Transactions are validated against the currently stored accounts. Existing rows are never updated.
    """
    table = warehouse.table("stg_hist_transactional")
    if _is_run_committed(table, run):
        return
    selection = select_recent_transactions(warehouse, run)
    cleaned_df = transactions.clean(selection.selected)
    account_ids = warehouse.accounts().select("account_id")
    if selection.mark:
        account_ids = prefilter_by_batch_keys(account_ids, cleaned_df, "account_id")
    new_records = filter_new_records(
        table,
        transactions.stage(selection.selected, account_ids, warehouse.rules),
        keys_from=cleaned_df,
    )
    table.append(
        new_records,
        run.step,
        _make_publish_hook(
            listeners, warehouse, "stg_hist_transactional", run, selection
        ),
    )


def _is_run_committed(table: Table, run: Run) -> bool:
    if is_committed := table.has_applied(run.step):
        logger.info("%s already has the run of %s or a later one", table.path, run.time)
    return is_committed


def _make_publish_hook(
    listeners: Sequence[LoadListener],
    warehouse: Warehouse,
    model: str,
    run: Run,
    selection: IncrementalSelection,
) -> PrePublishHook | None:
    def notify_listeners(written_df: DataFrame) -> None:
        existing_df = (
            warehouse[model] if warehouse.is_stored(model) else written_df.limit(0)
        )
        for listener in listeners:
            listener(
                warehouse, PendingLoad(model, run, selection, existing_df, written_df)
            )

    return notify_listeners if listeners else None
