"""Streaming jobs for raw transaction versions. Results are independent of how rows are split across files and batches.

An id can reappear months later, long after a watermark would have evicted its state. Seen ids are therefore
tracked in a table, and each micro-batch shuffles only the rows that may match it. Accounts are read
from Silver, where they are published once before the stream starts if the table does not exist.

Totals are updated after a batch's rows are written but before they are committed. If the stream
stops in between, the replayed batch produces the same rows and the totals skip the duplicate update.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, expr, lit
from pyspark.sql.streaming import StreamingQuery

from cofferlake.functions.money import total
from cofferlake.gold.facts import with_amounts_npr
from cofferlake.incremental.loads import sync_schema
from cofferlake.incremental.totals import (
    add_to_totals,
    as_monthly_kpis,
    monthly_increments,
)
from cofferlake.operators.dedup import first_per_key, select_upsert_rows
from cofferlake.operators.joins import join_lookup, prefilter_by_batch_keys
from cofferlake.plans.warehouse import Warehouse
from cofferlake.silver import transactions
from cofferlake.silver.screening import filter_accepted
from cofferlake.sources.declarations import LANDED_AT
from cofferlake.sources.tables import WriteStep, Table
from cofferlake.streaming.runner import start


def late_rows(warehouse: Warehouse) -> Table:
    """Return the table where `append_transactions` quarantines late raw rows for a later backfill."""
    return warehouse.table_in("quarantine", "late_transactions")


def read_live_daily_flows(warehouse: Warehouse) -> DataFrame:
    """Read the current daily inflow and outflow per branch, as written by `maintain_daily_flows`."""
    return _get_daily_totals_table(warehouse).read().where("txn_count > 0")


def read_live_monthly_kpis(warehouse: Warehouse) -> DataFrame:
    """Read the current monthly transaction count, value and net flow, as written by `maintain_monthly_kpis`."""
    return as_monthly_kpis(_get_monthly_totals_table(warehouse).read())


def append_transactions(
    stream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Write each transaction's earliest-landed valid, on-time record to Silver, and quarantine late rows.

    This is append-only when rows are processed in landing order. Files may be out of order, so a record
    with an earlier landing time replaces the existing one. Rows written by a batch load have no
    landing time and are never replaced.
    """
    warehouse.publish_missing(["stg_account"])
    table = warehouse.table("stg_hist_transactional")

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        late_rows(warehouse).append(
            batch_df.where(transactions.is_late(warehouse.rules.lookback)), step
        )
        valid_df = _get_valid_transactions(batch_df, warehouse)
        sync_schema(table, valid_df)
        existing_df = _read_matching_rows(batch_df, table, valid_df)
        table.upsert(
            select_upsert_rows(
                existing_df,
                valid_df,
                table.key,
                _arrival_order(),
                sized_by=_get_transaction_ids(batch_df),
            ),
            step,
        )

    return start(stream, warehouse, "transaction_append", write_batch, every)


def maintain_daily_flows(
    stream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain flows per known branch and creation date, over the transactions that `append_transactions` writes."""
    warehouse.publish_missing(["stg_account"])
    log_table = warehouse.table_in("streams", "daily_flows_counted", ["tran_id"])

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        def update_totals(added_df: DataFrame, superseded_df: DataFrame) -> None:
            add_to_totals(
                _get_daily_totals_table(warehouse),
                _compute_daily_deltas(added_df, superseded_df),
                step,
            )

        valid_df = _get_valid_transactions(
            transactions.without_remarks(batch_df), warehouse
        )
        existing_df = _read_matching_rows(batch_df, log_table, valid_df)
        upserts_df = select_upsert_rows(
            existing_df,
            valid_df,
            log_table.key,
            _arrival_order(),
            sized_by=_get_transaction_ids(batch_df),
        )
        converted_df = with_amounts_npr(upserts_df, warehouse["fx_rates"])
        branches_df = warehouse["dim_branch"].selectExpr(
            "branch_id", "true AS has_branch"
        )
        _append_log_and_update_totals(
            log_table,
            join_lookup(converted_df, branches_df, "branch_id", "left"),
            existing_df,
            _arrival_order(),
            step,
            update_totals,
        )

    return start(stream, warehouse, "daily_flows", write_batch, every)


def maintain_monthly_kpis(
    stream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain the monthly KPIs so that they match a full rebuild of all rows received so far.

    Each transaction's latest version takes precedence even if invalid, and is validated and converted on arrival.
    """
    warehouse.publish_missing(["stg_account"])
    log_table = warehouse.table_in(
        "streams", "latest_transaction_versions", ["tran_id"]
    )

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        def update_totals(added_df: DataFrame, superseded_df: DataFrame) -> None:
            add_to_totals(
                _get_monthly_totals_table(warehouse),
                monthly_increments(
                    filter_accepted(added_df), filter_accepted(superseded_df)
                ),
                step,
            )

        incoming_df = transactions.clean(transactions.without_remarks(batch_df)).where(
            "tran_id IS NOT NULL"
        )
        existing_df = log_table.read_for(incoming_df)
        order_by = transactions.latest_first_order()
        upserts_df = select_upsert_rows(
            existing_df, incoming_df, log_table.key, order_by, sized_by=incoming_df
        )
        validated_df = transactions.validate(
            upserts_df,
            _get_matching_accounts(incoming_df, warehouse),
            keys_from=incoming_df,
        )
        enriched_df = transactions.with_derived_columns(validated_df, warehouse.rules)
        _append_log_and_update_totals(
            log_table,
            with_amounts_npr(enriched_df, warehouse["fx_rates"]),
            existing_df,
            order_by,
            step,
            update_totals,
        )

    return start(stream, warehouse, "monthly_kpis", write_batch, every)


def _get_daily_totals_table(warehouse: Warehouse) -> Table:
    return warehouse.table_in("gold", "branch_daily_flows", ["flow_date", "branch_id"])


def _get_monthly_totals_table(warehouse: Warehouse) -> Table:
    return warehouse.table_in("gold", "live_monthly_totals", ["tran_month"])


def _arrival_order() -> list[Column]:
    return [asc_nulls_first(LANDED_AT), *transactions.latest_first_order()]


def _get_transaction_ids(batch_df: DataFrame) -> DataFrame:
    return transactions.clean(batch_df).select("tran_id").where("tran_id IS NOT NULL")


def _get_matching_accounts(cleaned_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    return prefilter_by_batch_keys(
        warehouse.accounts().select("account_id"), cleaned_df, "account_id"
    )


def _read_matching_rows(
    batch_df: DataFrame, table: Table, template_df: DataFrame
) -> DataFrame:
    """Read the existing rows that may match a raw batch. Its ids are cheaper to scan before validation than after."""
    return (
        table.read_for(transactions.clean(batch_df))
        if table.exists()
        else template_df.limit(0)
    )


def _get_valid_transactions(batch_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return a batch's valid, on-time rows with the Silver columns plus the landing time."""
    on_time_df = transactions.clean(batch_df, keep=[LANDED_AT]).where(
        ~transactions.is_late(warehouse.rules.lookback)
    )
    valid_df = filter_accepted(
        transactions.validate(
            on_time_df.where("tran_id IS NOT NULL"),
            _get_matching_accounts(on_time_df, warehouse),
        )
    )
    enriched_df = transactions.with_derived_columns(valid_df, warehouse.rules)
    return enriched_df.select(*enriched_df.drop(LANDED_AT).columns, LANDED_AT)


def _append_log_and_update_totals(
    log_table: Table,
    upserts_df: DataFrame,
    existing_df: DataFrame,
    order_by: Sequence[Column],
    step: WriteStep,
    update_totals: Callable[[DataFrame, DataFrame], None],
) -> None:
    """Append each id's new current row to the log, and call `update_totals` with the added and superseded rows.

    A superseded row is retracted using its logged values, even if accounts, branches or rates have since changed.
    """

    def before_publish(written_df: DataFrame) -> None:
        superseded_df = (
            existing_df.join(written_df, log_table.key, "left_semi")
            if log_table.exists()
            else written_df.limit(0)
        )
        update_totals(written_df, first_per_key(superseded_df, log_table.key, order_by))

    log_table.append(upserts_df, step, before_publish)


def _compute_daily_deltas(added_df: DataFrame, superseded_df: DataFrame) -> DataFrame:
    weighted_df = added_df.withColumn("weight", lit(1)).unionByName(
        superseded_df.withColumn("weight", lit(-1))
    )
    return (
        weighted_df.where("has_branch")
        .groupBy("branch_id", expr("CAST(created_date AS DATE) AS flow_date"))
        .agg(
            F.sum("weight").alias("txn_count"),
            total(
                expr("IF(tran_direction = 'CREDIT', weight * tran_amount_npr, NULL)")
            ).alias("inflow_npr"),
            total(
                expr("IF(tran_direction = 'DEBIT', weight * tran_amount_npr, NULL)")
            ).alias("outflow_npr"),
        )
    )
