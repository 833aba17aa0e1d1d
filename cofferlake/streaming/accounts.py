"""Streaming jobs for raw account states.

Late data is accepted indefinitely, so an account's state can never be evicted. State is therefore
kept in the target table rather than in Spark's state store. Each micro-batch shuffles only the
accounts it contains and rewrites only the files that hold them. Results are independent of
arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cofferlake.history.backfill import (
    to_history_schema,
    get_timestamped_states,
    build_timeline,
)
from cofferlake.operators.dedup import select_upsert_rows
from cofferlake.operators.frames import cached
from cofferlake.operators.joins import join_skewed
from cofferlake.plans.warehouse import Warehouse
from cofferlake.silver import accounts
from cofferlake.sources.tables import WriteStep, Table
from cofferlake.streaming.runner import start


def merge_accounts(
    stream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each account's latest valid state into Silver, ignoring invalid and stale states."""
    table = warehouse.table("stg_account")

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        incoming_df = accounts.get_valid_states(batch_df)
        upserts_df = select_upsert_rows(
            table.read_for(incoming_df),
            incoming_df,
            table.key,
            accounts.latest_first_order(),
        )
        table.upsert(
            accounts.with_product_scheme(
                accounts.with_status(upserts_df), warehouse["stg_product"]
            ),
            step,
        )

    return start(stream, warehouse, "account_merge", write_batch, every)


def maintain_history(
    stream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the SCD Type 2 history read by `read_live_history`, inserting each state at its change time.

    The table also retains unchanged states, because a late-arriving state with an earlier change time
    can cause them to open a new version.
    """
    table = _get_history_table(warehouse)

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        with cached(get_timestamped_states(batch_df)) as incoming_df:
            if not table.exists():
                table.upsert(build_timeline(incoming_df).annotated_states(), step)
                return
            with cached(table.read_for(incoming_df)) as existing_df, cached(
                _get_affected_states(existing_df, incoming_df)
            ) as affected_df:
                rebuilt_df = build_timeline(
                    affected_df.select(*incoming_df.columns).unionByName(incoming_df)
                ).annotated_states()
                table.upsert(
                    rebuilt_df.subtract(affected_df.select(*rebuilt_df.columns)), step
                )

    return start(stream, warehouse, "account_history", write_batch, every)


def read_live_history(warehouse: Warehouse) -> DataFrame:
    """Read the history of all states streamed so far, equivalent to a backfill of the same states."""
    return to_history_schema(
        _get_history_table(warehouse).read().where("opens_version")
    )


def _get_history_table(warehouse: Warehouse) -> Table:
    return warehouse.table_in(
        "snapshots", "live_account_history", ["account_id", "lchg_time"]
    )


def _get_affected_states(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the existing states whose versions had not ended before their account's earliest incoming state."""
    earliest_df = incoming_df.groupBy("account_id").agg(
        F.min("lchg_time").alias("earliest")
    )
    matched_df = join_skewed(existing_df, earliest_df, ["account_id"])
    return matched_df.where("valid_to IS NULL OR valid_to >= earliest").drop("earliest")
