"""Purge long-closed accounts from every layer, following the source system's rules.

Deletes cascade to an account's cards and transactions, and to customers with no remaining accounts. Rows are
removed from the tables immediately; the superseded data files remain until the next retention job. Logs,
quarantined lines, stored check results and tables maintained by streaming jobs are not purged.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cofferlake.functions.dates import timestamp_ntz_literal
from cofferlake.functions.text import normalize_id
from cofferlake.history.backfill import history_table
from cofferlake.history.snapshots import snapshot_table
from cofferlake.operators.frames import union_all
from cofferlake.operators.joins import anti_join_parents
from cofferlake.plans.build import contents, inventory
from cofferlake.plans.refresh import rebuild
from cofferlake.plans.warehouse import Warehouse
from cofferlake.session import run_concurrently
from cofferlake.sources.bronze import Bronze
from cofferlake.sources.declarations import (
    ACCOUNT,
    BANK_TABLES,
    CARD,
    CUSTOMER,
    TRANSACTION,
)
from cofferlake.sources.tables import Table
from cofferlake.storage import materialize


def purge(warehouse: Warehouse, closed_before: datetime) -> DataFrame:
    """Delete closed accounts last changed before `closed_before` from a warehouse built on its own Bronze layer.

    Returns `rows_before`, `rows_after` and `control_total` for each `table_name`. Silver determines which accounts
    to purge and is rebuilt last, so rerunning an interrupted purge selects the same accounts.
    """
    bronze = Bronze(warehouse.spark, warehouse.root)
    warehouse.publish_missing(["stg_account"])
    counts_before = _count_table_rows(warehouse, bronze, "rows_before")
    expired = warehouse.accounts().where(
        col("is_closed") & (col("lchg_time") < timestamp_ntz_literal(closed_before))
    )
    purge_keys = materialize(expired.select("account_id", "cust_id"))

    if not purge_keys.isEmpty():
        bronze_tables = [
            get_table(table)
            for table in (ACCOUNT, CARD, TRANSACTION)
            for get_table in (bronze.table, bronze.file_rows)
        ]
        targets = [
            table
            for table in (
                *bronze_tables,
                snapshot_table(warehouse),
                history_table(warehouse),
            )
            if table.exists()
        ]
        run_concurrently(
            warehouse.spark,
            lambda table: _delete_rows(table, purge_keys, "account_id"),
            targets,
        )
        retained_customers = (
            bronze.read(ACCOUNT)
            .select(normalize_id("customer_id").alias("cust_id"))
            .distinct()
        )
        customers_to_purge = (
            purge_keys.select("cust_id")
            .distinct()
            .join(retained_customers, "cust_id", "left_anti")
        )
        _delete_rows(bronze.table(CUSTOMER), materialize(customers_to_purge), "cust_id")
    rebuild(warehouse, ["stg_customer", "stg_account"])

    totals = inventory(warehouse).selectExpr("model AS table_name", "control_total")
    return counts_before.join(
        _count_table_rows(warehouse, bronze, "rows_after"), "table_name"
    ).join(totals, "table_name", "left")


def _delete_rows(table: Table, purge_keys: DataFrame, id_column: str) -> None:
    """Rewrite a table without the rows whose normalized `id_column` appears in `purge_keys`."""
    rows = table.read().withColumn("_id", normalize_id(id_column))
    table.replace(
        anti_join_parents(
            rows, purge_keys.selectExpr(f"{id_column} AS _id"), "_id"
        ).drop("_id")
    )


def _count_table_rows(warehouse: Warehouse, bronze: Bronze, alias: str) -> DataFrame:
    tables = {
        raw_table.name: bronze.read(raw_table) for raw_table in BANK_TABLES
    } | contents(warehouse)
    return union_all(
        tables[table].selectExpr(f"'{table}' AS table_name", f"count(*) AS {alias}")
        for table in tables
    )
