"""Load delivered files through Bronze into Gold and reconcile each file."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cofferlake.functions.money import total
from cofferlake.functions.text import normalize_id
from cofferlake.operators.frames import union_all
from cofferlake.plans.catalog import MODELS
from cofferlake.plans.refresh import INCREMENTAL_MODELS, rebuild
from cofferlake.plans.warehouse import Warehouse
from cofferlake.sources.bronze import Bronze
from cofferlake.sources.declarations import ACCOUNT, TRANSACTION, RawTable
from cofferlake.sources.lines import load_files

# The target fact table for each raw table, and the amount column used to reconcile it.
FACT_COLUMN_BY_RAW_TABLE = {
    ACCOUNT: ("fct_account_balance", "balance_npr"),
    TRANSACTION: ("fct_transactions", "signed_amount_npr"),
}


def load_and_publish(
    warehouse: Warehouse, parsed: Mapping[RawTable, DataFrame], load_time: datetime
) -> DataFrame:
    """Ingest files with `load_files` into the Bronze layer that feeds the warehouse, then update all models.

    The load is logged last, so an interrupted load can be completed by resubmitting its files.
    """

    def publish(report: DataFrame) -> None:
        if not report.where("status = 'LOADED'").isEmpty():
            rebuild(warehouse, INCREMENTAL_MODELS)
        warehouse.publish_missing(MODELS)

    return load_files(
        Bronze(warehouse.spark, warehouse.root), parsed, load_time, publish
    )


def reconcile_files(warehouse: Warehouse, raw_table: RawTable) -> DataFrame:
    """Return the load number, Bronze and quarantined row counts, and Gold totals for each file of a raw table.

    The Gold totals are the count and NPR sum of the fact rows whose key appears in the file.
    """
    bronze, (fact_name, amount_column), key = (
        Bronze(warehouse.spark, warehouse.root),
        FACT_COLUMN_BY_RAW_TABLE[raw_table],
        raw_table.key,
    )
    bronze_rows = bronze.file_rows(raw_table).read()
    file_keys = bronze_rows.select("file_name", normalize_id(key).alias(key)).distinct()
    frames = [
        bronze.file_log()
        .read()
        .where(f"table_name = '{raw_table.name}' AND status = 'LOADED'"),
        bronze_rows.selectExpr("file_name", "true AS is_stored"),
        bronze.unreadable_lines(raw_table)
        .read()
        .selectExpr("file_name", "true AS is_quarantined"),
        file_keys.join(warehouse[fact_name], key).select(
            "file_name", key, amount_column
        ),
    ]
    return (
        union_all(frames, fill_missing=True)
        .groupBy("file_name")
        .agg(
            F.min("load_no").alias("loaded_in"),
            count("is_stored").alias("bronze_rows"),
            count("is_quarantined").alias("quarantined_rows"),
            count(key).alias("published_rows"),
            total(amount_column).alias("published_npr"),
        )
    )
