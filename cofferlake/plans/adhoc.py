"""Defaults for running the predefined queries directly on a folder of extracts."""

from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from cofferlake.plans.warehouse import Warehouse
from cofferlake.rules import Rules
from cofferlake.sources.bronze import Bronze
from cofferlake.sources.declarations import BANK_TABLES
from cofferlake.sources.extracts import parquet_source
from cofferlake.storage import scratch_folder

# Use a fixed date instead of today so that results are reproducible for the same extracts.
REPORTING_DATE = date(2026, 1, 1)

# Query input: a folder of Parquet extracts, or a warehouse with its own rules and tables.
DataSource = str | Warehouse


def open_warehouse(spark: SparkSession, source: DataSource) -> Warehouse:
    """Return `source` if it is a warehouse, or open an empty one over that folder in the shared scratch space."""
    if isinstance(source, Warehouse):
        return source
    return Warehouse(
        spark,
        parquet_source(spark, source),
        scratch_folder(spark),
        Rules(as_of=REPORTING_DATE),
    )


def open_on_bronze(spark: SparkSession, source: DataSource) -> Warehouse:
    """Like `open_warehouse`, but copy a folder's six bank tables into Bronze and read them from there."""
    if isinstance(source, Warehouse):
        return source
    base = open_warehouse(spark, source)
    bronze = Bronze(spark, base.root)
    bronze.replace_all(base.source)
    return replace(
        base,
        source=lambda table: (
            bronze.read(table) if table in BANK_TABLES else base.source(table)
        ),
    )
