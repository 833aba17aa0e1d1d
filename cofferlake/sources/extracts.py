"""Batch and streaming readers for raw tables stored as Parquet extracts."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cofferlake.functions.dates import timestamp_ntz_literal
from cofferlake.sources.declarations import LANDED_AT, RawTable

# A raw data source takes a table definition and returns its rows with the declared schema.
Source = Callable[[RawTable], DataFrame]


def parquet_source(spark: SparkSession, folder: str) -> Source:
    """Create a source that reads each table from a file or directory named `<table>.parquet` in `folder`."""
    return lambda table: spark.read.schema(table.schema).parquet(
        f"{folder}/{table.name}.parquet"
    )


def landed_before(source: Source, cutoff: datetime | None) -> Source:
    """Filter a source to rows that landed strictly before `cutoff`. Tables without `landed_at` are read in full."""

    def read(table: RawTable) -> DataFrame:
        df = source(table)
        return (
            df.where(col(LANDED_AT) < timestamp_ntz_literal(cutoff))
            if LANDED_AT in df.columns
            else df
        )

    return source if cutoff is None else read


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table: RawTable,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read one table in the `parquet_source` layout as a stream, processing the oldest files first."""
    # By default, Spark silently ignores files more than a week older than the newest one seen.
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(f"{folder}/{{{table.name}.parquet}}")
