"""Exchange rate seed data, maintained manually in a CSV file."""

from pyspark.sql import DataFrame, SparkSession

from cofferlake.sources.declarations import RATES
from cofferlake.sources.extracts import Source

_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "escape": '"',
    "multiLine": True,
    # Override the default null marker (the empty string) so that a quoted empty code is not read as null.
    "nullValue": "\0",
}


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with the header `currency_code,rate_to_npr`. A different header or malformed row is an error."""
    return spark.read.options(**_CSV_OPTIONS).schema(RATES.schema).csv(path)


def with_rates_file(spark: SparkSession, source: Source, path: str) -> Source:
    """Return a source that reads the rates from a file and all other tables from `source`."""
    return lambda table: read_rates(spark, path) if table is RATES else source(table)
