"""Predefined load jobs, each returning a report of the data it wrote."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cofferlake.incremental.schedule import CATCH_UP_RUNS
from cofferlake.operators.frames import literal_table
from cofferlake.plans.adhoc import DataSource, open_warehouse
from cofferlake.plans.warehouse import Warehouse
from cofferlake.quality.suite import get_model_checks, run_checks
from cofferlake.sources import lines
from cofferlake.sources.declarations import (
    ACCOUNT,
    ACCOUNT_LINES,
    BANK_TABLES,
    TRANSACTION,
    TRANSACTION_LINES,
)
from cofferlake.sources.seeds import with_rates_file

logger = logging.getLogger(__name__)


def load_rates(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the Silver exchange rates from a file, validate them, and return them with an `is_positive` flag.

    Failed checks are logged. Invalid rows are retained so that the file's maintainer can inspect them.
    """
    replace(
        warehouse, source=with_rates_file(warehouse.spark, warehouse.source, path)
    ).publish("fx_rates")
    for check, violation_count in run_checks(
        warehouse, get_model_checks(["fx_rates"])
    ).items():
        if violation_count:
            logger.warning(
                "%s: check %s on %s found %d at fault",
                path,
                check.name,
                check.column,
                violation_count,
            )
    return warehouse["fx_rates"].selectExpr("*", "rate_to_npr > 0 AS is_positive")
