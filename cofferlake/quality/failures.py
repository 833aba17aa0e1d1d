"""Store the rows that fail data quality checks for later investigation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json

from cofferlake.operators.frames import union_all
from cofferlake.operators.skew import sampling_once
from cofferlake.plans.warehouse import Warehouse
from cofferlake.quality.suite import CHECKS, Check
from cofferlake.session import run_concurrently
from cofferlake.sources.tables import Table


def get_failures_table(warehouse: Warehouse) -> Table:
    """Return the table of failing rows, partitioned by check."""
    return warehouse.table_in("quality", "failing_rows", partitioned_by="check_id")


@sampling_once()
def store_failing_rows(warehouse: Warehouse, checks: Sequence[Check] = CHECKS) -> None:
    """Run the checks and atomically overwrite their partitions. Other checks' partitions are left unchanged."""
    warehouse = warehouse.with_views_computed(check.model for check in checks)

    def build_failure_rows(check: Check) -> DataFrame:
        return check.violations(warehouse[check.model], warehouse).select(
            lit(check.name).alias("check_name"),
            lit(check.model).alias("model"),
            lit(check.column).alias("column_name"),
            expr(check.record_id).alias("record_id"),
            to_json(struct("*"), {"ignoreNullFields": "false"}).alias("detail"),
            lit(check.id).alias("check_id"),
        )

    if checks:
        rows = union_all(run_concurrently(warehouse.spark, build_failure_rows, checks))
        get_failures_table(warehouse).append(
            rows, replacing=[check.id for check in checks]
        )


def failing_rows(warehouse: Warehouse, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Read the stored failures for `checks`, each with its `record_id` and the failing row as JSON in `detail`."""
    is_selected = col("check_id").isin([check.id for check in checks])
    return get_failures_table(warehouse).read().where(is_selected).drop("check_id")
