"""Generic column checks and helpers for running checks."""

from collections.abc import Hashable, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from cofferlake.operators.frames import union_all
from cofferlake.operators.joins import join_skewed

Name = TypeVar("Name", bound=Hashable)


class CheckFailed(Exception):
    """Raised when a failed check prevents rows from being published."""


def find_null_rows(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return rows.where(isnull(column))


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value with its `row_count`."""
    return (
        rows.where(isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
        .where("row_count > 1")
    )


def find_unaccepted_values(
    rows: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return each non-null value not in `accepted` as `bad_value`, with its `row_count`."""
    value = col(column)
    return (
        rows.where(~value.isin(*accepted))
        .groupBy(value.alias("bad_value"))
        .agg(F.count("*").alias("row_count"))
    )


def find_orphan_rows(
    rows: DataFrame,
    column: str,
    parents: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose non-null foreign key `column` has no match in the same column of `parents`.

    See `join_skewed` for `sample_from`.
    """
    return join_skewed(
        rows.where(isnotnull(column)),
        parents.select(column),
        [column],
        "left_anti",
        sample_from,
    )


def find_key_violations(rows: DataFrame, key: str) -> dict[str, DataFrame]:
    """Return the uniqueness and not-null violations of a key column, for use with `require_no_violations`."""
    return {
        f"repeated {key}": find_duplicate_values(rows, key),
        f"null {key}": find_null_rows(rows, key),
    }


def count_violations(
    violations: Mapping[Name, DataFrame],
    rows: DataFrame | None = None,
    count_exprs: Mapping[Name, str] | None = None,
) -> dict[Name, int]:
    """Count the rows of each DataFrame in `violations` using a single Spark query.

    Args:
        count_exprs: Additional counts as SQL aggregate expressions, all evaluated in one pass over `rows`.
    """
    indexed_counts = [
        df.selectExpr(f"{index} AS number", "count(*) AS n")
        for index, df in enumerate(violations.values())
    ]
    if count_exprs:
        aggregated = rows.selectExpr(
            f"posexplode(array({', '.join(count_exprs.values())})) AS (place, n)"
        )
        indexed_counts.append(
            aggregated.selectExpr(f"{len(violations)} + place AS number", "n")
        )
    counts = dict(union_all(indexed_counts).collect()) if indexed_counts else {}
    return {
        name: counts[index]
        for index, name in enumerate([*violations, *(count_exprs or ())])
    }


def require_no_violations(model: str, violations: Mapping[str, DataFrame]) -> None:
    """Raise `CheckFailed` if any DataFrame in `violations` is non-empty."""
    failures = [
        f"{count} {name}"
        for name, count in count_violations(violations).items()
        if count
    ]
    if failures:
        raise CheckFailed(f"{model} has {', '.join(failures)}")
