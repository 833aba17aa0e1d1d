"""Test helpers for order-independent row comparison, query plan inspection and partition skew checks."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest

from cofferlake.cross_check import build_sql_statement
from cofferlake.sources.declarations import RAW_TABLES_BY_NAME


def sort_rows(rows):
    """Return the rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def collect_values(df, column):
    return [value for (value,) in collect_rows(df, column)]


def run_duckdb_query(extracts_dir, query_name):
    """Run the named cross-check query in DuckDB against a directory of Parquet extracts."""
    connection = duckdb.connect()
    for table in RAW_TABLES_BY_NAME:
        connection.read_parquet(
            str(Path(extracts_dir) / f"{table}.parquet")
        ).create_view(table)
    return connection.sql(build_sql_statement(query_name)).to_arrow_table().to_pylist()


def assert_matches_sql(df, extracts_dir, query_name):
    expected = run_duckdb_query(extracts_dir, query_name)
    assert all(sorted(row) == sorted(df.columns) for row in expected[:1])
    expected_rows = sort_rows(
        [row[column] for column in df.columns] for row in expected
    )
    assert collect_rows(df) == [
        tuple(map(_approx_if_float, row)) for row in expected_rows
    ]


def _approx_if_float(value):
    return pytest.approx(value) if isinstance(value, float) else value


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_sql_metric(df, metric):
    """Execute a DataFrame and return a Spark SQL metric summed over all nodes of the executed plan."""

    def sum_metric(node):
        getter = {"AdaptiveSparkPlan": "executedPlan"}.get(
            node.nodeName(), "plan" * ("QueryStage" in node.nodeName())
        )
        children = node.children()
        subplans = (
            [getattr(node, getter)()]
            if getter
            else [children.apply(index) for index in range(children.size())]
        )
        node_metric = node.metrics().get(metric)
        return (node_metric.get().value() if node_metric.isDefined() else 0) + sum(
            map(sum_metric, subplans)
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def largest_partition_share(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
