"""Check that each built-in query with a SQL equivalent returns the same result as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path
from types import SimpleNamespace

import pytest

from cofferlake.kpis.queries import kpi_lookup, kpi_summary
from cofferlake.plans.adhoc import open_warehouse
from cofferlake.storage import materialize
from tests import bank
from tests.compare import assert_matches_sql, get_physical_plan, collect_rows

PACKAGES = "gold history incremental kpis learning plans quality reports silver sources streaming".split()


def discover_queries():
    for package in PACKAGES:
        module = import_module(f"cofferlake.{package}.queries")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if (Path(module.__file__).parent / "sql" / f"{name}.sql").exists():
                yield name, query


QUERIES = dict(discover_queries())

# Together, these queries cover every strategy for handling key skew.
HOT_KEY_QUERIES = (
    "account_statement",
    "balance_movement_reconcile",
    "dq_bronze_constraints",
    "duplicate_postings",
    "history_backfill",
    "incremental_append",
    "silver_rejects",
    "stream_quality_monitor",
    "transactions_as_of",
)


@pytest.fixture(scope="module")
def tangled_extracts(tmp_path_factory):
    return bank.write_extracts(tmp_path_factory.mktemp("tangled"), bank.tangled(seed=1))


@pytest.fixture(scope="module")
def results(request, spark, small_extracts):
    """Return a completed future per selected query. Queries run concurrently because each leaves most cores idle."""

    def run_query(name):
        df = QUERIES[name](spark, small_extracts)
        return SimpleNamespace(rows=materialize(df), plan=get_physical_plan(df))

    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(names)}


@pytest.mark.parametrize("name", QUERIES)
def test_query_plan_has_no_python_udfs_cartesian_products_or_nested_loop_joins(
    results, name
):
    plan = results[name].result().plan
    assert not [
        operator
        for operator in ("Python", "Pandas", "CartesianProduct", "NestedLoopJoin")
        if operator in plan
    ]


@pytest.mark.parametrize("name", HOT_KEY_QUERIES)
def test_query_matches_sql_on_edge_cases_without_broadcasts(
    spark, tangled_extracts, nothing_fits_broadcast, name
):
    assert_matches_sql(QUERIES[name](spark, tangled_extracts), tangled_extracts, name)


def test_summary_names_and_describes_every_kpi(spark, tangled_extracts):
    warehouse = open_warehouse(spark, tangled_extracts)
    summary_df = kpi_summary(spark, warehouse)
    description_columns = ["business_definition", "formula", "aggregation_grouping"]

    assert_matches_sql(
        summary_df.drop(*description_columns), tangled_extracts, "named_kpis"
    )
    descriptions = collect_rows(
        summary_df.select("kpi_name", *description_columns).distinct()
    )
    assert len(descriptions) == 12 and all(all(row) for row in descriptions)
    result_df = kpi_lookup(spark, warehouse, "Card Penetration")
    assert (
        collect_rows(result_df)
        == collect_rows(summary_df.where("kpi_name = 'Card Penetration'"))
        != []
    )
