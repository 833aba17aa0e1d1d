"""Test the daily job, refreshes, file loads and purges on small datasets, including interrupted runs."""

import json
from dataclasses import replace

import pytest

from cofferlake.history.snapshots import snapshot_table
from cofferlake.incremental.schedule import Run
from cofferlake.operators import skew
from cofferlake.operators.frames import literal_table
from cofferlake.plans import queries
from cofferlake.plans.adhoc import open_on_bronze
from cofferlake.plans.deliveries import reconcile_files, load_and_publish
from cofferlake.quality.failures import failing_rows, store_failing_rows
from cofferlake.quality.suite import (
    get_model_checks,
    get_report_table,
    run_checks,
    upsert_report,
)
from cofferlake.reports.queries import transfer_trace
from cofferlake.sources.declarations import ACCOUNT, TRANSACTION
from cofferlake.sources.lines import parse_by_header
from tests.bank import (
    account,
    at,
    card,
    customer,
    to_decimal,
    rate,
    tangled,
    transaction,
    write_extracts,
)
from tests.compare import collect_rows, collect_values

VALID_BANK_ROWS = [customer("C1"), account("A1"), card("K1"), transaction("T1")]


@pytest.fixture
def samples(monkeypatch):
    """Record the input files and key columns of each hot-key sampling call."""
    calls, original_sample = [], skew._sample_hot_keys

    def sample_spy(df, keys, summary):
        calls.append((frozenset(df.inputFiles()), *keys))
        return original_sample(df, keys, summary)

    monkeypatch.setattr(skew, "_sample_hot_keys", sample_spy)
    return calls


def test_partial_check_run_preserves_results_and_failing_rows_of_other_models(
    warehouse_of,
):
    def check_models(warehouse, *models):
        upsert_report(warehouse, run_checks(warehouse, get_model_checks(models)))
        store_failing_rows(warehouse, get_model_checks(models))
        failed_checks = collect_rows(
            get_report_table(warehouse).read().where("failures > 0"),
            "check_name",
            "failures",
        )
        return failed_checks, collect_rows(
            failing_rows(warehouse), "check_name", "record_id"
        )

    warehouse = warehouse_of(
        account("A1"),
        transaction("T1"),
        rate("USD", 0),
        rate("USD", None),
        rate(None, 1),
    )
    failed_checks, failed_rows = check_models(warehouse, "fx_rates", "fct_transactions")
    conversion_failures = [
        ("converted_amounts_not_null", "A1"),
        ("converted_amounts_not_null", "T1"),
    ]
    rate_failures = [
        ("fx_rates_positive", "USD"),
        ("not_null", "USD"),
        ("not_null", None),
        ("unique", "USD"),
    ]
    assert failed_rows == conversion_failures + rate_failures
    assert sum(count for _, count in failed_checks) == len(failed_rows)
    (detail,) = collect_values(
        failing_rows(warehouse).where("record_id IS NULL"), "detail"
    )
    assert json.loads(detail) == {"currency_code": None, "rate_to_npr": 1}
    assert check_models(warehouse_of(), "fx_rates") == (
        [("converted_amounts_not_null", 2)],
        conversion_failures,
    )


def test_transfer_trace_samples_edges_once(
    spark, warehouse_of, nothing_fits_broadcast, samples
):
    transfer_fields = {"tran_particular": "Fund Transfer - Outward"}
    transfers = [
        transaction(
            f"T{n}", account_id=f"A{n}", tran_remarks=f"to A{n + 1}", **transfer_fields
        )
        for n in range(3)
    ]
    accounts = [
        account(f"A{hop}", lien_amt=to_decimal(int(hop == 0))) for hop in range(4)
    ]
    assert collect_values(
        transfer_trace(spark, warehouse_of(*accounts, *transfers)), "hops"
    ) == [0, 1, 2, 3]
    assert [sample[1] for sample in samples].count("node") == 1


def test_files_load_to_gold_exactly_once_after_interruption(
    spark, tmp_path, stopped_at
):
    def load_files(*file_names):
        # The malformed balance is deliberate test data.
        contents = {
            "a.csv": ["A2,5", "A2,5", "A3,many"],
            "b.csv": [" a2,7", "A4,-1", "A5,2"],
        }
        rows = [
            (0, name, "account_id,account_balance", line)
            for name in file_names
            for line in contents[name]
        ]
        lines_df = literal_table(
            spark, rows, "line_id bigint, file_name string, header string, line string"
        )
        report = load_and_publish(
            warehouse, {ACCOUNT: parse_by_header(lines_df, ACCOUNT, at(50))}, at(50)
        )
        return collect_rows(report, "load_no", "file_name", "status")

    warehouse = open_on_bronze(spark, write_extracts(tmp_path, VALID_BANK_ROWS))
    assert load_files("a.csv") == [(1, "a.csv", "LOADED")]
    with stopped_at("fct_account_balance"):
        load_files("a.csv", "b.csv")
    assert load_files("a.csv", "b.csv") == [
        (2, "a.csv", "SKIPPED"),
        (2, "b.csv", "LOADED"),
    ]
    assert collect_rows(reconcile_files(warehouse, ACCOUNT)) == [
        ("a.csv", 1, 2, 1, 1, 5),
        ("b.csv", 2, 3, 0, 2, 7),
    ]
