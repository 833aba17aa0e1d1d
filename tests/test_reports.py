import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql.functions import explode, lit

from cofferlake.reports import estimates, queries
from tests.bank import account, at, customer, to_decimal, transaction
from tests.compare import (
    run_duckdb_query,
    largest_partition_share,
    get_physical_plan,
    collect_rows,
    collect_values,
)


def test_postings_are_duplicates_within_five_minutes_of_previous_posting(
    spark, warehouse_of
):
    seconds = {"T1": 0, "T2": 0, "T3": 300, "T4": 601}
    postings = [
        transaction(tran_id, 9, at(2, second=second), tran_particular=None)
        for tran_id, second in seconds.items()
    ]
    duplicates_df = queries.duplicate_postings(
        spark, warehouse_of(account("A1"), *postings, transaction("T5", 9, at(2)))
    )
    assert collect_rows(duplicates_df, "tran_id", "previous_tran_id") == [
        ("T2", "T1"),
        ("T3", "T2"),
    ]


def test_account_with_many_versions_and_few_transactions_is_split_across_partitions(
    spark, warehouse_of, many_partitions
):
    versions = [account("A1", minute, at(1, minute=minute)) for minute in range(2000)]
    minutes = range(0, 2000, 200)
    postings = [
        transaction(f"T{minute}", created=at(1, minute=minute, second=30))
        for minute in minutes
    ]
    result_df = queries.transactions_as_of(spark, warehouse_of(*versions, *postings))
    assert collect_values(result_df, "version_from") == [
        at(1, minute=minute) for minute in minutes
    ]
    assert largest_partition_share(result_df) < 0.5


def test_dormancy_begins_after_threshold_and_ignores_future_transactions(
    spark, warehouse_of
):
    tran_dates = {
        "A1": date(2025, 1, 1),
        "A2": date(2024, 12, 31),
        "A3": date(2026, 1, 2),
    }
    rows = [account(account_id) for account_id in tran_dates] + [
        account("A4", acct_cls_flg="Y")
    ]
    rows += [
        transaction(f"T{account_id}", account_id=account_id, tran_date=day)
        for account_id, day in tran_dates.items()
    ]
    dormant_df = queries.dormant_accounts(spark, warehouse_of(*rows))
    assert collect_rows(dormant_df, "account_id", "idle_days") == [
        ("A2", 366),
        ("A3", None),
    ]


def test_daily_balances_exclude_intraday_versions_and_closed_days(spark, warehouse_of):
    warehouse = warehouse_of(
        account("A1", 10, datetime(2023, 6, 1)),
        account("A1", 0, datetime(2024, 2, 2, 9)),
        account("A1", 20, datetime(2024, 2, 2, 17)),
        account("A1", 5, datetime(2024, 2, 4), acct_cls_flg="Y"),
    )
    assert collect_rows(queries.average_daily_balance(spark, warehouse, 2024)) == [
        ("A1", "2024-01", 31, 10, 10),
        ("A1", "2024-02", 3, to_decimal("16.67"), 10),
    ]


def test_change_at_month_boundary_belongs_to_new_month(spark, warehouse_of):
    warehouse = warehouse_of(
        account("A1", 30, at(1, second=-1)), account("A2", 10, at(1), scheme="FD")
    )
    trend_df = queries.casa_month_end_trend(
        spark, warehouse, date(2024, 1, 1), date(2024, 3, 1)
    )
    assert collect_rows(
        trend_df, "report_month", "active_accounts", "casa_npr", "casa_ratio"
    ) == [
        ("2024-01", 0, 0, None),
        ("2024-02", 1, 30, 1),
        ("2024-03", 2, 30, to_decimal("0.75")),
    ]


def test_branch_monthly_flows_fill_missing_months_and_reset_ytd(spark, warehouse_of):
    postings = [
        transaction("T1", 5, datetime(2023, 11, 30)),
        transaction("T2", 7, datetime(2024, 1, 1)),
    ]
    flows_df = queries.branch_monthly_flows(
        spark, warehouse_of(account("A1"), *postings)
    )
    assert collect_rows(
        flows_df, "tran_month", "txn_count", "value_change", "net_flow_ytd"
    ) == [
        ("2023-11", 1, None, 5),
        ("2023-12", 0, -5, 5),
        ("2024-01", 1, 7, 7),
    ]


def test_only_valid_contacts_link_customers(spark, warehouse_of):
    # The phone numbers and emails are synthetic test data.
    warehouse = warehouse_of(
        customer("C1", email="A@example.test", phone_number="12"),
        customer("C2", phone_number="000-000-0001"),
        customer("C3", email="a@example.test", phone_number="(000) 000 0001"),
        customer("C4", phone_number="12"),
    )
    groups = collect_rows(queries.customer_contact_groups(spark, warehouse))
    assert groups == [
        ("C1", "C1", 3),
        ("C2", "C1", 3),
        ("C3", "C1", 3),
        ("C4", "C4", 1),
    ]


def test_active_customer_estimates_are_within_five_percent_with_missing_months(spark):
    months = [0, 1, 2, 11, 12, 14]
    customers_by_month = {
        month: set(range(month * 4000, month * 4000 + 20_000)) for month in months
    }
    transactions_df = (
        spark.range(40_000)
        .withColumn("month", explode(lit(months)))
        .selectExpr(
            "'B1' AS branch_id",
            "add_months(DATE '2024-01-15', month) AS tran_date",
            "string(month * 4000 + id % 20000) AS cust_id",
        )
    )
    result_df = estimates.estimate_active_customers(
        transactions_df, spark.sql("SELECT 'B1' AS branch_id")
    )

    for month, (_, _, txn_count, monthly_estimate, trailing_estimate) in zip(
        months, collect_rows(result_df), strict=True
    ):
        trailing_customers = set().union(
            *[
                customers_by_month[other]
                for other in months
                if month - 11 <= other <= month
            ]
        )
        assert txn_count == 40_000
        assert (monthly_estimate, trailing_estimate) == pytest.approx(
            (20_000, len(trailing_customers)), rel=0.05
        )


def make_amounts_with_offset(spark, credit_offset):
    """Generate 200,000 transaction amounts, adding `credit_offset` to half of the credits."""
    return spark.range(0, 200_000, 1, 8).selectExpr(
        "DATE '2024-01-01' AS tran_date",
        "IF(id % 4 = 0, 'CREDIT', 'DEBIT') AS tran_direction",
        f"CAST(id * id % 999983 * 0.01 + IF(id % 8 = 0, {credit_offset}, 0) AS decimal(22,2)) AS tran_amount_npr",
    )


def test_extreme_amounts_do_not_affect_plan_or_percentiles_of_other_groups(spark):
    baseline_df, extreme_df = (
        estimates.estimate_amount_percentiles(
            make_amounts_with_offset(spark, offset).coalesce(1)
        )
        for offset in (0, 10**18)
    )
    assert re.findall(r"- (\w+)", get_physical_plan(baseline_df)) == re.findall(
        r"- (\w+)", get_physical_plan(extreme_df)
    )
    assert (
        collect_rows(baseline_df)[1] == collect_rows(extreme_df)[1]
        and collect_rows(baseline_df)[0] != collect_rows(extreme_df)[0]
    )


@pytest.mark.parametrize("credit_offset", [0, 1234567890123456789, -9 * 10**19])
def test_percentiles_are_input_amounts_within_rank_tolerance(spark, credit_offset):
    transactions_df = make_amounts_with_offset(spark, credit_offset)
    amounts = defaultdict(list)
    for direction, amount in collect_rows(
        transactions_df, "tran_direction", "tran_amount_npr"
    ):
        amounts[direction].append(amount)

    result_rows = estimates.estimate_amount_percentiles(transactions_df).collect()
    assert {row.tran_direction: row.txn_count for row in result_rows} == {
        "CREDIT": 50_000,
        "DEBIT": 150_000,
    }
    for row in result_rows:
        for name, quantile in estimates.PERCENTILES.items():
            lower_rank, upper_rank = (
                search(amounts[row.tran_direction], row[name])
                for search in (bisect_left, bisect_right)
            )
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.002) * row.txn_count
                and upper_rank >= (quantile - 0.002) * row.txn_count
            )


def test_busiest_accounts_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    account_id_expr = "CASE WHEN id % 100 = 0 THEN 'busy' WHEN id % 202 = 1 THEN 'lively' ELSE string(id) END"
    df = spark.range(0, 400_000, 1, 8).selectExpr(
        "'B1' AS branch_id", f"{account_id_expr} AS account_id"
    )
    assert collect_rows(estimates.estimate_busiest_accounts(df)) == [
        ("B1", "busy", 400_000, pytest.approx(4000, abs=800))
    ]


def test_busiest_account_estimates_on_extracts_are_within_error_bounds(
    spark, small_extracts
):
    cleaned_rows = run_duckdb_query(small_extracts, "transaction_rows")
    pair_counts = Counter(
        (row["branch_id"], row["account_id"])
        for row in cleaned_rows
        if row["branch_id"] and row["account_id"]
    )
    branch_counts = Counter(branch_id for branch_id, _ in pair_counts.elements())
    result_rows = collect_rows(queries.approx_busiest_accounts(spark, small_extracts))

    assert {
        pair
        for pair, count in pair_counts.items()
        if count >= 0.01 * branch_counts[pair[0]]
    } <= {row[:2] for row in result_rows}
    for branch_id, account_id, branch_row_count, estimate in result_rows:
        assert branch_row_count == branch_counts[branch_id]
        assert (
            pair_counts[branch_id, account_id]
            >= 0.005 * branch_row_count
            >= abs(estimate - pair_counts[branch_id, account_id])
        )


def test_estimates_on_extracts_count_every_eligible_transaction(spark, small_extracts):
    facts = run_duckdb_query(small_extracts, "fct_transactions")
    known_branch_ids = {
        row["branch_id"] for row in run_duckdb_query(small_extracts, "dim_branch")
    }
    converted_txn_count = sum(row["tran_amount_npr"] is not None for row in facts)
    customer_txn_count = sum(
        row["branch_id"] in known_branch_ids and row["cust_id"] is not None
        for row in facts
    )
    assert (
        sum(
            collect_values(
                queries.approx_amount_percentiles(spark, small_extracts), "txn_count"
            )
        )
        == converted_txn_count
    )
    assert (
        sum(
            collect_values(
                queries.approx_active_customers(spark, small_extracts), "txn_count"
            )
        )
        == customer_txn_count
    )
