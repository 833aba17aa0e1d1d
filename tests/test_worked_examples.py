"""Test reports on small datasets against manually calculated results."""

from datetime import date

import pytest

from cofferlake.incremental.queries import incremental_schema_sync
from cofferlake.incremental.schedule import Run
from cofferlake.quality.queries import (
    balance_movement_reconcile,
    dq_transaction_currency,
)
from cofferlake.reports import queries
from cofferlake.silver.queries import silver_row_audit
from tests.bank import (
    account,
    at,
    branch,
    card,
    customer,
    to_decimal,
    transaction,
    write_extracts,
)
from tests.compare import collect_rows

DEBIT = {"tran_particular": "POS Purchase"}


def test_customer_position_counts_open_holdings_and_all_cards_and_transactions(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        *[customer("C1"), customer("WITHOUT")],
        account("A1", 100, branch_id="NOWHERE"),
        account("DOLLARS", 2, scheme="FD", acct_crncy_code="USD"),
        account("NO_RATE", 9, acct_crncy_code="CHF"),
        account("LOAN", -40, scheme="LD"),
        account("NO_PRODUCT", 7, product_id=None),
        account("CLOSED", 5000, acct_cls_flg="Y"),
        account("STRANGER", 1, customer_id="C9"),
        *[
            card("K1"),
            card("K2", "CLOSED"),
            card("K3", card_expiry_date=date(2025, 12, 31)),
        ],
        transaction("T1", 10),
        transaction("T2", 3, at(9), account_id="CLOSED", **DEBIT),
        transaction("T3", 99, tran_crncy="CHF"),
    )
    assert collect_rows(queries.customer_position(spark, warehouse)) == [
        ("C1", 5, 360, 40, 2, 3, 7, at(9).date()),
        ("WITHOUT", 0, 0, 0, 0, 0, 0, None),
    ]


def test_top_depositors_breaks_ties_by_id_and_counts_null_customers_only_in_branch_total(
    spark, warehouse_of
):
    deposits = {
        "A1": ("C2", 10),
        "A2": ("C2", 20),
        "A3": ("C10", 30),
        "A4": ("C3", 5),
        "A5": (None, 35),
    }
    warehouse = warehouse_of(
        *[
            account(account_id, balance, customer_id=owner)
            for account_id, (owner, balance) in deposits.items()
        ],
        account("CLOSED", 900, acct_cls_flg="Y"),
        account("LOAN", 900, scheme="LD"),
        account("OVERDRAWN", -9, scheme="LD", product_id="SA"),
        account("ELSEWHERE", 900, branch_id="NOWHERE"),
    )
    actual = collect_rows(queries.top_depositors(spark, warehouse, top=2))
    assert actual == [
        ("B1", 1, "C10", 30, pytest.approx(0.3)),
        ("B1", 2, "C2", 30, pytest.approx(0.3)),
    ]


def test_cash_flow_cube_separates_nulls_from_subtotals_and_counts_distinct_customers(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        *[account("A1"), account("A2", customer_id=None)],
        transaction("T1", 10, at(1)),
        transaction("T2", 4, at(40), **DEBIT),
        transaction(
            "T3", 7, at(40), account_id="A2", branch_id="NOWHERE", tran_crncy="CHF"
        ),
    )
    cube_df = queries.cash_flow_cube(spark, warehouse)
    assert collect_rows(
        cube_df.where("rolled_up % 2 = 1").drop("product_category")
    ) == [
        (1, "2024-03", "East", 1, 1, 10, 10),
        (1, "2024-04", "East", 1, 1, 4, -4),
        (1, "2024-04", None, 1, 0, None, None),
        (3, "2024-03", None, 1, 1, 10, 10),
        (3, "2024-04", None, 2, 1, 4, -4),
        (5, None, "East", 2, 1, 14, 6),
        (5, None, None, 1, 0, None, None),
        (7, None, None, 3, 1, 14, 6),
    ]
    assert (
        collect_rows(cube_df.where("rolled_up % 2 = 0"), "product_category")
        == [("Savings",)] * 8
    )


def test_currency_exposure_nets_rounded_balances_and_is_null_without_fx_rate(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        *[
            account(account_id, "0.05", acct_crncy_code="JPY")
            for account_id in ("A1", "A2")
        ],
        account("A3", -3, scheme="LD", acct_crncy_code="USD", branch_id="NOWHERE"),
        account("A4", 1, scheme="RD", acct_crncy_code="usd"),
        account("A5", 8, acct_crncy_code="CHF"),
        *[account("CLOSED", acct_cls_flg="Y"), account("NO_PRODUCT", product_id="XX")],
    )
    assert collect_rows(queries.currency_exposure(spark, warehouse)) == [
        ("CHF", 1, 8, 0, None),
        ("JPY", 2, to_decimal("0.10"), 0, to_decimal("-0.10")),
        ("USD", 2, 1, 3, 260),
    ]


def test_schema_sync_leaves_new_column_null_in_unchanged_rows(spark, tmp_path):
    account_versions = [
        account("KEPT", 1, at(1)),
        account("REPLACED", 2, at(1)),
        account("REPLACED", 3, at(5)),
    ]
    extracts = write_extracts(
        tmp_path, [*account_versions, account("NEW", 4, at(5), lien_amt=to_decimal(9))]
    )
    result_df = incremental_schema_sync(
        spark, extracts, runs=[Run(at(2), at(2)), Run(at(6))]
    )
    assert (
        dict(result_df.dtypes)["account_balance"] == "decimal(18,2)"
        and "schm_code" not in result_df.columns
    )
    assert collect_rows(result_df) == [
        ("KEPT", "B1", 1, at(1), None),
        ("NEW", "B1", 4, at(5), 9),
        ("REPLACED", "B1", 3, at(5), 0),
    ]


def test_row_audit_classifies_raw_rows_as_missing_key_superseded_rejected_or_kept(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        *[
            account(None),
            account("  "),
            account("A1"),
            account("A1"),
            account(" a1"),
            account("A2", -1),
        ],
        *[
            branch("B1"),
            branch("b1"),
            card("K1"),
            card("K2", "A2"),
            transaction("T1", -1),
        ],
    )
    assert collect_rows(silver_row_audit(spark, warehouse)) == [
        ("stg_account", 6, 2, 2, 1, 1),
        ("stg_branch", 2, 0, 1, 0, 1),
        ("stg_card", 2, 0, 0, 1, 1),
        ("stg_customer", 0, 0, 0, 0, 0),
        ("stg_hist_transactional", 1, 0, 0, 1, 0),
        ("stg_product", 5, 0, 0, 0, 5),
    ]


def test_currency_check_compares_normalized_codes_with_or_without_fx_rate(
    spark, warehouse_of
):
    raw_currency_codes = {"T1": None, "T2": " npr", "T3": "", "T4": "usd"}
    warehouse = warehouse_of(
        *[account("A1"), account("A2", acct_crncy_code="CHF")],
        *[
            transaction(tran_id, tran_crncy=code)
            for tran_id, code in raw_currency_codes.items()
        ],
        *[
            transaction("T5", account_id="A2", tran_crncy="chf"),
            transaction("T6", account_id="A2"),
        ],
    )
    assert collect_rows(dq_transaction_currency(spark, warehouse)) == [
        ("T3", "A1", 10, "", "NPR"),
        ("T4", "A1", 10, "USD", "NPR"),
        ("T6", "A2", 10, "NPR", "CHF"),
    ]


def test_statement_sorts_by_booking_date_created_time_and_id_and_running_total_skips_nulls(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        *[account("A1"), account("A2")],
        transaction("UNDATED", 1, None),
        transaction("T9", 20, at(2), **DEBIT),
        transaction("T10", 300, at(2)),
        transaction("BACKDATED", 5, at(9), tran_date=at(1).date(), tran_crncy="CHF"),
        transaction("OTHER", 7, account_id="A2", tran_particular="Gift"),
    )
    statement_df = queries.account_statement(spark, warehouse)
    assert collect_rows(
        statement_df, "account_id", "line_no", "tran_id", "running_net_npr"
    ) == [
        ("A1", 1, "BACKDATED", 0),
        ("A1", 2, "T10", 300),
        ("A1", 3, "T9", 280),
        ("A1", 4, "UNDATED", 281),
        ("A2", 1, "OTHER", 0),
    ]


def test_transfer_trace_follows_only_outgoing_transfers_to_known_payees(
    spark, warehouse_of
):
    outward = "Fund Transfer - Outward"
    mobile = "Mobile Banking Transfer"
    transactions = [
        ("S2", outward, "to a1 rent"),
        ("S10", mobile, "to A1"),
        ("A1", outward, "to A2"),
        ("A2", outward, "to S2 and back"),
        ("A2", outward, "To A3"),
        ("A2", "POS Purchase", "to A3"),
        ("A2", outward, "to NOBODY"),
        ("A3", outward, "to A1"),
    ]
    warehouse = warehouse_of(
        *[
            account("S2", lien_amt=to_decimal(1)),
            account("S10", lien_amt=to_decimal(1), acct_cls_flg="Y"),
        ],
        *[account("A1"), account("A2", lien_amt=to_decimal(-1)), account("A3")],
        *[
            transaction(
                f"T{i}",
                account_id=payer,
                tran_particular=description,
                tran_remarks=remarks,
            )
            for i, (payer, description, remarks) in enumerate(transactions)
        ],
    )
    actual = collect_rows(queries.transfer_trace(spark, warehouse))
    assert actual == [
        ("A1", 1, "S10"),
        ("A2", 2, "S10"),
        ("S10", 0, "S10"),
        ("S2", 0, "S2"),
    ]


def test_reconciliation_period_is_start_exclusive_and_end_inclusive(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        *[
            account("A1", 100, at(2)),
            account("A1", 100, at(3), branch_id="B2"),
            account("A1", 130, at(5)),
        ],
        *[account("A1", 120, at(7)), account("UNCHANGED")],
        *[
            transaction("AT_START", 1, at(2)),
            transaction("UNDATED", 1, None),
            transaction("AFTER_ALL", 1, at(8)),
        ],
        *[transaction("WITHIN", 50, at(3)), transaction("AT_END", 20, at(5), **DEBIT)],
        *[
            transaction("DOLLARS", 1, at(4), tran_crncy="USD"),
            transaction("OTHER", 1, at(4), tran_particular="Gift"),
        ],
    )
    assert collect_rows(balance_movement_reconcile(spark, warehouse)) == [
        ("A1", at(2), at(5), "NPR", 100, 130, 4, 2, 30, 0),
        ("A1", at(5), at(7), "NPR", 130, 120, 0, 0, 0, -10),
    ]
