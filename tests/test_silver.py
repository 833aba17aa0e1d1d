import json
from datetime import date

from cofferlake import Rules
from cofferlake.silver import queries
from tests.bank import (
    account,
    at,
    branch,
    card,
    customer,
    to_decimal,
    product,
    transaction,
)
from tests.compare import collect_rows, collect_values


def test_ids_are_normalized_before_deduplication(warehouse_of):
    warehouse = warehouse_of(
        customer(" c1 ", name="zed"),
        customer("C1", name="ANA"),
        customer("  "),
        customer(None),
    )
    assert collect_rows(warehouse["stg_customer"], "cust_id", "name") == [("C1", "Ana")]


def test_only_nulls_default_to_unknown_and_validity_flags_propagate_nulls(warehouse_of):
    # The phone number and email are synthetic test data.
    warehouse = warehouse_of(
        customer("C1"),
        customer(
            "C2",
            name=" ",
            country=" ",
            phone_number="(000) 000-0001",
            email=" A@Example.Test",
        ),
        customer("C3", name=None),
    )
    assert collect_rows(
        warehouse["stg_customer"],
        "cust_id",
        "country",
        "email",
        "is_valid_phone",
        "is_valid_email",
    ) == [
        ("C1", "Unknown", None, None, None),
        ("C2", "", "a@example.test", True, True),
    ]


def test_main_branch_flag_uses_substring_match(warehouse_of):
    warehouse = warehouse_of(
        branch("B1", branch_name="DOMAIN road"),
        branch("B2"),
        branch("B3", branch_name=None),
    )
    flags = collect_rows(warehouse["stg_branch"], "branch_id", "is_main_branch")
    assert flags == [("B1", True), ("B2", False), ("B3", None)]


def test_deduplication_does_not_fall_back_when_top_ranked_row_is_rejected(warehouse_of):
    warehouse = warehouse_of(
        *[
            product("P1", "AA"),
            product("P1", "SA"),
            product("P2", "sa"),
            product("P2", None),
        ],
        *[
            account("A1", 10, at(1)),
            account("A1", -5, at(2)),
            account("A2", -5, scheme="LD"),
        ],
        account("A3", -5, scheme=None),
    )
    assert collect_values(warehouse["stg_product"], "product_id") == ["P2"]
    assert collect_values(warehouse["stg_account"], "account_id") == ["A2"]


def test_account_defaults_tiebreaking_and_scheme_consistency(warehouse_of):
    warehouse = warehouse_of(
        *[account("A1", 7), account("A1", 5), account("A1", 9, changed=None)],
        account("A2", None, product_id="FD", acct_cls_flg=" y"),
        account("A3", product_id="missing", acct_crncy_code=""),
    )
    columns = [
        "account_id",
        "account_balance",
        "acct_crncy_code",
        "is_closed",
        "is_schm_type_consistent",
    ]
    assert collect_rows(warehouse["stg_account"], *columns) == [
        ("A1", 5, "NPR", False, True),
        ("A2", 0, "NPR", True, False),
        ("A3", 100, "", False, None),
    ]


def test_cards_require_known_account_and_are_valid_on_expiry_date(warehouse_of):
    warehouse = warehouse_of(
        account("A1"),
        card("k1", card_expiry_date=date(2025, 12, 31)),
        card("K1", card_expiry_date=date(2026, 1, 1)),
        card("K2"),
        card("K3", "unknown"),
        card("K4", card_type="GIFT"),
    )
    assert collect_rows(
        warehouse["dim_card"], "card_number", "cust_id", "is_expired", "card_status"
    ) == [
        ("K1", "C1", False, "VALID"),
        ("K2", "C1", None, "VALID"),
        ("k1", "C1", True, "EXPIRED"),
    ]


def test_latest_transaction_version_is_kept_and_direction_requires_exact_match(
    warehouse_of,
):
    warehouse = warehouse_of(
        account("A1"),
        *[transaction("T1", 10), transaction("t1", 20, modified_date=at(3))],
        transaction("T2", None, tran_particular=" POS Purchase "),
        transaction("T3", 5, created=None, tran_particular="cash deposit"),
    )
    assert collect_rows(
        warehouse["stg_hist_transactional"],
        "tran_id",
        "tran_amount",
        "tran_direction",
        "is_modified",
    ) == [
        ("T1", 20, "CREDIT", True),
        ("T2", 0, "DEBIT", False),
        ("T3", 5, "OTHER", None),
    ]


def test_directions_and_product_groups_use_configured_rules(warehouse_of):
    rules = Rules(
        credit_descriptions=("Owner's Refund",), product_groups={"RD": "CASA"}
    )
    warehouse = warehouse_of(
        account("A1"), transaction("T1", tran_particular="Owner's Refund"), rules=rules
    )
    assert collect_values(warehouse["fct_transactions"], "signed_amount_npr") == [10]
    assert collect_values(
        warehouse["dim_product"].where("product_group = 'CASA'"), "product_id"
    ) == ["RD"]


def test_rows_without_fx_rate_are_kept_with_null_converted_amounts(warehouse_of):
    warehouse = warehouse_of(
        account("A1", acct_crncy_code="CHF"),
        transaction("T1", "0.05", tran_crncy="JPY", tran_particular="POS Purchase"),
        transaction("T2", 1, tran_crncy="USD", tran_particular=None),
        transaction("T3", 1, tran_crncy="CHF", tran_particular=None),
    )
    assert collect_values(warehouse["fct_account_balance"], "balance_npr") == [None]
    assert collect_rows(
        warehouse["fct_transactions"], "tran_id", "tran_amount_npr", "signed_amount_npr"
    ) == [
        ("T1", to_decimal("0.05"), to_decimal("-0.05")),
        ("T2", 130, 0),
        ("T3", None, None),
    ]


def test_rejects_are_quarantined_with_first_failure_reason_and_record_values(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        account("A1"),
        transaction("T1", -1, account_id="unknown", tran_date=None),
        transaction("T2", -1, tran_date=None),
        transaction("T3", -1),
        transaction("T4"),
    )
    assert collect_rows(
        queries.silver_rejects(spark, warehouse), "record_id", "reason"
    ) == [
        ("T1", "UNKNOWN_ACCOUNT"),
        ("T2", "NO_DATE"),
        ("T3", "NEGATIVE_AMOUNT"),
    ]
    quarantined_row = (
        warehouse.table_in("quarantine", "silver_rejects")
        .read()
        .where("record_id = 'T2'")
        .first()
    )
    assert (
        json.loads(quarantined_row.record).items()
        >= {"account_id": "A1", "tran_amount": -1, "tran_date": None}.items()
    )


def test_published_view_is_queryable_and_not_materialized(spark, warehouse_of):
    warehouse = warehouse_of(branch("b7"))
    warehouse.publish("stg_branch")
    assert collect_rows(spark.sql("SELECT branch_id FROM stg_branch")) == [("B7",)]
    assert not warehouse.table("stg_branch").exists()
