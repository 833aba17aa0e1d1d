import pytest

from cofferlake.operators.frames import literal_table
from cofferlake.quality import generic, kpis, raw
from cofferlake.sources.declarations import ACCOUNT, CARD, CUSTOMER
from tests.bank import account, card, customer, to_decimal, make_source
from tests.compare import collect_rows, collect_values


def test_generic_checks_ignore_nulls_except_for_not_null_check(spark):
    df = literal_table(spark, [("a",), ("a",), ("",), (None,), (None,)], "value string")
    assert collect_rows(generic.find_duplicate_values(df, "value")) == [("a", 2)]
    assert collect_rows(generic.find_unaccepted_values(df, "value", ["a"])) == [("", 1)]
    assert collect_rows(
        generic.find_orphan_rows(df, "value", df.where("value = 'a'"))
    ) == [("",)]
    assert generic.count_violations(generic.find_key_violations(df, "value")) == {
        "repeated value": 1,
        "null value": 2,
    }


def test_raw_accounts_are_validated_without_cleaning(spark):
    rows = [
        customer("C1"),
        *[account("A1", -1), account("A1", -1, acct_cls_flg="no")],
        account("A2", -1, scheme=None),
        account(None, changed=None, customer_id="c1", acct_crncy_code="npr"),
    ]
    violations_df = raw.count_constraint_violations(make_source(spark, rows), ACCOUNT)
    assert collect_rows(
        violations_df, "record_id", "column_name", "rule_name", "row_count"
    ) == [
        ("A1", "account_balance", "CHECK", 2),
        ("A1", "account_id", "UNIQUE", 2),
        ("A1", "acct_cls_flg", "CHECK", 1),
        ("A1", "acct_cls_flg", "LENGTH", 1),
        (None, "account_id", "NOT_NULL", 1),
        (None, "acct_crncy_code", "CHECK", 1),
        (None, "customer_id", "REFERENCE", 1),
        (None, "lchg_time", "NOT_NULL", 1),
    ]


def test_every_customer_with_duplicate_email_is_reported(spark):
    # The emails are synthetic test data.
    emails = {
        "C1": "a@example.test",
        "C2": "a@example.test",
        "C3": "A@example.test",
        "C4": None,
        "C5": None,
    }
    source = make_source(
        spark, [customer(cust_id, email=email) for cust_id, email in emails.items()]
    )
    assert collect_values(
        raw.count_constraint_violations(source, CUSTOMER), "record_id"
    ) == ["C1", "C2"]


def test_find_duplicate_keys_trims_keys_and_is_case_sensitive_only_for_cards(spark):
    key_variants = ["x1", "x1", " x1", "X1", " ", " ", None, None]
    source = make_source(
        spark, [make_row(key) for key in key_variants for make_row in (customer, card)]
    )
    assert collect_rows(raw.find_duplicate_keys(source, CUSTOMER)) == [
        ("bank_customer", "X1", 4, 3)
    ]
    assert collect_rows(raw.find_duplicate_keys(source, CARD)) == [
        ("bank_card", "x1", 3, 2)
    ]


def test_completeness_distinguishes_blanks_from_nulls_and_handles_empty_tables(spark):
    source = make_source(spark, [customer(key) for key in ("", "  ", "\t", None)])
    assert ("bank_customer", "cust_id", 4, 1, 2) in collect_rows(
        raw.profile_completeness(source, CUSTOMER)
    )
    assert (
        collect_rows(
            raw.profile_completeness(source, CARD),
            "row_count",
            "null_count",
            "blank_count",
        )
        == [(0, 0, 0)] * 6
    )


@pytest.mark.parametrize(
    ("branches", "overall", "passed"),
    [
        ([1, 2], ["3.01"], True),
        ([1, 2], ["3.02"], False),
        ([3, None], [3], False),
        ([3], [3, 0], False),
        ([3], [], False),
        ([], [0], True),
        ([], ["0.01"], False),
        ([], [None], False),
    ],
)
def test_deposit_reconciliation(spark, branches, overall, passed):
    rows = [("TOTAL_DEPOSITS", "BRANCH", to_decimal(value)) for value in branches]
    rows += [("TOTAL_DEPOSITS", "OVERALL", to_decimal(value)) for value in overall]
    rows += [
        ("TOTAL_DEPOSITS", "PROVINCE", None),
        ("CASA_RATIO", "OVERALL", to_decimal(1)),
    ]
    kpis_df = literal_table(
        spark, rows, "kpi_code string, grain string, kpi_value decimal(28,4)"
    )
    assert collect_values(kpis.reconcile_deposits(kpis_df), "passed") == [passed]
