from cofferlake.kpis import queries
from tests.bank import account, at, branch, card, to_decimal, transaction
from tests.compare import collect_rows, collect_values


def test_all_twelve_kpis_match_hand_calculated_values(warehouse_of):
    warehouse = warehouse_of(
        account("A1", 100),
        account("A2", 2, scheme="FD", acct_crncy_code="USD"),
        account("A3", -90, scheme="LD", customer_id="C2"),
        account("A4", 999, acct_cls_flg="Y"),
        account("A5", 999, product_id="unknown"),
        *[card("K1", "A1"), card("K2", "A1"), card("K3", "A4")],
        transaction("T1", 50),
        transaction("T2", 20, account_id="A4", tran_particular="ATM Withdrawal"),
        transaction("T3", 5, at(40), tran_crncy="CHF"),
    )
    kpis = warehouse.kpis().where("grain NOT IN ('BRANCH', 'PROVINCE')")
    assert collect_rows(kpis, "kpi_code", "grain_value", "kpi_value") == [
        ("ACCOUNTS_PER_CUSTOMER", "ALL", to_decimal("1.5")),
        ("ACCOUNT_CLOSURE_RATE", "Fixed Deposit", 0),
        ("ACCOUNT_CLOSURE_RATE", "Loan", 0),
        ("ACCOUNT_CLOSURE_RATE", "Savings", to_decimal("0.5")),
        ("ACTIVE_ACCOUNTS", "ALL", 3),
        ("AVG_DEPOSIT_BALANCE", "Fixed Deposit", 260),
        ("AVG_DEPOSIT_BALANCE", "Savings", 100),
        ("CARD_PENETRATION", "ALL", to_decimal("0.25")),
        ("CASA_RATIO", "ALL", to_decimal("0.2778")),
        ("LOAN_PORTFOLIO", "ALL", 90),
        ("LOAN_TO_DEPOSIT_RATIO", "ALL", to_decimal("0.25")),
        ("NET_CASH_FLOW", "2024-03", 30),
        ("NET_CASH_FLOW", "2024-04", None),
        ("TOTAL_DEPOSITS", "ALL", 360),
        ("TXN_COUNT", "2024-03", 2),
        ("TXN_COUNT", "2024-04", 1),
        ("TXN_VALUE", "2024-03", 70),
        ("TXN_VALUE", "2024-04", None),
    ]


def test_closure_rate_avoids_double_rounding(spark, warehouse_of):
    warehouse = warehouse_of(
        *[account(f"A{i}", acct_cls_flg="NY"[i < 3]) for i in range(29)]
    )
    assert collect_values(
        queries.kpi_account_closure_rate(spark, warehouse), "kpi_value"
    ) == [to_decimal("0.1034")]


def test_casa_ratio_is_null_for_locations_with_only_loans(spark, warehouse_of):
    ratios = queries.kpi_casa_ratio(spark, warehouse_of(account("A1", -5, scheme="LD")))
    assert collect_rows(ratios, "grain", "kpi_value") == [
        ("BRANCH", None),
        ("OVERALL", None),
        ("PROVINCE", None),
    ]


def test_geo_rollup_returns_overall_row_without_open_accounts(spark, warehouse_of):
    rollup = queries.kpi_geo_rollup(
        spark, warehouse_of(account("A1", acct_cls_flg="Y"))
    )
    assert collect_rows(rollup, "geo_level", "total_deposits", "active_accounts") == [
        ("OVERALL", None, 0)
    ]


def test_branches_group_by_name_within_province_and_null_names_use_parent_label(
    spark, warehouse_of
):
    locations = [
        ("East", "Hill"),
        ("East", "Hill"),
        ("West", "Hill"),
        ("West", None),
        (None, "Dale"),
    ]
    warehouse = warehouse_of(
        *[branch(f"B{i}", *location) for i, location in enumerate(locations)],
        *[account(f"A{i}", branch_id=f"B{i}") for i in range(len(locations))],
    )
    assert collect_rows(
        queries.kpi_active_accounts(spark, warehouse),
        "grain",
        "grain_value",
        "kpi_value",
    ) == [
        ("BRANCH", "Dale", 1),
        ("BRANCH", "Hill", 1),
        ("BRANCH", "Hill", 2),
        ("OVERALL", "ALL", 1),
        ("OVERALL", "ALL", 5),
        ("PROVINCE", "East", 2),
        ("PROVINCE", "West", 1),
        ("PROVINCE", "West", 2),
    ]
