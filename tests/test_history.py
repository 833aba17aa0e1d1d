from cofferlake.history import queries
from cofferlake.history.backfill import build_account_history
from cofferlake.history.snapshots import snapshot_table, take_snapshot
from cofferlake.incremental.schedule import Run
from cofferlake.sources.declarations import ACCOUNT
from tests.bank import account, at, to_decimal, make_source
from tests.compare import get_physical_plan, collect_rows, collect_values


def test_only_tracked_column_changes_create_scd2_versions(spark, warehouse_of):
    initial_accounts = [
        account(account_id) for account_id in ("BALANCE", "LIEN", "GONE")
    ]
    take_snapshot(
        warehouse_of(
            *initial_accounts, account("MOVED_NULL", branch_id="X", product_id=None)
        ),
        Run(at(10)),
    )
    warehouse = warehouse_of(
        account("BALANCE", 200),
        account("LIEN", lien_amt=to_decimal(5)),
        account("MOVED_NULL", branch_id=None, product_id="X"),
        account("NEW"),
    )
    for run_time in (at(20), at(20), at(30)):
        take_snapshot(warehouse, Run(run_time))

    history_df = snapshot_table(warehouse).read()
    assert collect_rows(
        history_df,
        "account_id",
        "valid_from",
        "valid_to",
        "account_balance",
        "lien_amt",
    ) == [
        ("BALANCE", at(10), at(20), 100, 0),
        ("BALANCE", at(20), None, 200, 0),
        ("GONE", at(10), None, 100, 0),
        ("LIEN", at(10), None, 100, 0),
        ("MOVED_NULL", at(10), at(20), 100, 0),
        ("MOVED_NULL", at(20), None, 100, 0),
        ("NEW", at(20), None, 100, 0),
    ]
    assert history_df.select("scd_id").distinct().count() == 7
    current_rows = collect_rows(
        queries.snapshot_current(spark, warehouse), "account_id", "version_count"
    )
    assert current_rows == [
        ("BALANCE", 2),
        ("GONE", 1),
        ("LIEN", 1),
        ("MOVED_NULL", 2),
        ("NEW", 1),
    ]
    assert collect_rows(queries.snapshot_movements(spark, warehouse)) == [
        (at(10), 4, 0, 0, 0, 0, 0),
        (at(20), 1, 0, 0, 1, 1, 1),
    ]
    for as_of, balances in {
        at(9): [],
        at(20, second=-1): [100] * 4,
        at(20): [100] * 4 + [200],
    }.items():
        assert (
            collect_values(
                queries.snapshot_as_of(spark, warehouse, as_of), "account_balance"
            )
            == balances
        )
    assert [
        row.account_balance
        for row in queries.account_history(spark, warehouse, "BALANCE").collect()
    ] == [100, 200]


def test_history_read_is_scan_only_and_closed_versions_are_never_rewritten(
    warehouse_of,
):
    closed_files = []
    for day in (1, 2, 3):
        warehouse = warehouse_of(account("A1", day))
        take_snapshot(warehouse, Run(at(day)))
        history_df = snapshot_table(warehouse).read()
        closed_files.append(
            {path for path in history_df.inputFiles() if "is_open=false" in path}
        )
    assert closed_files[0] < closed_files[1] < closed_files[2]
    assert "Join" not in get_physical_plan(
        history_df
    ) and "Exchange" not in get_physical_plan(history_df)


def test_backfill_skips_unchanged_and_invalid_states_but_keeps_reverted_values(spark):
    states = [
        (1, at(1)),
        (1, at(2)),
        (-1, at(3)),
        (3, at(4)),
        (2, at(4)),
        (1, at(5)),
        (9, None),
    ]
    raw_df = make_source(
        spark, [account("A1", balance, changed_at) for balance, changed_at in states]
    )(ACCOUNT)
    assert collect_rows(
        build_account_history(raw_df), "valid_from", "valid_to", "account_balance"
    ) == [
        (at(1), at(4), 1),
        (at(4), at(5), 2),
        (at(5), None, 1),
    ]
