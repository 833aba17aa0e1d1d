from datetime import datetime, timedelta

from cofferlake import Rules
from cofferlake.incremental.lateness import profile_arrival_delays
from cofferlake.incremental.loads import (
    append_transactions,
    select_changed_accounts,
    merge_accounts,
    filter_new_records,
)
from cofferlake.incremental.schedule import Run
from cofferlake.plans.adhoc import open_warehouse
from cofferlake.sources.declarations import TRANSACTION
from cofferlake.sources.tables import Table
from tests.bank import account, at, make_source, transaction
from tests.compare import (
    measure_sql_metric,
    get_physical_plan,
    collect_rows,
    collect_values,
)

FIRST = Run(at(100))
SECOND = Run(at(101))
THIRD = Run(at(102))


def test_empty_table_watermark_defaults_to_1900(warehouse_of):
    merge_accounts(warehouse_of(), FIRST)
    selection = select_changed_accounts(
        warehouse_of(account("A1"), account("A2", changed=datetime(1900, 1, 1))), SECOND
    )
    assert selection.mark == datetime(1900, 1, 1)
    assert collect_values(selection.selected, "account_id") == ["A1"]


def test_watermark_filter_is_pushed_down_to_parquet_scan(spark, small_extracts):
    warehouse = open_warehouse(spark, small_extracts)
    merge_accounts(warehouse, FIRST)
    assert "GreaterThan(lchg_time" in get_physical_plan(
        select_changed_accounts(warehouse, SECOND).selected
    )


def test_redelivered_old_id_does_not_trigger_full_table_shuffle(
    spark, tmp_path, nothing_fits_broadcast
):
    def make_ids(*bounds):
        return spark.range(*bounds).selectExpr("lpad(id, 6, '0') AS tran_id")

    table = Table(spark, str(tmp_path), ["tran_id"], marked=["tran_id"])
    table.append(make_ids(0, 100_000))
    batch_df = make_ids(7, 8).union(make_ids(99_900, 100_100))
    new_df = filter_new_records(table, batch_df, keys_from=batch_df)
    assert 0 < measure_sql_metric(new_df, "shuffleRecordsWritten") < 1000
    assert collect_rows(new_df) == collect_rows(make_ids(100_000, 100_100))


def test_append_uses_configured_lookback_window(warehouse_of):
    initial_rows = [account("A1"), transaction("T1", created=at(10))]
    append_transactions(warehouse_of(*initial_rows), FIRST)
    warehouse = warehouse_of(
        *initial_rows,
        transaction("T2", created=at(3)),
        rules=Rules(lookback=timedelta(days=7)),
    )
    append_transactions(warehouse, SECOND)
    assert collect_values(warehouse["stg_hist_transactional"], "tran_id") == [
        "T1",
        "T2",
    ]


def test_rerun_does_not_append_superseded_version(warehouse_of):
    warehouse = warehouse_of(
        account("A1"),
        transaction("T1", created=at(20)),
        *[
            transaction("T2", -1, at(1), modified_date=at(30)),
            transaction("T2", 1, at(20)),
        ],
    )
    append_transactions(warehouse, FIRST)
    append_transactions(warehouse, FIRST)
    assert collect_values(warehouse["stg_hist_transactional"], "tran_id") == ["T1"]


def test_arrival_delay_uses_first_delivery_and_rounds_up_to_days(spark):
    delays = {
        "EARLY": -5,
        "AT_ONCE": 0,
        "SECOND": 1,
        "DAY": 86_400,
        "OVER_A_DAY": 86_401,
    }
    rows = [
        transaction(tran_id, created=at(9, 12), landed_at=at(9, 12, 0, delay))
        for tran_id, delay in delays.items()
    ]
    rows += [
        transaction("day", created=at(9, 12), landed_at=at(50)),
        transaction(" "),
        transaction("T9", created=None),
    ]
    assert collect_rows(
        profile_arrival_delays(make_source(spark, rows)(TRANSACTION))
    ) == [(0, 2, 0.4), (1, 2, 0.8), (2, 1, 1.0)]
