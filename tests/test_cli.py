from pathlib import Path

import pytest

from cofferlake.cli import main
from tests.bank import account, customer, transaction, write_extracts
from tests.compare import collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that uses the test warehouse and shared Spark session and returns the exit code."""
    common_args = ["--warehouse", tmp_path / "warehouse", "--time", "2024-06-01"]
    return lambda *args: main([str(arg) for arg in (*args, *common_args)])


def test_end_to_end_from_ingestion_to_report(spark, run, tmp_path, capsys):
    extracts = write_extracts(
        tmp_path / "raw", [customer("C1"), account("A1"), transaction("T1")]
    )
    (tmp_path / "rates.csv").write_text("currency_code,rate_to_npr\nNPR,1\nUSD,100\n")
    (tmp_path / "accounts.csv").write_text(
        "account_id,product_id,account_balance,acct_crncy_code\nA2,FD,3,USD\n"
    )

    assert run("ingest", "--source", tmp_path / "nowhere") == 1
    assert run("ingest", "--source", extracts) == 0
    assert run("load-files", "accounts", tmp_path / "accounts.csv") == 0
    assert run("load-files", "accounts", tmp_path / "accounts.csv") == 0
    assert "0 files loaded, 1 skipped" in capsys.readouterr().out
    assert run("seed", tmp_path / "rates.csv") == 0
    assert run("run") == 1
    assert "48 of 49 checks passed" in capsys.readouterr().out
    assert run("check", "--models", "stg_account") == 1
    assert "FAIL scheme_matches_product on stg_account.*: 1" in capsys.readouterr().out
    assert run("query", "currency_exposure", "--output", tmp_path / "report") == 0
    report = spark.read.parquet(str(tmp_path / "report"))
    assert collect_rows(report, "acct_crncy_code", "net_position_npr") == [
        ("NPR", -100),
        ("USD", -300),
    ]
    assert run("query", "transaction_lookup", "tran_id=T1") == 0
    assert "CREDIT" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no argument year"):
        run("query", "transaction_lookup", "year=2024")
    assert run("publish", "kpi_transactions", "--downstream") == 0
    assert "kpi_summary" in capsys.readouterr().out
    assert run("superseded") == 0
    rewritten_tables = [
        Path(line).parent.name for line in capsys.readouterr().out.split()
    ]
    assert rewritten_tables == [
        "kpi_summary",
        "kpi_transactions",
        "loads",
        "check_report",
        "fx_rates",
    ]
    with pytest.raises(SystemExit, match="--source"):
        run("purge", "2024-01-01", "--source", extracts)


def test_streamed_warehouse_supports_snapshots_and_queries(run, tmp_path, capsys):
    source_args = ["--source", write_extracts(tmp_path / "raw", [account("A1", 4321)])]
    assert run("stream", "account-merge", *source_args) == 0
    assert run("snapshot") == 0
    assert run("query", "snapshot_as_of", "time=2024-06-02") == 0
    assert "4321.00" in capsys.readouterr().out
    assert (
        run("sql", "SELECT sum(balance_npr) + 1 FROM fct_account_balance", *source_args)
        == 0
    )
    assert "4322.00" in capsys.readouterr().out


def test_rejects_unknown_model_before_spark_starts():
    with pytest.raises(SystemExit, match="2"):
        main(["publish", "dim_nothing", "--warehouse", "unused"])
