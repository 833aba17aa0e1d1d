from datetime import date

import pytest

from cofferlake import parquet_source
from cofferlake.sources import lines
from cofferlake.sources.declarations import ACCOUNT, BRANCH, PRODUCT, TRANSACTION
from cofferlake.sources.queries import load_rates
from tests.bank import at, to_decimal, make_source, write_extracts
from tests.compare import collect_rows, collect_values


def test_omitted_account_columns_get_defaults_and_empty_fields_do_not(
    spark, tmp_path, setting
):
    (tmp_path / "short.csv").write_text(
        "channel,account_id,account_id\nweb,A1,ignored\n"
    )
    # The last two lines are intentionally malformed.
    (tmp_path / "long.csv").write_text(
        "account_balance,account_id,acct_cls_flg,lchg_time\n,A2,,\n7,A3,Y,2024-03-01 00:00:00\n7,A4,Y,soon\n7,A5\n"
    )
    with setting("spark.sql.files.maxPartitionBytes", "16"):
        parsed_df = lines.parse_by_header(
            lines.read_lines_with_header(spark, str(tmp_path)), ACCOUNT, at(50)
        )
    assert collect_rows(
        parsed_df,
        "account_id",
        "status",
        "account_balance",
        "lien_amt",
        "acct_cls_flg",
        "lchg_time",
    ) == [
        ("A1", "OK", 0, 0, "N", at(50)),
        ("A2", "OK", None, 0, None, None),
        ("A3", "OK", 7, 0, "Y", at(1)),
        (None, "BAD_SHAPE", None, None, None, None),
        (None, "BAD_VALUE", None, None, None, None),
    ]


def test_load_rates_overwrites_without_cleaning_and_logs_violations(
    warehouse_of, tmp_path, caplog
):
    path = tmp_path / "rates.csv"
    path.write_text('currency_code,rate_to_npr\n usd,130.123456\n"",1\nXTS,0\n')
    rates_df = load_rates(warehouse_of(), str(path))
    assert collect_rows(rates_df) == [
        ("", 1, True),
        (" usd", to_decimal("130.123456"), True),
        ("XTS", 0, False),
    ]
    assert "fx_rates_positive" in caplog.text


@pytest.mark.parametrize(
    "text",
    ["rate_to_npr,currency_code\n1,2\n", "currency_code,rate_to_npr\nUSD,many\n"],
)
def test_malformed_rates_file_does_not_overwrite_existing_rates(
    warehouse_of, tmp_path, text
):
    warehouse = warehouse_of()
    warehouse.publish("fx_rates")
    (tmp_path / "rates.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_rates(warehouse, str(tmp_path / "rates.csv"))
    assert warehouse["fx_rates"].count() == 3


@pytest.fixture(scope="module")
def ledger_url(spark):
    """Create in-memory tables and return their JDBC URL. Spark's bundled Derby runs in this JVM and opens no port."""
    java = spark._jvm.java
    url = "jdbc:derby:memory:ledger"
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    derby_types = {"string": "VARCHAR(200)", "timestamp_ntz": "TIMESTAMP"}
    columns = ", ".join(
        f"{field.name} {derby_types.get(field.type, field.type)}"
        for field in TRANSACTION.delivered_fields
    )
    keys = [f"'T''{i**3}'" for i in range(98)] + ["NULL", "NULL"]
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    connection.createStatement().execute(f"CREATE TABLE postings ({columns})")
    values = ", ".join(f"({key}, 1.25, '2024-03-02 00:00:00')" for key in keys)
    connection.createStatement().execute(
        f"INSERT INTO postings (tran_id, tran_amount, created_date) VALUES {values}"
    )
    connection.createStatement().execute(
        f"CREATE TABLE deliveries ({columns}, landed_at TIMESTAMP)"
    )
    values = ", ".join(f"('T{max(i, 80)}', '{at(1, minute=i)}')" for i in range(100))
    connection.createStatement().execute(
        f"INSERT INTO deliveries (tran_id, landed_at) VALUES {values}"
    )
    connection.close()
    return url


def get_partition_sizes(df):
    return collect_values(
        df.selectExpr("spark_partition_id() AS part").groupBy("part").count(), "count"
    )
