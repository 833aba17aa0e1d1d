import os
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest

from cofferlake import Rules, Warehouse, start_session
from cofferlake.sources.tables import Table
from tests import bank


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = start_session("tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_extracts():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_extracts():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides one Spark session setting."""

    @contextmanager
    def override_conf(name, value):
        original_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, original_value)

    return override_conf


@pytest.fixture
def nothing_fits_broadcast(setting):
    """Disable automatic broadcast joins to simulate tables that have grown too large to broadcast."""
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def many_partitions(setting):
    """Use 32 shuffle partitions and disable AQE so that partition coalescing does not hide skew."""
    with setting("spark.sql.shuffle.partitions", "32"), setting(
        "spark.sql.adaptive.enabled", "false"
    ):
        yield


@pytest.fixture
def warehouse_of(spark, tmp_path):
    """Return a factory that opens the test's single warehouse over raw rows, with default code tables unless given."""

    def open_warehouse(*rows, rules=None):
        source = bank.make_source(spark, rows)
        return Warehouse(
            spark,
            source,
            str(tmp_path / "warehouse"),
            rules or Rules(as_of=date(2026, 1, 1)),
        )

    return open_warehouse


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that injects a job failure just before a write to the named table is committed."""
    original_publish = Table._publish

    @contextmanager
    def inject_failure(name):
        def publish_or_fail(table, *args):
            if Path(table.path).name == name:
                raise RuntimeError("stopped by the test")
            original_publish(table, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Table, "_publish", publish_or_fail)
            yield

    return inject_failure
