import os

import pytest

from leadmill.operators.skew import HOT_ROWS_SETTING
from leadmill.session import build_session
from leadmill.sources.warehouse import Warehouse
from tests.odd_tables import EdgeCaseTableGenerator, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from the clinics' to verify that no result depends on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "8g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return EdgeCaseTableGenerator(1).tables()


@pytest.fixture(scope="session")
def odd_tables(spark, odd_rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def small_keys_are_hot(spark):
    """Lower the hot key threshold so that small inputs exercise the skew-handling code paths."""
    spark.conf.set(HOT_ROWS_SETTING, "20")
    yield
    spark.conf.unset(HOT_ROWS_SETTING)


@pytest.fixture
def lookups_are_large(small_keys_are_hot, monkeypatch):
    """Treat every stored lookup table as too large to broadcast, so that hot keys are salted."""
    monkeypatch.setattr("leadmill.operators.skew.MAX_BROADCAST_BYTES", 0)
