"""Shared fixtures."""

import os

import pytest

from skyledger.jobs.warehouse import Warehouse
from skyledger.session import create_local_session
from skyledger.sources.table import AppendOnlyLog, Table
from tests.odd_tables import make_edge_case_tables
from tests.rows import write_inputs
from tests.stops import Stopped


@pytest.fixture(scope="session")
def spark():
    # A zone with a large UTC offset and daylight saving exposes any dependency on the session time zone.
    session = create_local_session(
        cores=4,
        memory="4g",
        settings={"spark.sql.session.timeZone": "Pacific/Auckland"},
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the input tables in sf0.001 and sf0.01.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir():
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that injects a one-time failure just before the ``nth`` commit to the named table."""
    countdowns = {}

    def with_fault_injection(publish):
        def publish_or_fail(table, *args, **kwargs):
            name = table.path.rsplit("/", 1)[-1]
            countdowns[name] = countdowns.get(name, 0) - 1
            if countdowns[name] == 0:
                raise Stopped(name)
            return publish(table, *args, **kwargs)

        return publish_or_fail

    monkeypatch.setattr(Table, "publish", with_fault_injection(Table.publish))
    monkeypatch.setattr(
        AppendOnlyLog, "append", with_fault_injection(AppendOnlyLog.append)
    )
    return lambda name, nth=1: countdowns.update({name: nth})


@pytest.fixture
def without_coalescing(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple tasks, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that small tables use the same join strategies as large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
