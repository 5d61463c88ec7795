"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os

import pytest

from tests.deliveries import (
    generate_edge_case_tables,
    generate_signal_tables,
    write_delivery,
)
from tests.settings import overriding
from wardlight.session import get_session
from wardlight.sources.records import Records
from wardlight.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_delivery(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def signal_dir(tmp_path_factory) -> str:
    return write_delivery(tmp_path_factory.mktemp("signal"), **generate_signal_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_delivery(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Return a factory that writes rows, keyed by table name, to a temporary directory and loads them as `Records`."""
    return lambda **tables: Records(
        spark, write_delivery(tmp_path_factory.mktemp("delivery"), **tables)
    )


@pytest.fixture
def workspace(tmp_path) -> Workspace:
    return Workspace(str(tmp_path / "workspace"))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def at_scale(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to get the query plans of large inputs."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, overrides):
        yield
