"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import os

import pytest

from skytill.session import create_session
from skytill.sources.warehouse import Warehouse
from tests import builders


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # The remaining settings only reduce the overhead of running many small jobs.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_inputs(data_root) -> str:
    """Six months of input data with about 6,000 invoice lines."""
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_inputs(data_root) -> str:
    """Six months of input data with about 60,000 invoice lines."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny_chain(tmp_path_factory) -> str:
    """An input directory populated from ``builders.TINY_CHAIN_INPUTS``."""
    return builders.write_inputs(
        tmp_path_factory.mktemp("tiny_chain"), **builders.TINY_CHAIN_INPUTS
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def cluster_sized(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic query plans at scale."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
