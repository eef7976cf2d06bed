"""Shared fixtures: one local Spark session, the folder of test tables, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest

from tickwise.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tickwise-tests-")
    s = build_session("local[4]", app_name="tickwise-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": work,
        "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
        "spark.driver.memory": "8g",
    })
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(work)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def tmp_folder():
    return tempfile.mkdtemp(prefix="tickwise-case-")
