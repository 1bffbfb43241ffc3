"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.support import SMALL_TASK_CONF, append_rows, settings
from tickweave.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
    }
    session = build_session("tests", "local[*]", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    with settings(spark, SMALL_TASK_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def extreme_dir(spark: SparkSession, tmp_path: Path) -> str:
    """Write series with extreme values and unusual symbols, at indices still representable as timestamps."""
    values = [
        (None, 0.0),
        (5e-324, 1.7976931348623157e308),
        (0.1 + 0.2, None),
        (-2e23, 1e-7),
    ]
    rows = [
        (symbol, 2**33 * n, *pair)
        for symbol in ("", 'q"\\\n}', "架 ")
        for n, pair in enumerate(values)
    ]
    append_rows(tmp_path, "training_series", rows)
    return str(tmp_path)
