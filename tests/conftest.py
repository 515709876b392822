"""Shared fixtures for the local Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from holdshort.plans.inputs import Inputs
from holdshort.session import build_session
from holdshort.sinks.store import Store
from tests.builders import airport, make_df
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the path of the smallest generated dataset for which every query returns rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def folders(spark, data_dir, tmp_path_factory) -> dict[str, Path]:
    """Return the directories of the generated dataset and the small edge-case dataset."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(spark, edge_case_dir)
    return {"generated": data_dir, "odd": edge_case_dir}


@pytest.fixture(scope="session")
def inputs(spark, data_dir) -> Inputs:
    return Inputs(spark, str(data_dir))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def vienna(spark):
    """Return an airports DataFrame with Vienna as its single tracked airport."""
    return make_df(spark, [airport()], "airports")
