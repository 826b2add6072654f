"""Fixtures for the shared Spark session and the datasets used to test every built-in query."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from adweir.session import build_session
from adweir.sources.dataset import SCHEMAS
from adweir.sources.store import Store
from tests import samples

# Default datasets. A test module can define its own DATASETS, and --dataset overrides both.
DATASETS = ["awkward", "empty"]


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help="'awkward', 'empty' or a folder under TEST_DATA_DIR; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        default_names = getattr(metafunc.module, "DATASETS", DATASETS)
        names = metafunc.config.getoption("--dataset", None) or default_names
        metafunc.parametrize("dataset", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            # This time zone switches to daylight saving time within the test data's date range.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dataset(request, tmp_path_factory) -> str:
    builders = {"awkward": samples.make_edge_case_tables, "empty": dict}
    if request.param in builders:
        return samples.write_dataset(
            tmp_path_factory.mktemp("data"), **builders[request.param]()
        )
    return str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture
def duck(dataset):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{dataset}/{table}.parquet").create_view(table)
        yield connection


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
