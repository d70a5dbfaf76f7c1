"""Shared fixtures: a single Spark session and directories of source tables."""

import os

import pytest

from tests.awkward import generate_edge_case_tables, generate_null_heavy_tables
from tests.support import write_tables
from tillroll.session import create_local_session
from tillroll.sources.warehouse import Warehouse


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A half-hour UTC offset with DST exposes any dependence on the session time zone.
    session = create_local_session(
        settings={"spark.sql.session.timeZone": "America/St_Johns"}
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def bare_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("bare"), **generate_null_heavy_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "bare", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
