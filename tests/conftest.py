from __future__ import annotations

import os

import pytest

from lauter import Lake, build_session
from tests.support.awkward import make_edge_case_tables, write_archive


def pytest_addoption(parser):
    parser.addoption(
        "--archive",
        action="append",
        help="check the queries on this archive instead of the usual two",
    )


def pytest_generate_tests(metafunc):
    if "archive" in metafunc.fixturenames:
        archives = metafunc.config.getoption("archive", None) or ["sf0.001", "awkward"]
        metafunc.parametrize("archive", archives, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "2",
        # Use a large UTC offset so that tests fail if a result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def data_folder():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture
def archive(request, data_folder, awkward_archive):
    return (
        awkward_archive
        if request.param == "awkward"
        else os.path.join(data_folder, request.param)
    )
