from __future__ import annotations

import logging
import os

import pytest

from fundtrail.session import build_local_session
from tests.awkward import generate_edge_case_tables
from tests.example import EXAMPLE_TABLES
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared_dir = str(tmp_path_factory.mktemp("shared"))
    session = build_local_session(
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": shared_dir,
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), **EXAMPLE_TABLES)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def reported(caplog):
    """Capture the audit metrics logged by jobs."""
    caplog.set_level(logging.INFO, "fundtrail")
    return caplog


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
