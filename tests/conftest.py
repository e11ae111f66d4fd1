"""Shared fixtures for the Spark session and input table directories."""

import os

import pytest

from tests import made_up_tables
from wordloom.scaling import joins
from wordloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, even one with a half-hour UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Allow one task retry to mimic a cluster.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of synthetic edge-case tables and a small test model."""
    return made_up_tables.write(
        tmp_path_factory.mktemp("odd"), made_up_tables.edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory with the small test model and all other tables empty."""
    return made_up_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tight_broadcasts(monkeypatch):
    """Lower the broadcast limits to a few rows, so joins use the code path for tables too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 600)
    monkeypatch.setattr("wordloom.operators.encoding.WORD_LIST_BYTES", 0)


@pytest.fixture
def set_option(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
