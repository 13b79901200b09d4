import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tallygrid.operators.sizing import BROADCAST_LIMIT_SETTING
from tallygrid.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.tables import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--exhaustive",
        action="store_true",
        help="compare every job with its SQL on every kind of input, which takes much longer",
    )


def pytest_collection_modifyitems(items):
    """Run one SQL comparison first to start all its jobs in the background, and the rest last."""
    comparison_tests = [item for item in items if "results" in item.fixturenames]
    other_tests = [item for item in items if "results" not in item.fixturenames]
    items[:] = comparison_tests[:1] + other_tests + comparison_tests[1:]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@contextmanager
def settings_changed(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Disable broadcast joins so that small tables exercise the large-data code paths.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def as_if_large(spark):
    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings_changed(spark, LARGE_DATA_SETTINGS | no_coalesce_settings):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())
