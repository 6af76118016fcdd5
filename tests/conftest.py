"""Fixtures shared by all tests."""

import os

import pytest

from colophon.session import build_session
from tests import catalogues


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so small shuffles use multiple tasks, as on a cluster."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def _sample(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_sample_dir():
    return _sample("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _sample("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _sample("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return catalogues.write(
        tmp_path_factory.mktemp("odd"), catalogues.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return catalogues.write(tmp_path_factory.mktemp("empty"), {})
