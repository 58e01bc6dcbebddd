import os

import pytest
from pyspark.sql import SparkSession

from flowsurge.session import build_session

pytest.register_assert_rewrite("tests.comparing")

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Use an unusual offset to catch results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    # Disable artifact isolation so the many small jobs can share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = SparkSession.getActiveSession()
    if session is None:
        catalog_conf = {
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))
        }
        session = build_session("flowsurge-tests", {**TEST_SETTINGS, **catalog_conf})
        session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def active_session(spark):
    """Ensure an active SparkSession exists for the test DataFrame builders."""


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir(samples):
    return os.path.join(samples, "sf0.1")
