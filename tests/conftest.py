import os
from pathlib import Path

import pytest

from chainframe import Store, get_session
from chainframe.scratch import scratch_scope
from tests.builders import write_data_folder
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    spark = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs, too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to expose any session time zone dependence.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def _data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return a dataset large enough to exceed sketch capacity and measure accuracy reliably."""
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))
