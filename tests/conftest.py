import os
from pathlib import Path

import pytest

from tests.datasets import make_dirty_tables, write_dataset
from wearline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This time zone has a DST transition within the test data's date range, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data sets sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), small_dir, **make_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir):
    return write_dataset(tmp_path_factory.mktemp("empty"), small_dir)


@pytest.fixture
def make_folder(tmp_path_factory, small_dir):
    """Return a factory that writes a dataset directory from row tuples keyed by table name."""
    return lambda **tables: write_dataset(
        tmp_path_factory.mktemp("data"), small_dir, **tables
    )
