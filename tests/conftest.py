"""Shared pytest fixtures for the Spark session, datasets and lakes."""

import os
import uuid
from pathlib import Path

import pytest

from listing_lake.session import build_session
from listing_lake.sources.lake import Lake
from tests.made_up import write_dataset


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    """Path to the smallest sample dataset."""
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a sample dataset of about 1,600 listings."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    """Path to a sample dataset large enough for model evaluation."""
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, tiny) -> str:
    """Path to a synthetic edge-case dataset with nulls, ties, duplicates and malformed bodies."""
    return write_dataset(tmp_path_factory.mktemp("awkward"), tiny, seed=1)


@pytest.fixture(scope="session")
def empty(tmp_path_factory, tiny) -> str:
    """Path to a dataset in which every table is empty."""
    return write_dataset(tmp_path_factory.mktemp("empty"), tiny, seed=None)


@pytest.fixture(params=["sample", "awkward", "empty"])
def dataset(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def hadoop_only(spark, tmp_path) -> str:
    """A ViewFS URI for ``tmp_path`` that Hadoop can open but Arrow and the operating system cannot."""
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """An empty lake in a temporary directory."""
    return Lake(spark, str(tmp_path / "lake"))
