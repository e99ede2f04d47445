"""Shared Spark session and dataset fixtures."""

import os

import pytest

from tapemill.session import build_session
from tapemill.sources.warehouse import Warehouse
from tests import awkward
from tests.rows import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session in a time zone with DST, since results must not depend on the zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def uncoalesced(spark):
    """Yield the session with AQE coalescing off, so small shuffles partition like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


class Datasets(dict):
    """Dataset paths by name. ``TEST_DATA_DIR`` is only needed to access ``given`` or ``large``."""

    def __missing__(self, name: str) -> str:
        subdirs = {"given": "sf0.01", "large": "sf0.1"}
        return os.path.join(os.environ["TEST_DATA_DIR"], subdirs[name])


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Provide two external datasets, an edge-case dataset and an empty dataset."""
    return Datasets(
        awkward=write_dataset(
            tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
        ),
        empty=write_dataset(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(params=["given", "awkward", "empty"])
def data_dir(request, datasets):
    """Parametrize a test over the directories of the small datasets."""
    return datasets[request.param]


@pytest.fixture
def warehouse(spark):
    """Create an empty scratch warehouse."""
    return Warehouse.scratch(spark)
