from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from fleetwatt.models import boosting
from fleetwatt.models.specs import BoostingParams
from fleetwatt.operators.slicing import SMALL_GROUP_SETTING
from fleetwatt.sources.lake import Lake
from tests.awkward_fleet import write_edge_case_fleet
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a half-hour UTC offset and DST to catch time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(samples) -> str:
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def medium_data(samples) -> str:
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def eager_slicing(spark):
    """Lower the group size threshold so that small datasets exercise the skew-handling paths."""
    with settings(spark, {SMALL_GROUP_SETTING: 60}):
        yield


@pytest.fixture
def few_trees(monkeypatch):
    """Speed up training for integration tests that do not check model accuracy."""
    monkeypatch.setattr(
        boosting, "settings_for", lambda *_: BoostingParams(trees=2, depth=4)
    )
