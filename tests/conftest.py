"""Shared fixtures: one local Spark session for all tests, and the sample tables under TEST_DATA_DIR."""

import os
from pathlib import Path
from unittest.mock import patch

import pytest

from feverline.session import build_session
from feverline.sources.folders import Folder
from feverline.sources.inputs import Inputs
from feverline.sources.store import StoredTable
from tests import made_up, stops

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # On small tables the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # DST in this zone used to skip midnight on a Sunday, which exposes time zone dependence in week start dates.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.log.level": "OFF",
    }
    session = build_session("feverline-tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def stoppable_writes():
    with patch.object(Folder, "create_text", stops.create_text_or_stop):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), made_up.odd_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def odd(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table")


@pytest.fixture(scope="session")
def two_states(spark):
    """Return a region map containing only region 2."""
    return made_up.make_dataframe(
        spark, "region_map", made_up.region_map({2: ["NJ", "NY"]})
    )
