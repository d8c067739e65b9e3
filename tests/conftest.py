"""Fixtures for a shared Spark session, isolated per-test tables, and shared landing zones."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from scorelake.lake import Lake
from scorelake.settings import Settings
from scorelake.sources.schemas import LANDED_SCHEMAS
from tests.odd_feeds import land_edge_case_feeds
from tests.support import (
    write_landing_file,
    make_isolated_settings,
    sample_dir,
    make_teams,
)

# On small test data, compilation and tracking overhead take longer than the queries themselves.
_TEST_SPARK_CONF = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local Spark session with a non-UTC time zone to catch jobs that assume UTC."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config(map=_TEST_SPARK_CONF)
        .config("spark.executorEnv.PYTHONPATH", str(Path(__file__).parents[1]))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def settings() -> Settings:
    """Return settings with a fixed run time and an environment unique to the test."""
    return make_isolated_settings()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path, settings: Settings) -> Lake:
    """Return an empty lake that uses the test's temporary directory as its landing zone."""
    return Lake(spark, str(tmp_path), settings)


@pytest.fixture(scope="session")
def sample_zone() -> str:
    """Return a landing zone with realistic sample data."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_zone(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a landing zone in which almost every row is malformed or an edge case."""
    return land_edge_case_feeds(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_zone(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a landing zone in which every dataset except ``mlb_teams`` is empty."""
    landing_dir = tmp_path_factory.mktemp("empty")
    for dataset in LANDED_SCHEMAS:
        write_landing_file(landing_dir, dataset, [])
    return write_landing_file(landing_dir, "mlb_teams", make_teams())


@pytest.fixture(params=["sample", "odd", "empty"])
def zone(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the three shared landing zones."""
    return request.getfixturevalue(f"{request.param}_zone")
