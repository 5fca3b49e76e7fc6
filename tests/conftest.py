import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings

from rackledger.session import build_session
from tests.landing_builder import LandingBuilder
from tests.odd_estate import build_edge_case_estate

# Each example runs a Spark job, so tests use a few examples with many values each.
hypothesis_settings.register_profile(
    "spark", deadline=None, derandomize=True, suppress_health_check=list(HealthCheck)
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        # The sample data spans a DST transition in this zone, which exposes time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def small_sample(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def odd_estate(tmp_path_factory) -> str:
    return build_edge_case_estate(LandingBuilder(tmp_path_factory.mktemp("odd")))


@pytest.fixture
def landing(tmp_path) -> LandingBuilder:
    return LandingBuilder(tmp_path / "landing")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
