import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.dirty_tables import generate_dirty_tables
from tests.support import LARGE_DATA_CONF, add_rows, session_settings, get_table_shard
from tillworks.session import build_session
from tillworks.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        # Results must not depend on the session time zone, so test in one that observes daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "3g",
        # Codegen for thousands of short jobs overflows the JVM's default code cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC -Xmn512m",
    }
    session = build_session(os.environ.get("TEST_MASTER", "local[*]"), conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_dir("sf0.1")


def _sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write each dirty table as three files and return the data directory."""
    data_dir = tmp_path_factory.mktemp("dirty")
    tables = generate_dirty_tables()
    for shard_index in range(3):
        add_rows(data_dir, **get_table_shard(tables, shard_index, 3))
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return add_rows(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_CONF):
        yield
