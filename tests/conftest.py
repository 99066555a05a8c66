import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.edge_cases import make_edge_case_tables
from tests.support import write_tables

_SMALL_QUERY_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Use an unusual time zone to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config(map=_SMALL_QUERY_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path of a dataset large enough to evaluate estimates and models."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def edge_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("edge-cases"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
