import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from assayline.operators.skew import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from assayline.session import configure_session
from assayline.settings import Settings
from assayline.sources.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.helpers import session_settings, write_export

# The tests run thousands of tiny jobs, so reuse compiled code and list directories on the driver.
LOW_OVERHEAD_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # The local file system already provides atomic renames and file checksums.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("assayline-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=LOW_OVERHEAD_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure_session(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return the path to an export with about 12,000 Silver rows."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small export full of ties, boundary values and invalid records."""
    return write_export(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def each_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def skew_paths(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasts and lower the hot-key threshold to trigger skew handling on small data."""
    settings = {
        HOT_KEY_ROWS_CONF: 12,
        BROADCAST_BYTES_CONF: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def make_lake(spark: SparkSession, tmp_path: Path) -> Callable[..., Lake]:
    """Return a factory for a per-test lake with a Parquet-backed topic and optional overrides."""

    def create_lake(**overrides: object) -> Lake:
        topic_settings = {"topic": str(tmp_path / "topic"), "topic_format": "parquet"}
        return Lake(
            spark, Settings(str(tmp_path / "lake"), **topic_settings | overrides)
        )

    return create_lake


@pytest.fixture
def lake(make_lake: Callable[..., Lake]) -> Lake:
    return make_lake()
