"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from placetally.plans.joins import BROADCAST_BYTES_SETTING
from placetally.plans.skew import SHARD_ROWS_SETTING
from tests.awkward import write_edge_case_folder
from tests.building import TopicFeeder, write_data_folder, settings

pytest.register_assert_rewrite("tests.comparing")

_CHECKPOINT_FILE_MANAGER_CLASS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session whose time zone has a half-hour UTC offset and starts DST on 2024-03-10."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.getbasetemp() / "shared"))
        .config(
            "spark.sql.warehouse.dir", str(tmp_path_factory.getbasetemp() / "warehouse")
        )
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # On a local disk, Spark's default checkpoint file manager spawns several processes per file.
        .config(
            "spark.sql.streaming.checkpointFileManagerClass",
            _CHECKPOINT_FILE_MANAGER_CLASS,
        )
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return the path to a sample dataset of about 10,000 posts."""
    return str(data_root / "sf0.01")


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Force large-input query plans on small inputs by disabling broadcast joins and sharding every hot key."""
    overrides = {
        BROADCAST_BYTES_SETTING: "0",
        SHARD_ROWS_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small edge-case dataset with ties, boundary values, skew and malformed rows."""
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a dataset in which every table is empty."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the sample data with small-input query plans, then the edge-case data with large-input plans."""
    if request.param == "awkward_dir":
        request.getfixturevalue("without_broadcasts")
    return request.getfixturevalue(request.param)


@pytest.fixture
def feed(tmp_path: Path) -> TopicFeeder:
    """Return a feeder for an empty posts topic."""
    return TopicFeeder(tmp_path / "posts")


@pytest.fixture
def checkpoint(tmp_path: Path) -> str:
    """A path for a new checkpoint."""
    return str(tmp_path / "checkpoint")


@pytest.fixture
def target(tmp_path: Path) -> str:
    """Return an output path for a job."""
    return str(tmp_path / "target")
