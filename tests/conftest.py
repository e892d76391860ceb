import os
from functools import cache
from pathlib import Path

import pytest

from tastegrid import build_session
from tastegrid.scaling import limits
from tests.support import built_tables
from tests.support.spark import session_settings

# Low thresholds let a few hundred rows exercise every code path for large and skewed tables.
TIGHT_LIMITS = {
    limits.SMALL_INPUT_BYTES: 0,
    limits.SKEW_SAFE_BYTES: 0,
    limits.CELL_ROWS: 96,
    limits.BLOCK_VECTORS: 16,
    limits.TRAINING_TASK_RATINGS: 30,
    limits.BROADCAST_BYTES: 3000,
    limits.PARTITION_BYTES: 16_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.shuffle.partitions": 3,
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Hadoop spawns a process for every file it creates, and VFORK has the lowest overhead.
        "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK",
        # Use a zone with daylight saving time to catch results that depend on the time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tight_limits(spark):
    with session_settings(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(scope="session")
def tight_session(spark):
    """Yield a separate session with `TIGHT_LIMITS`, for use alongside the main session."""
    session = spark.newSession()
    with session_settings(session, TIGHT_LIMITS):
        yield session


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """Return a function that maps a generated dataset or supplied scale factor to its directory."""

    @cache
    def get_dataset_dir(name: str) -> str:
        if name in built_tables.BUILDERS:
            return built_tables.write(
                tmp_path_factory.mktemp(name), built_tables.BUILDERS[name]()
            )
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
            )
        return str(Path(os.environ["TEST_DATA_DIR"], name))

    return get_dataset_dir


@pytest.fixture(scope="session")
def awkward_dir(folder_of) -> str:
    return folder_of("awkward")


@pytest.fixture(scope="session")
def small_dir(folder_of) -> str:
    return folder_of("sf0.001")


@pytest.fixture(scope="session")
def medium_dir(folder_of) -> str:
    return folder_of("sf0.01")
