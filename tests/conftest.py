import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hazeline.session import build_session
from hazeline.sources.store import TableStore
from tests.awkward_tables import write_edge_case_copy, write_empty_copy
from tests.builders import settings

REPO_ROOT = Path(__file__).resolve().parent.parent
SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    # One test forces many consecutive retries of the same stage by making it lose its input.
    "spark.stage.maxConsecutiveAttempts": "100",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Make the library importable by Python workers, as it would be when installed on a cluster.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [str(REPO_ROOT), os.environ.get("PYTHONPATH")])
    )
    session = build_session("hazeline tests", "local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_copy(Path(small_dir), folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_copy(Path(small_dir), folder)
    return str(folder)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def tables_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Callable[[str], TableStore]:
    """Return a factory that opens a store by name. Reopening the same name simulates a job restart."""
    return lambda name: TableStore(spark, str(tmp_path / name))


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins, so that every table is treated as large."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Prevent AQE from coalescing small shuffles into a single partition."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
