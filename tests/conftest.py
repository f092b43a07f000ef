import os
import threading
from contextlib import suppress
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.awkward import write_edge_case_tables, write_empty_tables
from watchfloor import SERVICE, Warehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("watchfloor-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_tables():
    """Path to a dataset with a few thousand incidents and the other tables scaled proportionally."""
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_tables():
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tiny_tables, tmp_path_factory):
    """Path to a copy of the tiny tables with injected nulls, duplicates, hot keys and malformed text."""
    return write_edge_case_tables(tiny_tables, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tiny_tables, tmp_path_factory):
    return write_empty_tables(tiny_tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse with a privileged caller."""
    return Warehouse(spark, str(tmp_path / "warehouse"), caller=SERVICE)


@pytest.fixture
def stocked(spark, tmp_path, tiny_tables):
    """A writable warehouse backed by the tiny tables."""
    return Warehouse(spark, str(tmp_path / "stocked"), tiny_tables, SERVICE)


@pytest.fixture
def new_scratch(spark):
    """A callable that waits for stream cleanup, then lists new staging and scratch directories left by the test."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def list_scratch_dirs():
        for thread in threading.enumerate():
            if thread.name.startswith("release-"):
                thread.join(30)
        return {
            path.name
            for prefix in ("stage", "scratch")
            for path in checkpoint_dir.glob(f"{prefix}-*")
        }

    existing_dirs = list_scratch_dirs()
    return lambda: list_scratch_dirs() - existing_dirs


@pytest.fixture
def losses(spark):
    """Simulate shuffle file loss by unregistering one map output per new shuffle, and yield the affected shuffle IDs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()

    def get_shuffle_ids():
        return {
            int(shuffle_id)
            for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split()
        }

    existing_ids = get_shuffle_ids()
    affected_ids = set()
    stop_event = threading.Event()

    def unregister_map_outputs():
        while not stop_event.wait(0.02):
            for shuffle_id in get_shuffle_ids() - existing_ids - affected_ids:
                with suppress(
                    Py4JJavaError
                ):  # The shuffle may already have been cleaned up
                    if tracker.getNumAvailableOutputs(shuffle_id):
                        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
                        affected_ids.add(shuffle_id)

    thread = threading.Thread(target=unregister_map_outputs)
    thread.start()
    yield affected_ids
    stop_event.set()
    thread.join()
