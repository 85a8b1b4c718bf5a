"""Shared fixtures for the local Spark session and test data directories."""

import os
import threading

import pytest

from tests.awkward_tables import EdgeCaseRowGenerator, write_tables
from tidyvault.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # One fault injection test loses shuffle output far more often than a real cluster would.
        "spark.stage.maxConsecutiveAttempts": "100",
        # Use a zone with daylight saving time to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*,4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseRowGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def losses(spark):
    """Simulate repeated executor loss by killing tasks and unregistering shuffle output."""
    context = spark.sparkContext._jsc.sc()
    executor_id = context.env().executorId()
    stop_event = threading.Event()
    killed_task_ids = []

    def inject_failures():
        while not stop_event.wait(0.7):
            latest_task_id = context.taskScheduler().newTaskId()
            for task_id in range(latest_task_id - 8, latest_task_id):
                if context.killTaskAttempt(task_id, False, "lost on purpose"):
                    killed_task_ids.append(task_id)
            context.env().mapOutputTracker().removeOutputsOnExecutor(executor_id)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    yield killed_task_ids
    stop_event.set()
    thread.join()
