import os
import threading
from pathlib import Path

import pytest
from pyspark import cloudpickle

from tests import fake_shop
from tests.awkward_shop import write_edge_case_snapshot
from tests.support import Stopped, write_snapshot
from tillhouse.runtime import session_builder
from tillhouse.sources.files import Location
from tillhouse.sources.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tillhouse-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone with a half-hour UTC offset and DST to catch time-zone-dependent results.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    cloudpickle.register_pickle_by_value(fake_shop)
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable partition coalescing and auto-broadcast joins to plan small inputs like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "the lake"))


@pytest.fixture(scope="session")
def snapshot_folder(tmp_path_factory):
    """Resolve snapshot paths by name. Two are generated here; the rest are in ``TEST_DATA_DIR``."""
    generated_paths = {
        "awkward": write_edge_case_snapshot(tmp_path_factory.mktemp("awkward")),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty")),
    }
    return lambda name: generated_paths.get(name) or str(
        Path(os.environ["TEST_DATA_DIR"]) / name
    )


@pytest.fixture
def stop_before(monkeypatch):
    """Inject a one-time failure just before a job publishes to a path containing the given text."""
    original_move_to = Location.move_to
    pending_failures = []

    def failing_move_to(self, target):
        if pending_failures and pending_failures[0] in target.path:
            raise Stopped(pending_failures.pop())
        original_move_to(self, target)

    monkeypatch.setattr(Location, "move_to", failing_move_to)
    yield pending_failures.append
    assert not pending_failures, "the job never got that far"


@pytest.fixture
def losses(spark):
    """Simulate executor loss by repeatedly dropping all shuffle output and cached blocks.

    Yields a list with one entry per simulated loss.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    injected_losses = []
    spark_env = sc._jsc.sc().env()

    def simulate_executor_loss():
        while len(injected_losses) < 20 and not stop_event.wait(0.3):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in sc._jsc.getPersistentRDDs().keySet().toArray():
                spark_env.blockManager().master().removeRdd(rdd_id, False)
            injected_losses.append(1)

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    yield injected_losses
    stop_event.set()
    thread.join()
