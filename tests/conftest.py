import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from civiclake.sources.lake import OWNER_SCHEMA, Lake
from civiclake.sources.versions import VersionedDataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={temp_dir}")
        .config("spark.checkpoint.dir", str(temp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(autouse=True)
def unowned_names():
    """Release the catalog's unqualified schema names after each test for the next test's lake."""
    yield
    if session := SparkSession.getActiveSession():
        session.sql(f"DROP SCHEMA IF EXISTS {OWNER_SCHEMA}")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """Yield a function that sets a Spark config value for the duration of one test."""
    changed_keys = []

    def set_conf(key, value):
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable partition coalescing and auto-broadcast so small inputs use large-data plans.

    Use this to check correctness only. Tests of parallelism must use the default settings.
    """
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def stop_write(monkeypatch):
    """Return a context manager that injects a failure after ``after`` writes to a dataset.

    The next write fails partway through, or right after it finishes if ``completed`` is true.
    """

    @contextmanager
    def inject_failure(dataset, after, completed=False):
        original_write = VersionedDataset._write
        write_counter = itertools.count()

        def write_or_fail(self, df, *args):
            if not (self.path.endswith(f"/{dataset}") and next(write_counter) == after):
                return original_write(self, df, *args)
            failing_df = df.filter(
                "assert_true(rand() < 0, 'stopped for the test') IS NULL"
            )
            original_write(self, df if completed else failing_df, *args)
            raise InterruptedError("stopped for the test")

        with monkeypatch.context() as patch:
            patch.setattr(VersionedDataset, "_write", write_or_fail)
            with pytest.raises(Exception, match="stopped for the test"):
                yield

    return inject_failure
