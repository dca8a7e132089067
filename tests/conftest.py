from __future__ import annotations

import os

import pytest

from burstwatch.session import session_builder
from burstwatch.sources.folders import Folder
from tests.awkward_tables import make_edge_case_tables
from tests.builders import write_tables
from tests.side_by_side import ConcurrentTestRunner

_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def pytest_configure(config):
    config.pluginmanager.register(ConcurrentTestRunner(threads=6), "side_by_side")


@pytest.fixture(scope="session")
def application(request, tmp_path_factory):
    session = (
        session_builder("burstwatch tests")
        .master("local[8]")
        .config("spark.driver.memory", "6g")
        # Generated code runs only briefly in tests, so full JIT optimization doesn't pay off.
        .config("spark.driver.extraJavaOptions", _JIT_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .config("spark.default.parallelism", "4")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    yield session
    if plugin := request.config.pluginmanager.get_plugin("side_by_side"):
        plugin.stop()
    session.stop()


@pytest.fixture
def spark(application):
    """Return a SparkSession whose config and temp views are isolated from other tests."""
    return application.newSession()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dirs(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="session")
def crash_after():
    """``crash_after(table, n)`` makes a job fail once, right after its n-th commit to the table."""
    remaining_commits = {}
    original_publish_as = Folder.publish_as

    def publish_and_maybe_crash(folder: Folder, target: Folder) -> None:
        original_publish_as(folder, target)
        table_path = target.path.rpartition("/")[0]
        if table_path in remaining_commits:
            remaining_commits[table_path] -= 1
            if remaining_commits[table_path] == 0:
                raise ConnectionError("simulated crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_as", publish_and_maybe_crash)
        yield remaining_commits.__setitem__
