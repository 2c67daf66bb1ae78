"""Spark session and input data fixtures, and a marker for running slow tests concurrently."""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from gaugeflow.files import CommitLog
from gaugeflow.session import build_session
from tests import odd_network
from tests.support import add_commit_or_stop, write_tables

_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def as_if_large(spark: SparkSession) -> SparkSession:
    """Return a session that forces small inputs through the code paths for large data.

    Joins are salted, and data is split into several slices and buckets. The session time zone is
    deliberately unusual, since no result may depend on it.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.gaugeflow.buckets": "2",
        "spark.gaugeflow.salts": "6",
    }
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session", autouse=True)
def stoppable_commits() -> Iterator[None]:
    with mock.patch.object(CommitLog, "add", add_commit_or_stop):
        yield


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def spiky_dir() -> str:
    """Return the path of an optional sample in which about 2% of stage values are extreme outliers."""
    return _sample_dir("odd")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_network.build_tables())


@pytest.fixture(scope="session")
def networks(
    spark: SparkSession, data_dir: str, as_if_large: SparkSession, odd_dir: str
) -> dict[str, tuple[SparkSession, str]]:
    """Map each ``network`` of ``support.parametrize_networks`` to its session and input directory."""
    return {"sample": (spark, data_dir), "odd": (as_if_large, odd_dir)}


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run all of a module's ``side_by_side`` tests concurrently when the first one is called.

    Jobs on small inputs spend most of their time in Spark planning and scheduling. Marked tests may
    use ``tmp_path`` and module- or session-scoped fixtures, and must not modify the shared sessions.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _OUTCOME_KEY not in pyfuncitem.stash:
        with ThreadPoolExecutor(5) as pool:
            for item in pyfuncitem.session.items:
                if item.parent is pyfuncitem.parent and item.get_closest_marker(
                    "side_by_side"
                ):
                    item.stash[_OUTCOME_KEY] = pool.submit(
                        item.obj, **_resolve_test_arguments(item, pyfuncitem)
                    )
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


def _resolve_test_arguments(
    item: pytest.Function, running_item: pytest.Function
) -> dict[str, object]:
    get_fixture = running_item._request.getfixturevalue
    item_args = dict(item.callspec.params) if hasattr(item, "callspec") else {}
    item_args["tmp_path"] = get_fixture("tmp_path_factory").mktemp("test")
    param_names = inspect.signature(item.obj).parameters
    return {
        name: item_args[name] if name in item_args else get_fixture(name)
        for name in param_names
    }
