"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gaugeflow.files import Location

T = TypeVar("T")
R = TypeVar("R")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# None of these affects results, so the jobs also run in an externally configured session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hourly rows are small but expensive to window over, so spread small inputs across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A reading takes about three bytes on disk, so the default minimum split size of 4 MB would
    # put over a million readings on one core.
    "spark.sql.files.openCostInBytes": "256k",
    # Listing a month of partition folders on the driver is faster than starting a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The feature job alone generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_folders: ContextVar[list[Location]] = ContextVar("scratch_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the recommended settings, or return the active one."""
    builder = SparkSession.builder.appName("gaugeflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeflow-"))
        folder = context.getCheckpointDir()
    return Location(spark, folder)


def new_shared_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique location under the shared folder."""
    return get_shared_folder(spark) / f"gaugeflow-{purpose}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> Location:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` or application exits."""
    folder = new_shared_folder(spark, "scratch")
    folder.make_folder()
    scoped_folders = _scratch_folders.get(None)
    if scoped_folders is None:
        folder.file_system.deleteOnExit(folder.path)
    else:
        scoped_folders.append(folder)
    return folder


def materialize(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    read_session: SparkSession | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back, by default in its own session.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics. Filters on the ``partition_by`` columns get partition pruning.
    """
    location = new_scratch_folder(df.sparkSession) / "rows"
    df.write.parquet(location.uri, partitionBy=list(partition_by))
    stored_df = (
        (read_session or df.sparkSession).read.schema(df.schema).parquet(location.uri)
    )
    return stored_df.select(*df.columns) if partition_by else stored_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's ``materialize`` output on exit, so that streams don't accumulate it."""
    scoped_folders: list[Location] = []
    token = _scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.file_system.delete(folder.path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Run ``action`` on each item as independent, concurrent Spark jobs, keeping result order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
