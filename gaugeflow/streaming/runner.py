"""Helpers for running a streaming query that maintains a stored table."""

from collections.abc import Callable
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.incremental.keyed_table import KeyedTable
from gaugeflow.incremental.revision_log import RevisionLog
from gaugeflow.session import scratch_scope
from gaugeflow.sources.store import StoredTable

# The ID of the micro-batch being processed; a replayed batch keeps its ID.
current_batch_id: ContextVar[int] = ContextVar("batch_number", default=-1)

_MAX_APPENDS_BEFORE_COMPACTION = 16
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    By default the query processes all available input and stops. If ``every`` is set to an
    interval such as ``"1 hour"``, it keeps running. ``files_per_batch`` splits a large backlog
    into several micro-batches.
    """

    files_per_batch: int | None = None
    every: str | None = None


def with_rocksdb_state_store(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that keeps streaming state in RocksDB instead of on the heap.

    A state store provider set on the session or in an existing checkpoint takes precedence.
    """
    session = spark.newSession()
    for name, value in {
        _STATE_STORE_SETTING: _ROCKSDB_PROVIDER,
        **spark.conf.getAll,
    }.items():
        if session.conf.get(name, None) != value:
            session.conf.set(name, value)
    return session


def run_stream_to_table(
    table: StoredTable | KeyedTable | RevisionLog,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    trigger_config: TriggerConfig,
    mode: str = "append",
    even_if_idle: bool = False,
) -> DataFrame:
    """Run ``process_batch`` on each micro-batch until ``stream`` terminates, then read ``table``.

    The checkpoint is stored in the table's directory, so a rerun resumes where the previous run
    stopped. The last batch may be replayed, so ``process_batch`` must be idempotent. Jobs that also
    depend on other inputs can set ``even_if_idle`` to get an empty batch when there is no new data.
    """
    stored_table = table if isinstance(table, StoredTable) else table.stored
    is_idle = True

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal is_idle
        is_idle = False
        current_batch_id.set(batch_id)
        with scratch_scope():
            process_batch(batch)

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", (stored_table.location / "_checkpoint").uri)
        .trigger(**trigger)
        .foreachBatch(run_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not stored_table.exists or (is_idle and even_if_idle):
        with scratch_scope():
            process_batch(stream.sparkSession.createDataFrame([], stream.schema))
    return table.read()


def append_idempotent(table: StoredTable, df: DataFrame) -> None:
    """Append ``df`` unless the current batch was already committed before a restart."""
    if table.notes.get("batch") != current_batch_id.get():
        to_compact = [
            name
            for name, appends in table.partitions.items()
            if len(appends) > _MAX_APPENDS_BEFORE_COMPACTION
        ]
        merged = df.unionByName(table.read(to_compact)) if to_compact else df
        table.rewrite(to_compact, merged, batch=current_batch_id.get())
