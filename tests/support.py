"""Helpers for building test inputs and simulating job interruptions."""

import os
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from gaugeflow.files import CommitLog
from gaugeflow.sources.tables import SCHEMAS

FLOW, STAGE = "00060", "00065"
START = datetime(2025, 10, 31, tzinfo=timezone.utc)

parametrize_networks = pytest.mark.parametrize("network", ["sample", "odd"])

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

# Streaming sources order files by modification time, which could otherwise tie in a fast test.
_landing_times = count(int(time.time()) - 100_000)


def at(hours: float) -> datetime:
    """Return the UTC timestamp ``hours`` hours after ``START``."""
    return START + timedelta(hours=hours)


def naive_at(hours: float) -> datetime:
    """Return ``at(hours)`` as a timezone-naive datetime."""
    return at(hours).replace(tzinfo=None)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Append the given rows to each named input table as a new Parquet file."""
    for name, rows in tables.items():
        fields = [column.split() for column in SCHEMAS[name].split(",")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, schema)
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        file = folder / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(table, file)
        os.utime(file, (next(_landing_times),) * 2)
    return str(folder)


def replace_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Overwrite the named input tables with the given rows."""
    for name in tables:
        for file in (folder / f"{name}.parquet").iterdir():
            file.unlink()
    return write_tables(folder, **tables)


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with invalid bytes so that reads fail, preserving sizes and timestamps."""
    for file in files:
        original_stat = file.stat()
        file.write_bytes(b"?" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def make_reading(
    site: str, code: str, hours: float, value: float | None, delay: float = 0.5
) -> tuple:
    """Build a gauge archive row that was fetched ``delay`` hours after it was measured."""
    return site, code, at(hours), value, None, at(hours + delay)


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


class SimulatedStop(Exception):
    """Raised to simulate a crash of the entire application."""


_commits_left: dict[Path, Iterator[int]] = {}
_original_add_commit = CommitLog.add


def add_commit_or_stop(self: CommitLog, record: dict, after: dict | None) -> dict:
    """Replace ``CommitLog.add`` in tests to enforce the commit limit set by ``stopping_after``."""
    for folder, remaining in _commits_left.copy().items():
        if Path(self.folder.uri).is_relative_to(folder) and next(remaining) <= 0:
            raise SimulatedStop
    return _original_add_commit(self, record, after)


@contextmanager
def stopping_after(commits: int, out: Path) -> Iterator[None]:
    """Allow ``commits`` commits under ``out``, then fail the next after its data is written."""
    _commits_left[out] = count(commits, -1)
    try:
        yield
    finally:
        del _commits_left[out]


def run_with_interruptions(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    folder: str | Path,
    out: Path,
    step: int = 1,
) -> DataFrame:
    """Interrupt and rerun a job until it completes, allowing ``step`` more commits per attempt."""
    for commits in count(step - 1, step):
        try:
            with stopping_after(commits, out):
                result = job(spark, folder, out)
        except (SimulatedStop, StreamingQueryException) as exc:
            assert "SimulatedStop" in repr(exc) + str(exc)
        else:
            assert commits >= step, "the job was never stopped"
            return result
