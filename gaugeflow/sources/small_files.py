"""Reading and writing small per-basin text files, where Spark's per-file overhead dominates."""

import sys
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.files import Location
from gaugeflow.operators.skew import estimate_task_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_TEXT_BYTES_PER_TASK = 32 << 20
_listing_lock = Lock()


def get_local_path(folder: Location) -> str | None:
    """Return the folder's OS path if it is on a local or network-mounted disk, otherwise None."""
    uri = folder.file_system.makeQualified(folder.path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_lines(
    df: DataFrame, root: str, file_name: Column, line: Column, header: str = ""
) -> None:
    """Write each row's ``line`` to ``file_name`` under ``root``, directly from the executors.

    ``root`` must be a shared path from ``get_local_path``, and each file's rows must be contiguous
    within one partition. Output goes to a hidden temporary file that is then renamed, so writes are
    atomic and task retries are idempotent. On such a file system, Spark's own writers would spawn a
    process for every file and folder just to set its permissions.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for relative_path, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
            final_path = Path(root, relative_path)
            final_path.parent.mkdir(exist_ok=True)
            temp_path = final_path.with_name(f".{final_path.name}.{uuid.uuid4().hex}")
            with temp_path.open("x", encoding="utf-8", newline="") as file:
                file.write(header)
                file.writelines(text for _, text in chunks)
            temp_path.replace(final_path)
        yield from ()

    lines_df = df.select(
        file_name.alias("name"), F.concat_ws("", line, F.lit("\n")).alias("line")
    )
    lines_df.mapInArrow(write_partition, "name string").collect()


def read_files(folder: Location, read_fn: Callable[[str], DataFrame]) -> DataFrame:
    """Call ``read_fn`` on the folder's URI, sizing tasks by total bytes instead of file count.

    By default Spark lists each subfolder in a separate task and assumes a 4 MB open cost per file.
    """
    conf = folder.spark.conf
    cores = folder.spark.sparkContext.defaultParallelism
    with _listing_lock:
        original_parallelism = conf.get(_LISTING_PARALLELISM_SETTING)
        conf.set(
            _LISTING_PARALLELISM_SETTING, min(int(original_parallelism), 2 * cores)
        )
        try:
            df = read_fn(folder.uri)
        finally:
            conf.set(_LISTING_PARALLELISM_SETTING, original_parallelism)
    return df.coalesce(estimate_task_count(df, _TEXT_BYTES_PER_TASK))


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    """Yield ``(file name, text)`` for each run of consecutive lines for one file within a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["name"])
        lines = batch["line"]
        grouped_lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], lines)
        texts = pc.binary_join(grouped_lines, pa.scalar("", lines.type))
        yield from zip(runs.values.to_pylist(), texts.to_pylist())
