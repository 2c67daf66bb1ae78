"""Output tables stored as Parquet folders with atomic commits.

Overwriting Parquet in place deletes the old files before the new ones are complete. Here every
write goes to a new folder, and a commit record then lists the folders that make up the table.
"""

import logging
import uuid
from collections.abc import Collection, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from gaugeflow.files import CommitLog, Location, MissingInputError
from gaugeflow.functions.clock import utc_date
from gaugeflow.operators.skew import try_repartition_by_range, prefilter_by_key_hour
from gaugeflow.session import cached, new_shared_folder

log = logging.getLogger(__name__)

BUCKETS_SETTING = "spark.gaugeflow.buckets"
_MAX_BROADCAST_KEYS = 200_000
# Helper columns added by ``gather``. They tell the write that the rows are already partitioned.
_PARTITION_COLUMNS = {"day": "_day", "bucket": "_bucket"}


class StoredTable:
    """A table partitioned by the date of ``time`` and by a hash bucket of ``key``.

    Updates read and rewrite only the affected partitions. The first write fixes the layout, taking
    the bucket count from ``spark.gaugeflow.buckets`` (four per day by default). ``notes`` are small
    metadata values, such as a stream's progress, that are committed together with the rows.

    An instance sees a snapshot of the table from when it was opened, plus its own writes.
    """

    def __init__(
        self, location: Location, time: str | None = None, key: str | None = None
    ) -> None:
        self.location = location
        self._spark = location.spark
        self._commits = CommitLog(location)
        self._state = self._commits.latest()
        requested_layout = (
            time,
            key,
            int(self._spark.conf.get(BUCKETS_SETTING, "4" if time else "1")),
        )
        self._time, self._key, self._buckets = (
            self._state["layout"] if self._state else requested_layout
        )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even if it is empty."""
        return self._state is not None

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"] if self._state else 0

    @property
    def notes(self) -> dict[str, Any]:
        """The latest committed value of each metadata entry."""
        return self._state["notes"] if self._state else {}

    @property
    def partitions(self) -> dict[str, list[str]]:
        """A mapping from each partition to its data folders."""
        return self._state["partitions"] if self._state else {}

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of all or the given partitions. Later writes don't affect the result."""
        if not self.exists:
            raise MissingInputError(f"No table has been stored at {self.location.uri}")
        selected = self.partitions if partitions is None else partitions
        return self._scan(
            folder for name in selected for folder in self.partitions.get(name, [])
        )

    def matching(self, scope: DataFrame) -> DataFrame:
        """Return the stored rows that match a row of ``scope`` on all of its columns.

        A few late-arriving rows can touch nearly every partition, so when ``scope`` is too large to
        broadcast, the stored rows are prefiltered before they are shuffled for the semi join.
        """
        partitions, keys, exceeds_broadcast_limit = self._locate(scope)
        stored_df = self.read(partitions)
        if (
            exceeds_broadcast_limit
            and self._key
            and self._time
            and self._has_instants(scope)
        ):
            days = {name.partition("/")[0] for name in partitions}
            stored_df = prefilter_by_key_hour(
                stored_df, scope, self._key, self._time, len(days)
            )
        return stored_df.join(keys, scope.columns, "left_semi")

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partitions that ``rows`` belong to, at most one per day and bucket."""
        return self._locate(rows)[0]

    def buckets_of(self, rows: DataFrame) -> list[str]:
        """Return the partitions, across all days, that may contain the keys of ``rows``."""
        bucket_rows = rows.select(self._bucket()).distinct().collect()
        suffixes = tuple(f"bucket={bucket}" for (bucket,) in bucket_rows)
        return [name for name in self.partitions if name.endswith(suffixes)]

    def gather(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Repartition ``rows`` so that grouping by ``keys`` and writing share a single shuffle.

        Returns the rows and the columns to group by, including helper columns that the write later
        removes. All rows in a group must share the table's key and time values. If the data is too
        skewed on those values, it is not repartitioned, so that it can be aggregated map-side.
        """
        helper_cols = {
            _PARTITION_COLUMNS[name]: expr for name, expr in self._layout(rows).items()
        }
        range_cols = [*helper_cols, *filter(None, (self._key, self._time))]
        repartitioned_df = try_repartition_by_range(
            rows.withColumns(helper_cols), range_cols
        )
        if repartitioned_df is None:
            return rows, list(keys)
        return repartitioned_df, list(dict.fromkeys([*range_cols, *keys]))

    def replace(
        self, rows: DataFrame, keep_if_empty: bool = False, **notes: Any
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows.

        With ``keep_if_empty``, empty input leaves an existing table unchanged.
        """
        new_folders = self._write(rows)
        if keep_if_empty and not new_folders:
            log.warning(
                "No new rows for %s; what is stored stays in use", self.location.uri
            )
        if new_folders or not (keep_if_empty and self.exists):
            self._commit(rows.schema, new_folders, self.partitions, notes)
        return self._scan(new_folders.values())

    def append(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Append ``rows`` and return the written rows."""
        return self.rewrite([], rows, **notes)

    def rewrite(
        self, partitions: Collection[str], rows: DataFrame, **notes: Any
    ) -> DataFrame:
        """Replace the given partitions with ``rows`` and return the written rows."""
        new_folders = self._write(rows)
        self._commit(rows.schema, new_folders, partitions, notes)
        return self._scan(new_folders.values())

    def upsert(self, rows: DataFrame, scope: DataFrame, **notes: Any) -> None:
        """Replace all stored rows that match a row of ``scope`` on its columns with ``rows``.

        Keys that are in ``scope`` but not in ``rows`` are deleted. The operation is idempotent.
        ``scope`` must contain the columns that the table is partitioned by.
        """
        if not self.partitions:
            self.replace(rows, **notes)
            return
        with cached(scope):
            affected_partitions, keys, _ = self._locate(scope)
            unchanged_df = self.read(affected_partitions).join(
                keys, scope.columns, "left_anti"
            )
            self.rewrite(affected_partitions, rows.unionByName(unchanged_df), **notes)

    def superseded(self) -> list[str]:
        """List the folders that the table no longer references, for a retention job to delete."""
        referenced = {
            folder for folders in self.partitions.values() for folder in folders
        }
        all_folders = self.location.find("rows-*/bucket=*") + self.location.find(
            "rows-*/*/bucket=*"
        )
        return [
            (self.location / folder).uri
            for folder in all_folders
            if folder not in referenced
        ]

    @property
    def _is_partitioned(self) -> bool:
        return bool(self._time or (self._key and self._buckets > 1))

    def _locate(self, keys: DataFrame) -> tuple[list[str], DataFrame, bool]:
        """Return the keys' partitions, the keys with a join hint, and a too-big-to-broadcast flag.

        The hint is based on row count, because consecutive hours compress so well that size on disk
        is a poor guide to the join strategy.
        """
        if not self._is_partitioned:
            return ["bucket=0"], keys, False
        path_parts = [
            F.concat(F.lit(f"{name}="), expr)
            for name, expr in self._layout(keys).items()
        ]
        counts = dict(keys.groupBy(F.concat_ws("/", *path_parts)).count().collect())
        exceeds_limit = sum(counts.values()) > _MAX_BROADCAST_KEYS
        return (
            list(counts),
            keys.hint("merge" if exceeds_limit else "broadcast"),
            exceeds_limit,
        )

    def _has_instants(self, rows: DataFrame) -> bool:
        return rows.schema[self._time].dataType == TimestampType()

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._key), self._buckets) if self._key else F.lit(0)

    def _layout(self, rows: DataFrame) -> dict[str, Column]:
        bucket = self._bucket()
        if not self._time:
            return {"bucket": bucket}
        day = (
            utc_date(self._time)
            if self._has_instants(rows)
            else F.col(self._time).cast("date")
        )
        return {"day": day, "bucket": bucket}

    def _write(self, rows: DataFrame) -> dict[str, str]:
        partition_cols = self._layout(rows)
        output_df = rows.withColumns(partition_cols)
        if _PARTITION_COLUMNS["bucket"] in rows.columns:
            output_df = rows.withColumnsRenamed(
                {_PARTITION_COLUMNS[name]: name for name in partition_cols}
            )
        elif self._is_partitioned:
            # Rebalance to write few files per partition and split any too large for one task.
            output_df = output_df.hint("rebalance", *partition_cols)
        if self._key and self._time:
            # Sorting improves compression and lets readers skip to the series they need.
            output_df = output_df.sortWithinPartitions(
                *partition_cols, self._key, self._time
            )
        folder_name = f"rows-{uuid.uuid4().hex}"
        output_df.write.partitionBy(*partition_cols).parquet(
            (self.location / folder_name).uri
        )
        partitions = (self.location / folder_name).find(
            "/".join(f"{name}=*" for name in partition_cols)
        )
        return {partition: f"{folder_name}/{partition}" for partition in partitions}

    def _commit(
        self,
        schema: StructType,
        new_folders: dict[str, str],
        dropped_partitions: Iterable[str],
        notes: dict[str, Any],
    ) -> None:
        partitions = {
            name: self.partitions[name]
            for name in self.partitions.keys() - dropped_partitions
        }
        for name, folder in new_folders.items():
            partitions[name] = [*partitions.get(name, []), folder]
        record = {
            "schema": StructType(
                [f for f in schema if f.name not in _PARTITION_COLUMNS.values()]
            ).jsonValue(),
            "layout": [self._time, self._key, self._buckets],
            "partitions": dict(sorted(partitions.items())),
            "notes": {**self.notes, **notes},
        }
        self._state = self._commits.add(record, after=self._state)

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._state["schema"])
        if paths := [(self.location / folder).uri for folder in folders]:
            return self._spark.read.schema(schema).parquet(*paths)
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self._spark.range(0).select(*columns)


class Outputs:
    """The output folder for the jobs' tables, models, reports and stream checkpoints.

    Runs with the same ``out_dir`` share state. Without one, a run starts from scratch in a new
    folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark, self.is_reused = spark, bool(out_dir)
        self.folder = (
            Location(spark, str(out_dir))
            if out_dir
            else new_shared_folder(spark, "run")
        )
        log.info("Outputs are kept in %s", self.folder.uri)

    def table(
        self, name: str, time: str | None = None, key: str | None = None
    ) -> StoredTable:
        """Open a table in this folder, whether or not it has been written yet."""
        return StoredTable(self.folder / name, time, key)

    def report(self, name: str, issues_df: DataFrame) -> None:
        """Write a report of issues under ``reports/`` and log its row count if it is not empty."""
        table = self.table(f"reports/{name}")
        stored_df = table.replace(issues_df)
        if table.partitions:
            log.warning(
                "%s: %d, listed in %s", name, stored_df.count(), table.location.uri
            )
