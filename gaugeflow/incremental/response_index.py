"""A min/max timestamp index for skipping landed responses with no readings in a time range.

Fetch time can't be used for pruning: a response may repeat weeks of history, and readings from a
sensor with clock skew may not enter the window until days after they landed.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.clock import utc_date
from gaugeflow.incremental.applied_files import LandedTable, file_id, in_files
from gaugeflow.operators.timeseries import get_max_timestamp
from gaugeflow.session import materialize
from gaugeflow.sources.store import StoredTable

_INDEX_KEYS = ["file_id", "fetch_date"]


class ResponseIndex:
    """The event-time range (``first_ts``, ``last_ts``) of each landed file, per fetch date.

    The index is refreshed on construction. New and rewritten files are decoded once, for both the
    index and the current run's result, and index rows for deleted files are dropped. The refresh
    opens no other files. ``decode`` converts responses to entries, preserving their other columns,
    and ``time`` is an entry's event time.
    """

    def __init__(
        self,
        table: StoredTable,
        responses: LandedTable,
        decode: Callable[[DataFrame], DataFrame],
        time: Column,
    ) -> None:
        self._responses = responses.rows
        self._decode = decode
        all_files = responses.files
        self._known = (
            table.read().join(all_files, "file_id", "left_semi")
            if table.exists
            else None
        )
        new_files, new_responses = responses.beyond(table)
        new_responses = _with_index_keys(new_responses)
        self._new_entries = materialize(decode(new_responses))
        fetch_stats = new_responses.groupBy(*_INDEX_KEYS).agg(
            F.count("*").alias("n_responses"), F.max("fetched_at").alias("fetched_at")
        )
        time_ranges = self._new_entries.groupBy(*_INDEX_KEYS).agg(
            F.min(time).alias("first_ts"), F.max(time).alias("last_ts")
        )
        # Keep a row of nulls for empty files, otherwise every run would treat them as new.
        new_index_rows = new_files.join(
            fetch_stats.join(time_ranges, _INDEX_KEYS, "left"), "file_id", "left"
        )
        self.parts = table.replace(self._with_known(new_index_rows)).dropna(
            subset="n_responses"
        )

    @property
    def newest_fetch(self) -> datetime | None:
        """The latest fetch timestamp, or None if there are no responses."""
        return get_max_timestamp(self.parts, "fetched_at")

    def entries(self, start: Column, end: Column) -> DataFrame:
        """Return a superset of the decoded entries between ``start`` and ``end``."""
        if self._known is None:
            return self._new_entries
        indexed_responses = self._responses_in(self._known.filter(overlaps(start, end)))
        return self._new_entries.unionByName(
            self._decode(_with_index_keys(indexed_responses))
        )

    def _with_known(self, index_rows: DataFrame) -> DataFrame:
        return (
            index_rows if self._known is None else index_rows.unionByName(self._known)
        )

    def _responses_in(self, index_rows: DataFrame) -> DataFrame:
        """Filter responses by file and fetch date, so others are pruned before being parsed."""
        file_ids, fetch_dates = index_rows.agg(*map(F.collect_set, _INDEX_KEYS)).first()
        return self._responses.filter(
            in_files(file_ids) & utc_date("fetched_at").isin(fetch_dates)
        )


def overlaps(start: Column, end: Column) -> Column:
    """Return whether an index row's time range overlaps ``start`` to ``end``, inclusive."""
    return ((F.col("first_ts") <= end) & (F.col("last_ts") >= start)).eqNullSafe(True)


def _with_index_keys(responses: DataFrame) -> DataFrame:
    return responses.withColumns(
        {"file_id": file_id(), "fetch_date": utc_date("fetched_at")}
    )
