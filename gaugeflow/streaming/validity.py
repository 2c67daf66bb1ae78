"""Stateful processing that tracks each basin's forecast through issue, expiry and renewal.

In this module, timestamps are epoch microseconds and hours are epoch hours.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

from gaugeflow.config import HORIZON_HOURS
from gaugeflow.functions.clock import MICROS_PER_HOUR

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows with ``is_clock`` set are heartbeats: they have no basin and only carry the latest fetch time.
ARRIVAL_SCHEMA = "is_clock boolean, basin_id bigint, hour bigint, fetched bigint"
STATE_SCHEMA = "hour bigint, issued bigint, expired boolean"
CHANGE_SCHEMA = f"is_clock boolean, basin_id bigint, {STATE_SCHEMA}, renewed bigint"

_MICROS_PER_MILLI = 1_000


class _ForecastState(NamedTuple):
    hour: int
    issued: int
    expired: bool = False

    @property
    def valid_until(self) -> int:
        return (self.hour + HORIZON_HOURS) * MICROS_PER_HOUR


def first_arrivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition to the earliest fetch per basin and hour, plus one heartbeat row.

    Spark does no partial aggregation before a stateful function, so all rows of a high-frequency
    sensor would otherwise be shuffled to one task. Rows without a basin only contribute to the
    heartbeat, which holds the partition's latest fetch time.
    """
    aggregates, max_fetch_times = [], []
    for batch in batches:
        max_fetch_times.append(pc.max(batch["fetched"]).as_py())
        combined = pa.concat_tables(
            [*aggregates, pa.table(batch.drop_null())], promote_options="default"
        )
        grouped = combined.group_by(["basin_id", "hour"], use_threads=False)
        aggregates = [
            grouped.aggregate([("fetched", "min")]).rename_columns(
                {"fetched_min": "fetched"}
            )
        ]
    for table in aggregates:
        yield from table.add_column(
            0, "is_clock", pa.repeat(False, len(table))
        ).to_batches()
        yield pa.record_batch(
            [[True], [0], [0], [max(max_fetch_times)]],
            ["is_clock", *table.column_names],
        )


def follow_basin(
    key: tuple[bool, int], frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield the basin's current forecast and any earlier forecasts whose log entry has changed.

    Called when new rows arrive, and on state timeout once the watermark passes the forecast's expiry.
    """
    arrivals = {
        arrival
        for frame in ([] if state.hasTimedOut else frames)
        for arrival in zip(frame["fetched"].tolist(), frame["hour"].tolist())
    }
    if key[0]:
        changes = [(_ForecastState(0, max(arrivals)[0]), None)]
    else:
        changes = _advance_state(sorted(arrivals), state)
    rows = [(*key, *forecast, renewed_at) for forecast, renewed_at in changes]
    columns = ["is_clock", "basin_id", *_ForecastState._fields, "renewed"]
    yield pd.DataFrame(rows, columns=columns, dtype=object)


def _advance_state(
    arrivals: list[tuple[int, int]], state: GroupState
) -> list[tuple[_ForecastState, int | None]]:
    current = (
        _ForecastState(*state.get)
        if state.exists
        else _ForecastState(*arrivals[0][::-1])
    )
    changes = []
    for fetched_at, hour in arrivals:
        if hour <= current.hour:
            continue
        # A forecast superseded within the same fetch counts as never issued, even if already logged.
        has_expired = fetched_at > max(current.issued, current.valid_until)
        if has_expired or current.expired:
            changes.append((current._replace(expired=has_expired), fetched_at))
        current = _ForecastState(hour, max(fetched_at, current.issued))

    valid_until_ms = current.valid_until // _MICROS_PER_MILLI
    current = current._replace(expired=valid_until_ms < state.getCurrentWatermarkMs())
    state.update(tuple(current))
    if not current.expired:
        state.setTimeoutTimestamp(max(valid_until_ms, 1))
    return [*changes, (current, None)]
