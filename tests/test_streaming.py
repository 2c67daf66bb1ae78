"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import json
import math
import random
from collections.abc import Iterable
from datetime import date

import pytest
from gaugeflow.models.forests import ForestSettings
from gaugeflow.sources.store import Outputs
from gaugeflow.streaming.readings import (
    stream_closed_hours,
    stream_gauge_ingest,
    stream_silent_stations,
)
from gaugeflow.streaming.runner import TriggerConfig
from tests import odd_network
from tests.compare import assert_same_rows, run_reference_query, rows
from tests.support import (
    FLOW,
    STAGE,
    naive_at,
    run_with_interruptions,
    make_reading,
    write_tables,
)

pytestmark = pytest.mark.side_by_side

SMALL_FOREST = ForestSettings(trees=5, max_depth=4)


def split_into_batches(
    streamed_tables: list[str], n_batches: int
) -> list[dict[str, list[tuple]]]:
    """Shuffle the streamed ``odd_network`` tables into batches; static tables go in the first."""
    tables = odd_network.build_tables()
    for name in streamed_tables:
        random.Random(3).shuffle(tables[name])
    batches = [
        {name: tables[name][i::n_batches] for name in streamed_tables}
        for i in range(n_batches)
    ]
    return [tables | batches[0], *batches[1:]]


def test_closed_hours_are_appended_exactly_once_and_immutable(spark, tmp_path):
    landing_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    readings = sorted(
        odd_network.build_tables()["gauge_readings"], key=lambda row: row[-1]
    )
    batch_size = len(readings) // 3 + 1
    previous_rows = []
    for start in range(0, len(readings), batch_size):
        write_tables(landing_dir, gauge_readings=readings[start : start + batch_size])
        closed_df = run_with_interruptions(
            stream_closed_hours, spark, landing_dir, output_dir
        )
        assert_same_rows(
            closed_df, run_reference_query(landing_dir, "stream_closed_hours")
        )
        assert set(previous_rows) < set(rows(closed_df))
        previous_rows = rows(closed_df)


def test_hour_stays_open_at_watermark_boundary(spark, tmp_path):
    def ingest_and_get_closed_hours(*readings: tuple) -> list[tuple]:
        landing_dir = write_tables(tmp_path / "in", gauge_readings=readings)
        return rows(stream_closed_hours(spark, landing_dir, tmp_path / "out"))

    assert ingest_and_get_closed_hours(make_reading("1", STAGE, 0, 1.0, delay=3)) == []
    same_fetch = make_reading("1", STAGE, 0, 2.0, delay=3)
    too_late = make_reading("1", STAGE, 0.5, 9.0, 2.51)
    assert ingest_and_get_closed_hours(same_fetch, too_late) == [
        ("1", STAGE, naive_at(0), 2.0, 1)
    ]
    assert ingest_and_get_closed_hours(make_reading("1", STAGE, 0.25, 9.0)) == [
        ("1", STAGE, naive_at(0), 2.0, 1)
    ]
    missed_df = (
        Outputs(spark, tmp_path / "out").table("reports/missed_closed_hours").read()
    )
    assert rows(missed_df) == [("1", STAGE, naive_at(0.25), 9.0, naive_at(0.75))]


def test_closed_hours_are_compacted(spark, tmp_path):
    landing_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for hour in range(22):
        write_tables(landing_dir, gauge_readings=[make_reading("1", STAGE, hour, 1.0)])
    assert (
        stream_closed_hours(
            spark, landing_dir, output_dir, TriggerConfig(files_per_batch=1)
        ).count()
        == 19
    )
    (fragments,) = (
        Outputs(spark, output_dir).table("closed_hours/means").partitions.values()
    )
    assert len(fragments) == 3


def test_readings_from_other_sites_trigger_silent_station_timeout(spark, tmp_path):
    landing_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_tables(landing_dir, stations=[("1", 1, "lake", None)])

    def is_silent_after(reading: tuple) -> bool:
        write_tables(landing_dir, gauge_readings=[reading])
        return stream_silent_stations(spark, landing_dir, output_dir).first().silent

    assert not is_silent_after(make_reading("1", STAGE, 0, None))
    assert not is_silent_after(make_reading("2", "00010", 120, 1.0, delay=0))
    assert is_silent_after(make_reading("2", "00010", 120, 1.0, delay=0.001))


def test_malformed_responses_are_quarantined(spark, odd_dir, tmp_path):
    stream_gauge_ingest(spark, odd_dir, tmp_path)
    quarantined_df = Outputs(spark, tmp_path).table("unreadable_responses").read()
    assert [row[0] for row in rows(quarantined_df)] == [7, 8, 11, 12, 13, 15]


def make_basin_readings(
    hours: Iterable[int], headwater_until: float = math.inf
) -> list[tuple]:
    """Return readings for every sensor required by the bridge and outlet models."""
    last_hour_by_sensor = {("010", STAGE): headwater_until}
    last_hour_by_sensor |= dict.fromkeys(
        [("011", FLOW), ("013", STAGE), ("015", FLOW)], math.inf
    )
    return [
        make_reading(*sensor, hour, 1.0 + hour % 12)
        for hour in hours
        for sensor, last_hour in last_hour_by_sensor.items()
        if hour <= last_hour
    ]
