"""Updates of the stored feature table reach as far as they must, and no further."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from gaugeflow.plans.features.jobs import feature_table_incremental
from gaugeflow.streaming.readings import stream_hourly_means, stream_rating_check
from tests import odd_network
from tests.compare import assert_same_rows, run_reference_query, rows
from tests.support import (
    FLOW,
    STAGE,
    at,
    run_with_interruptions,
    make_reading,
    write_tables,
)

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("job", [stream_hourly_means, stream_rating_check])
def test_neither_a_new_hour_nor_a_late_reading_rewrites_the_networks_day(
    spark, tmp_path, job
):
    landing, out = tmp_path / "in", tmp_path / "out"
    stations = [(str(basin), basin, "outlet", None) for basin in range(50)]
    empty = ["rain_locations", "rain_readings", "outlook_payloads", "rating_params"]
    write_tables(landing, stations=stations, **dict.fromkeys(empty, ()))

    def rows_written(readings: list[tuple]) -> int:
        before = set(out.rglob("*.parquet"))
        result = job(spark, write_tables(landing, gauge_readings=readings), out)
        assert_same_rows(result, run_reference_query(landing, job.__name__))
        return sum(
            pq.read_metadata(file).num_rows
            for file in set(out.rglob("*.parquet")) - before
        )

    def network(hours: range) -> list[tuple]:
        sensors = [(site, code) for site, *_ in stations for code in (STAGE, FLOW)]
        return [
            make_reading(*sensor, hour, 1.0 + hour)
            for sensor in sensors
            for hour in hours
        ]

    assert rows_written(network(range(20))) >= 3000
    assert rows_written(network(range(20, 21))) <= 6 * len(stations)
    assert rows_written([make_reading("7", STAGE, 3, 9.0, delay=30)]) <= 25


def test_a_daily_update_survives_stops_and_repeats(spark, odd_dir, tmp_path):
    wanted = run_reference_query(odd_dir, "feature_table_incremental")
    resumed = run_with_interruptions(
        feature_table_incremental, spark, odd_dir, tmp_path, step=4
    )
    assert_same_rows(resumed, wanted)
    assert_same_rows(feature_table_incremental(spark, odd_dir, tmp_path), wanted)


def test_rows_that_land_a_week_after_their_fetch_are_applied(spark, tmp_path):
    landing, out = tmp_path / "in", tmp_path / "out"
    tables = odd_network.build_tables()
    feeds = ["gauge_readings", "rain_readings", "outlook_payloads"]
    write_tables(landing, **tables | {name: tables[name][::2] for name in feeds})
    last_fetch = max(row[-1] for row in tables["gauge_readings"])
    a_week_on = (
        *make_reading("010", STAGE, 0, 1.0)[:-1],
        last_fetch + timedelta(weeks=1),
    )
    write_tables(landing, gauge_readings=[a_week_on])
    feature_table_incremental(spark, landing, out)

    write_tables(landing, **{name: tables[name][1::2] for name in feeds})
    updated = feature_table_incremental(spark, landing, out).drop("is_new")
    assert_same_rows(updated, run_reference_query(landing, "hourly_feature_table"))

    stored = set(out.glob("incremental_features/features/*/*/*/*.parquet"))
    feature_table_incremental(spark, landing, out)
    assert set(out.glob("incremental_features/features/*/*/*/*.parquet")) == stored
