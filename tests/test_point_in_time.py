"""Each run's features match a full rebuild from only the rows fetched before that run."""

import random
from datetime import timedelta

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gaugeflow.config import FEATURES, TARGETS
from gaugeflow.crosscheck import duckdb_sql
from gaugeflow.operators.bitemporal import max_known_as_of
from gaugeflow.operators.point_in_time import build_hourly_facts
from gaugeflow.plans.features.jobs import point_in_time_features
from gaugeflow.sources.tables import Inputs, create_small_df
from tests import odd_network
from tests.compare import assert_same_rows, to_sorted_pandas, rows
from tests.support import (
    FLOW,
    STAGE,
    at,
    naive_at,
    physical_plan,
    make_reading,
    write_tables,
)

pytestmark = pytest.mark.side_by_side


def rebuild_reference_as_of(data_dir: str, run_ts: object) -> pd.DataFrame:
    with duckdb.connect(config={"threads": 1}) as db:
        db.execute("SET TimeZone = 'UTC'")
        for name in odd_network.build_tables():
            table = db.read_parquet(f"{data_dir}/{name}.parquet/*.parquet")
            as_of_filter = (
                f"fetched_at < '{run_ts}'" if name.endswith("_readings") else "true"
            )
            table.filter(as_of_filter).create_view(name)
        return to_sorted_pandas(
            db.sql(duckdb_sql("hourly_feature_table")).to_arrow_table()
        )


def test_late_revised_and_retracted_readings_match_per_run_rebuild(
    as_if_large, tmp_path
):
    rng = random.Random(5)
    fetch_hours = [5 * n + 0.5 * (n % 2) for n in range(22)]

    def make_revisions(hour: float) -> list[tuple]:
        candidates = [fetch for fetch in fetch_hours if fetch > hour - 2][
            : rng.choice([1, 2, 2, 9])
        ]
        values = [None, None, float("nan"), 1.5, 2.25, 3.0, 909.0, 912.5]
        return [
            (rng.choice(values), at(rng.choice(candidates)))
            for _ in range(rng.randrange(4))
        ]

    sensors = [
        ("010", STAGE),
        ("011", FLOW),
        ("012", FLOW),
        ("013", STAGE),
        ("014", STAGE),
    ]
    sensors += [("015", FLOW), ("033", STAGE), ("034", STAGE), ("033", "00010")]
    gauge_rows = [
        (*sensor, at(half_hour / 2), value, None, fetched_at)
        for sensor in sensors
        for half_hour in range(0, 200, 23 if sensor[0] > "03" else 1)
        for value, fetched_at in make_revisions(half_hour / 2)
    ]
    rain_rows = [
        (p, naive_at(h), *rev)
        for p in range(10, 14)
        for h in range(-9, 99)
        for rev in make_revisions(h)
    ]
    tables = odd_network.build_tables() | {
        "gauge_readings": gauge_rows,
        "rain_readings": rain_rows,
    }
    data_dir = write_tables(tmp_path, **tables | {"outlook_payloads": []})

    final_pdf = rebuild_reference_as_of(data_dir, at(999)).set_index(["basin_id", "ts"])
    expected = []
    for fetch in fetch_hours:
        run_ts = naive_at(int(fetch)) + timedelta(hours=1)
        active_basins = {int(row[0][1]) for row in gauge_rows if row[-1] == at(fetch)}
        latest_pdf = (
            rebuild_reference_as_of(data_dir, run_ts).groupby("basin_id").tail(1)
        )
        for row in latest_pdf[latest_pdf["basin_id"].isin(active_basins)].to_dict(
            "records"
        ):
            key, changed = (row["basin_id"], row["ts"]), None
            if key in final_pdf.index:
                final_values = {
                    n: pytest.approx(final_pdf.loc[key, n], abs=1e-6, nan_ok=True)
                    for n in FEATURES
                }
                changed = sorted(
                    name for name in FEATURES if row[name] != final_values[name]
                )
            expected.append(row | {"run_ts": run_ts, "changed_features": changed})
    columns = ["basin_id", "run_ts", "ts", *FEATURES, *TARGETS, "changed_features"]
    assert_same_rows(
        point_in_time_features(as_if_large, data_dir), pd.DataFrame(expected)[columns]
    )


def test_retraction_rolls_back_latest_hour_without_rounding_residue(spark, tmp_path):
    readings = [
        make_reading("013", STAGE, 0, 1e15),
        make_reading("013", STAGE, 0.25, 0.1),
        make_reading("013", STAGE, 1, 2.0, delay=1),
        make_reading("013", STAGE, 0, None, delay=9000),
        make_reading("013", STAGE, 1, None, delay=8999),
        make_reading("013", "00010", 50, 7.0),
    ]
    tables = odd_network.build_tables() | {
        "gauge_readings": readings,
        "rain_readings": [],
    }
    features_df = point_in_time_features(spark, write_tables(tmp_path, **tables))
    assert rows(
        features_df.select("run_ts", "ts", "bridge_height", "changed_features")
    ) == [
        (naive_at(1), naive_at(0), (1e15 + 0.1) / 2, ["bridge_height"]),
        (naive_at(3), naive_at(1), 2.0, None),
        (naive_at(51), naive_at(1), 2.0, None),
        (naive_at(9001), naive_at(0), 0.1, []),
    ]


def test_max_known_as_of_matches_brute_force(as_if_large):
    rng = random.Random(1)
    facts = [
        (
            rng.randrange(3),
            known_from,
            rng.choice([None, *[known_from + rng.randint(1, 90)] * 30]),
            value,
        )
        for value in range(200)
        for known_from in [rng.randrange(-150, 150)]
    ]
    runs = [(key, run) for key in range(4) for run in range(-160, 260)]
    actual_df = max_known_as_of(
        create_small_df(
            as_if_large, facts, "key int, known_from long, known_until long, value int"
        ),
        create_small_df(as_if_large, runs, "key int, run long"),
        ["key"],
        {"greatest": F.col("value")},
    )

    def get_known_values(key: int, run: int) -> list[int]:
        return [
            v
            for k, start, end, v in facts
            if k == key and start <= run and (end is None or run < end)
        ]

    assert rows(actual_df) == [
        (*run, max(get_known_values(*run), default=None)) for run in runs
    ]


def test_refetched_high_frequency_readings_yield_one_hourly_fact(spark, tmp_path):
    times = [n / 500 for n in range(500)]
    readings = [
        make_reading("013", STAGE, t, 2.0, fetch - t)
        for t in times
        for fetch in (1.5, 7.5)
    ]
    tables = odd_network.build_tables() | {
        "gauge_readings": readings,
        "rain_readings": [],
    }
    inputs = Inputs(spark, write_tables(tmp_path, **tables))
    table_names = "gauge_readings", "stations", "rain_readings", "rain_locations"
    facts_df = build_hourly_facts(*map(inputs.read, table_names))
    assert rows(facts_df.select("known_until", "total", "n")) == [(None, 1000.0, 500)]


def test_build_hourly_facts_uses_single_shuffle(spark, odd_dir):
    table_names = "gauge_readings", "stations", "rain_readings", "rain_locations"
    plan = physical_plan(
        build_hourly_facts(*map(Inputs(spark, odd_dir).read, table_names))
    )
    assert plan.count(" Exchange ") == 1
