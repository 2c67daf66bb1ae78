"""Check spike screening and drift metrics against NumPy references."""

import numpy as np
import pytest

from gaugeflow.models.forests import ForestSettings, TrainingSet, screen_labels
from gaugeflow.operators.drift import compute_input_drift
from gaugeflow.operators.spikes import screen_spikes, with_percentiles
from gaugeflow.plans.monitoring.jobs import gauge_spike_screening
from gaugeflow.sources.store import Outputs
from gaugeflow.sources.tables import create_small_df
from tests.compare import rows
from tests.support import STAGE, at, naive_at, physical_plan, make_reading, write_tables

pytestmark = pytest.mark.side_by_side

SERIES_SCHEMA = "key int, ts timestamp, value double"
BASELINE_VALUES = [300.0, 301.0, 302.0, 301.0] * 30


def series(spark, *value_lists: list):
    records = [
        (key, at(n), value)
        for key, values in enumerate(value_lists)
        for n, value in enumerate(values)
    ]
    return create_small_df(spark, records, SERIES_SCHEMA)


def test_percentiles_match_numpy(as_if_large):
    rng = np.random.default_rng(0)
    percents = (0, 5, 33, 50, 95, 100)
    samples = [
        rng.normal(size=n).round(1).tolist() for n in (1, 2, 3, 20, 21, 101, 500)
    ]
    hourly_df = series(
        as_if_large, *([None, *sample, None] for sample in samples), [None]
    )
    actual = with_percentiles(hourly_df, ["key"], "value", percents)
    assert physical_plan(actual).count("Exchange") == 1
    *actual, all_null_row = rows(actual.drop("ts", "value").distinct())
    for (_, *values), sample in zip(actual, samples, strict=True):
        assert values == pytest.approx(np.percentile(sample, percents), abs=1e-12)
    assert all_null_row[1:] == (None,) * len(percents)


def test_spike_requires_deviation_from_two_non_null_neighbours(spark):
    anomalies = [
        [9000],
        [-9000],
        [9000, 9000],
        [9000, 301, 9000],
        [None, 9000],
        [3000, 9000, 8000],
    ]
    hourly_df = series(
        spark,
        *(BASELINE_VALUES + anomaly + BASELINE_VALUES for anomaly in anomalies),
        [9000, *BASELINE_VALUES, 9000],
    )
    changed_df = screen_spikes(hourly_df, ["key"]).filter(
        "is_spike OR NOT value <=> screened_value"
    )
    assert rows(changed_df.select("key", "ts", "screened_value")) == [
        (0, naive_at(120), 300.5),
        (1, naive_at(120), 300.5),
        (3, naive_at(120), 301.0),
        (3, naive_at(122), 300.5),
    ]


def test_screening_preserves_labels_at_series_end_or_next_to_gap(spark):
    series_tails = [
        {0: 300, 1: 300, 2: 5000, 3: 4000, 4: 600},
        {0: 300, 1: 300, 2: 300, 3: 5000},
        {0: 300, 100: 5000, 200: 300},
        {0: 300, 1: 2000, 2: 300},
        {0: 300, 1: 5000, 2: 300},
    ]
    baseline = dict(enumerate(BASELINE_VALUES, -len(BASELINE_VALUES)))
    records = [
        (n, at(h), v)
        for n, tail in enumerate(series_tails)
        for h, v in (baseline | tail).items()
    ]
    labels_df = create_small_df(
        spark, records, "basin_id long, label_ts timestamp, label double"
    )
    summary = TrainingSet(
        {}, len(records), 300, 5000, 330, usual_range=200, feature_means={}
    )
    changed_df = screen_labels(labels_df, summary, ForestSettings()).filter(
        "learnt_as != label"
    )
    assert rows(changed_df) == [(4, naive_at(1), 5000, 300)]


def test_only_basins_with_wide_label_range_are_screened_for_spikes(spark):
    # Synthetic labels: one spike in basin 3, and one among the rows with a null basin_id.
    labels_df = spark.range(5_000).selectExpr(
        "nullif(id DIV 100, 7) AS basin_id",
        "timestamp_seconds(id % 100 * 3600) AS ts",
        "IF(id IN (350, 750), 9000D, 300D) AS label",
    )
    summary = TrainingSet({}, 5_000, 300, 9000, 303, usual_range=200, feature_means={})
    screened_df = screen_labels(labels_df, summary, ForestSettings())
    assert [row.learnt_as for row in screened_df.collect()] == [300] * 5_000

    def count_shuffle_records(plan) -> int:
        if plan.nodeName() == "Exchange":
            return plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName().endswith("QueryStage"):
            return count_shuffle_records(plan.plan())
        return sum(
            count_shuffle_records(plan.children().apply(n))
            for n in range(plan.children().size())
        )

    assert (
        count_shuffle_records(
            screened_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        == 200
    )


def test_spike_report_includes_raw_and_screened_values(spark, tmp_path):
    readings = [
        make_reading("1", STAGE, n, value)
        for n, value in enumerate([*BASELINE_VALUES, 0.0, *BASELINE_VALUES])
    ]
    data_dir = write_tables(
        tmp_path, stations=[("1", 7, "lake", None)], gauge_readings=readings
    )
    assert gauge_spike_screening(spark, data_dir, tmp_path).count() == len(readings)
    report_df = Outputs(spark, tmp_path).table("reports/gauge_spikes").read()
    assert rows(report_df) == [(7, "lake_height", naive_at(120), 0.0, 300.5)]


def test_drift_matches_brute_force_ecdf_comparison(as_if_large):
    rng = np.random.default_rng(0)
    values_by_day = {
        day: rng.integers(day // 2, 9 + day, 200) + rng.integers(0, 4, 200) * 0.7e-7
        for day in (0, 1, 2, 3, 7, 8, 20)
    }
    records = [
        (1, at(24 * day + n / 9), v)
        for day in values_by_day
        for n, v in enumerate(values_by_day[day])
    ]
    records += [(1, at(24 * day), None) for day in (2, 2, 4)]
    drift_df = compute_input_drift(
        create_small_df(as_if_large, records, "key int, ts timestamp, x double"), ["x"]
    )

    for actual, day in zip(rows(drift_df), sorted([*values_by_day, 4]), strict=True):
        current = values_by_day.get(day, np.empty(0))
        baseline = np.concatenate(
            [values_by_day.get(day - lag, []) for lag in range(1, 6)]
        )
        counts = len(current), {2: 2, 4: 1}.get(day, 0), len(baseline)
        assert actual[:5] == (at(24 * day).date(), "x", *counts)
        expected_metrics = (None,) * 3
        if len(current) and len(baseline):
            thresholds = np.append(current, baseline) + 1e-7
            ecdf_diffs = [
                np.mean(current <= x) - np.mean(baseline <= x) for x in thresholds
            ]
            out_of_range = np.sum(baseline.min() - current > 1e-7), np.sum(
                current - baseline.max() > 1e-7
            )
            expected_metrics = *out_of_range, pytest.approx(
                np.abs(ecdf_diffs).max(), abs=1e-12
            )
        assert actual[5:] == expected_metrics
