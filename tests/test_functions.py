"""Tests for column expressions using known values, edge cases and generated input."""

from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeflow.functions import clock, display, hydrology, parsing
from gaugeflow.sources.tables import create_small_df
from tests.compare import as_arrow

RATING = {
    "breakpoint": 3.2,
    "low_a": 22.5,
    "low_b": 2.05,
    "high_a": 35.0,
    "high_b": 2.15,
}
hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply_column_function(spark, column_fn, values, kind="double", **constants):
    df = create_small_df(spark, [(value,) for value in values], f"x {kind}")
    df = df.withColumns({name: F.lit(value) for name, value in constants.items()})
    return as_arrow(df.select(column_fn(F.col("x")))).column(0).to_pylist()


def test_rating_matches_known_flows(spark):
    stages = [2.9575, 3.2, 3.2225, 9.9475, None, 0.0, -1.0]
    flows = [
        207.7678101444146,
        244.19680286549763,
        247.90330185805323,
        2797.3867152358375,
        0,
        0,
        0,
    ]
    assert apply_column_function(
        spark, hydrology.apply_rating, stages, **RATING
    ) == pytest.approx(flows, 1e-12)


def test_rating_edge_cases(spark):
    def compute_flows(stages, missing=0.0, **overrides):
        rating = RATING | overrides
        return apply_column_function(
            spark, lambda x: hydrology.apply_rating(x, missing), stages, **rating
        )

    assert compute_flows([None, -1.0], missing=None) == [None, 0]
    assert compute_flows([4.0], high_a=0.0) == [0]
    assert compute_flows([4.0], breakpoint=0.0, high_b=2.0) == [35 * 16]
    assert compute_flows([1e300]) == [None]


@hypothesis_settings
@given(st.fixed_dictionaries({name: st.floats(0.1, 9) for name in RATING}))
def test_rating_is_continuous_at_the_breakpoint(spark, rating):
    stages = [rating["breakpoint"], rating["breakpoint"] * (1 + 1e-12)]
    at_breakpoint, above_breakpoint = apply_column_function(
        spark, hydrology.apply_rating, stages, **rating
    )
    assert above_breakpoint == pytest.approx(at_breakpoint, rel=1e-9)


def test_headroom_and_seasonal_cycle(spark):
    assert apply_column_function(spark, hydrology.headroom, [910.25, 911.6, None]) == [
        0.75,
        0,
        None,
    ]
    season = apply_column_function(
        spark, hydrology.seasonal_cycle, [91, 365, 366], "int"
    )
    assert season == pytest.approx(
        [0.9999907397361901, 0, 0.017213356155834], abs=1e-12
    )


def test_parse_number_is_strict(spark):
    valid = {" 1.84 ": 1.84, "-.5": -0.5, "+2.": 2, "1E3": 1000}
    invalid = [
        "Ice",
        "NaN",
        "Infinity",
        "",
        "1d",
        "0x1p3",
        "1e999",
        "1 2",
        "1\n",
        "١",
        None,
    ]
    actual = apply_column_function(
        spark, parsing.parse_number, [*valid, *invalid], "string"
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parse_time_requires_seconds_and_utc_offset(spark):
    raw_times = [
        "2025-11-04T18:00:00.500-06:00",
        "2025-11-05T00:00:00.5Z",
        "2025-11-04T18:00:00",
    ]
    raw_times += [
        "2025-11-04T18:00Z",
        "2025-13-01T00:00:00Z",
        "2025-11-04T18:00:00+25:00",
        "now",
    ]
    expected_ts = datetime(2025, 11, 5, 0, 0, 0, 500_000)
    assert (
        apply_column_function(spark, parsing.parse_time, raw_times, "string")
        == [expected_ts] * 2 + [None] * 5
    )


def test_interval_hours_parses_iso_durations(spark):
    cases = {
        "t/PT6H": 6,
        "t/P1D": 24,
        "t/P1DT6H": 30,
        "t/PT0H": None,
        "t/PT90M": None,
        "t": None,
    }
    cases["t/P" + "9" * 30 + "D"] = None
    assert apply_column_function(
        spark, parsing.interval_hours, cases, "string"
    ) == list(cases.values())


@pytest.mark.parametrize(
    "zone", ["America/Chicago", "Australia/Lord_Howe", "Asia/Kathmandu"]
)
def test_timezone_conversions_match_zoneinfo(as_if_large, zone):
    def apply_in_zone(column_fn, values, kind):
        return apply_column_function(
            as_if_large, lambda x: column_fn(x, zone), values, kind
        )

    dst_transitions = [
        date(2025, 3, 9),
        date(2025, 4, 6),
        date(2025, 10, 5),
        date(2025, 11, 2),
    ]
    days = [*dst_transitions, date(1969, 12, 31)]
    local_times = [
        datetime(d.year, d.month, d.day, n // 4, n % 4 * 15)
        for d in days
        for n in range(96)
    ]
    utc_times = [
        ts.replace(tzinfo=ZoneInfo(zone)).astimezone(timezone.utc) for ts in local_times
    ]
    converted = apply_in_zone(clock.normalize_zone, local_times, "timestamp_ntz")
    assert converted == [ts.replace(tzinfo=None) for ts in utc_times]

    formatted = [
        f"{ts.astimezone(ZoneInfo(zone)):%Y-%m-%d %I:%M %p}" for ts in utc_times
    ]
    assert apply_in_zone(clock.local_issue_time, utc_times, "timestamp") == formatted
    assert apply_in_zone(parsing.parse_issue_time, formatted, "string") == converted


@hypothesis_settings
@given(st.lists(st.floats(-1e18, 1e18), min_size=50), st.sampled_from([1, 2]))
def test_format_fixed_point_rounds_exact_binary_value(spark, values, decimals):
    values = [value + 0.0 for value in values] + [n / 200 for n in range(-2_000, 2_000)]
    step = Decimal(10) ** -decimals
    expected = [str(Decimal(value).quantize(step, ROUND_HALF_UP)) for value in values]
    assert (
        apply_column_function(
            spark, lambda x: display.format_fixed_point(x, decimals), values
        )
        == expected
    )


def test_trend_direction_is_up_for_unchanged_level(spark):
    directions = apply_column_function(
        spark, lambda x: display.trend_direction(F.lit(2.0), x), [1, 2, 3, None]
    )
    assert directions == ["down", "up", "up", None]
