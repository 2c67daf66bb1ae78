"""Hydrological analytics: daily summaries, flow duration, travel times, spills and storms."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.config import (
    DOWNSTREAM_SERIES,
    FLOW_CODE,
    FORECAST_LOCATION,
    SATURATION_HOURS,
    SPILLWAY_FEET,
    UPSTREAM_SERIES,
)
from gaugeflow.functions.clock import add_hours, epoch_hour, hours_between, local_date
from gaugeflow.operators.hourly import BASIN_KEY, BASIN_HOUR_KEY, BASIN_SERIES_KEY
from gaugeflow.operators.network import is_stage_or_flow, add_series_names
from gaugeflow.operators.revisions import current_readings
from gaugeflow.operators.timeseries import explode_hours, hourly_window, assign_run_ids

# Hourly means within this tolerance are treated as equal, since summation order affects rounding.
_TIE_TOLERANCE = 1e-9
# A series whose range is within this tolerance is treated as constant and not correlated.
_CONSTANT_SERIES_TOLERANCE = 1e-6


def compute_daily_summary(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the min, max, mean, peak time and last value of each series per local day."""
    peak = F.min(F.struct((-F.col("value")).alias("depth"), "ts"))
    daily_df = (
        current_readings(readings.filter(is_stage_or_flow()))
        .dropna(subset="value")
        .groupBy("site_id", "code", local_date("ts").alias("local_date"))
        .agg(
            F.count("*").alias("n_readings"),
            F.min("value").alias("min_value"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
            peak["ts"].alias("peak_ts"),
            F.max_by("value", "ts").alias("closing_value"),
        )
    )
    return add_series_names(daily_df, stations).select(
        *BASIN_SERIES_KEY, *daily_df.drop("site_id", "code").columns
    )


def compute_flow_duration(
    readings: DataFrame,
    percents: tuple[int, ...] = (1, 10, 25, 50, 75, 90, 99),
    accuracy: int = 1_000,
) -> DataFrame:
    """Compute approximate flow percentiles per site, with relative rank error ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    by_percent = F.map_from_arrays(F.lit(list(percents)), quantiles)
    return (
        current_readings(readings.filter(F.col("code") == FLOW_CODE))
        .dropna(subset="value")
        .groupBy("site_id")
        .agg(F.count("*").alias("n_readings"), by_percent.alias("flows"))
        .select("*", F.explode("flows").alias("p", "flow"))
        .select("site_id", "p", "n_readings", "flow")
    )


def estimate_travel_times(
    gauge_hours: DataFrame, max_lag: int = 24, min_pairs: int = 24
) -> DataFrame:
    """Find the lag with the highest correlation for each pair of upstream and downstream series.

    A window collects the previous ``max_lag`` hours of upstream values for each row, so all lags
    and routes are scored after a single shuffle and without a self-join.
    """
    recent_upstream = F.collect_list(F.struct("ts", *UPSTREAM_SERIES)).over(
        hourly_window(BASIN_KEY).rangeBetween(-max_lag, 0)
    )
    lagged = gauge_hours.withColumn("recent", recent_upstream).select(
        *BASIN_HOUR_KEY, *DOWNSTREAM_SERIES, F.explode("recent").alias("earlier")
    )
    route_stats = [
        _route_correlation(up, down)
        for up in UPSTREAM_SERIES
        for down in DOWNSTREAM_SERIES
    ]
    route_key = [*BASIN_KEY, "upstream", "downstream"]
    return (
        lagged.groupBy(
            *BASIN_KEY, hours_between("earlier.ts", "ts").cast("int").alias("lag_hours")
        )
        .agg(F.array(*route_stats).alias("routes"))
        .select(*BASIN_KEY, "lag_hours", F.inline("routes"))
        .filter((F.col("n_pairs") >= min_pairs) & F.col("varies"))
        .withColumn(
            "highest", F.max("correlation").over(Window.partitionBy(*route_key))
        )
        .filter(F.col("correlation") >= F.col("highest") - _TIE_TOLERANCE)
        .groupBy(*route_key)
        .agg(F.min(F.struct("lag_hours", "correlation", "n_pairs")).alias("best"))
        .select(*route_key, "best.*")
    )


def _route_correlation(upstream: str, downstream: str) -> Column:
    upstream_value = F.col("earlier")[upstream]
    downstream_value = F.col(downstream)
    x = F.when(downstream_value.isNotNull(), upstream_value)
    y = F.when(upstream_value.isNotNull(), downstream_value)
    # ``corr`` raises an error on a constant series when ANSI mode is on.
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.struct(
        F.lit(upstream).alias("upstream"),
        F.lit(downstream).alias("downstream"),
        correlation.alias("correlation"),
        F.count(x).alias("n_pairs"),
        (
            (F.max(x) - F.min(x) > _CONSTANT_SERIES_TOLERANCE)
            & (F.max(y) - F.min(y) > _CONSTANT_SERIES_TOLERANCE)
        ).alias("varies"),
    )


def find_spill_episodes(
    gauge_hours: DataFrame, level: float = SPILLWAY_FEET
) -> DataFrame:
    """Return one row per period of consecutive hours with a lake at or above spillway ``level``."""
    height = F.col("lake_height")
    latest_ts = F.max("ts").over(Window.partitionBy(*BASIN_KEY))
    spill_hours = gauge_hours.withColumn("newest_ts", latest_ts).filter(
        height >= level - _TIE_TOLERANCE
    )
    return (
        assign_run_ids(spill_hours, BASIN_KEY)
        .withColumn("peak", F.max(height).over(Window.partitionBy(*BASIN_KEY, "run")))
        .groupBy(*BASIN_KEY, "run")
        .agg(
            F.min("ts").alias("start_ts"),
            add_hours(F.max("ts"), 1).alias("end_ts"),
            F.count("*").alias("n_hours"),
            F.max(height).alias("peak_height"),
            F.min(F.when(height >= F.col("peak") - _TIE_TOLERANCE, F.col("ts"))).alias(
                "peak_ts"
            ),
            F.max("outlet_flow").alias("peak_outlet_flow"),
            F.bool_or(F.col("ts") == F.col("newest_ts")).alias("ongoing"),
        )
        .drop("run")
    )


def detect_storms(rain_hours: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Sessionize each basin's wet hours into storms, including each storm's antecedent rainfall."""
    antecedent_window = hourly_window(BASIN_KEY).rangeBetween(-SATURATION_HOURS, -1)
    wet_hours = (
        rain_hours.filter(
            (F.col("series") == FORECAST_LOCATION) & (F.col("value") != 0)
        )
        .withColumn(
            "before", F.coalesce(F.sum("value").over(antecedent_window), F.lit(0.0))
        )
        .filter(F.col("value") > 0)
    )
    return (
        assign_run_ids(wet_hours, BASIN_KEY, max_step=max_gap_hours)
        .groupBy(*BASIN_KEY, "run")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("value").alias("storm_mm"),
            F.min_by("before", "ts").alias("saturation_before"),
        )
        .drop("run")
    )


def add_outlet_response(
    storms: DataFrame, gauge_hours: DataFrame, response_hours: int = 24
) -> DataFrame:
    """Add the outlet flow before each storm and its peak up to ``response_hours`` after it ends."""
    flows = gauge_hours.select(*BASIN_HOUR_KEY, F.col("outlet_flow").alias("value"))
    storm_hours = explode_hours(
        storms, epoch_hour("start_ts") - 1, epoch_hour("last_ts") + response_hours
    )
    elapsed_hours = hours_between("start_ts", "ts")
    response_flow = F.when(elapsed_hours >= 0, F.col("value"))
    is_peak = response_flow >= F.col("peak") - _TIE_TOLERANCE
    return (
        storm_hours.join(flows, list(BASIN_HOUR_KEY), "left")
        .withColumn(
            "peak",
            F.max(response_flow).over(Window.partitionBy(*BASIN_KEY, "start_ts")),
        )
        .groupBy(*storms.columns)
        .agg(
            F.max(F.when(elapsed_hours < 0, F.col("value"))).alias("flow_before"),
            F.max(response_flow).alias("peak_flow"),
            F.min(F.when(is_peak, elapsed_hours)).cast("int").alias("hours_to_peak"),
        )
    )
