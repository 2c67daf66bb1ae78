"""Build rain forecast vintages, sum expected rainfall and verify forecasts against observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import EXPECTED_RAIN, FORECAST_LOCATION
from gaugeflow.functions.clock import (
    SECONDS_PER_DAY,
    add_hours,
    epoch_hour,
    hour_start,
    seconds_between,
)
from gaugeflow.operators.revisions import keep_latest
from gaugeflow.operators.skew import join_lookup_table
from gaugeflow.operators.timeseries import explode_hours
from gaugeflow.session import materialize
from gaugeflow.sources.weather import outlook_entries

_INTERVAL_KEY = ("basin_id", "fetched_at", "start_ts")


def build_forecast_vintages(payloads: DataFrame) -> DataFrame:
    """Return one row per forecast vintage and interval, with its exclusive end and lead time."""
    entries = outlook_entries(payloads).dropna(subset=["ts", "hours"]).drop("readable")
    intervals = keep_latest(
        entries.withColumnRenamed("ts", "start_ts"),
        _INTERVAL_KEY,
        ["payload_id", "position"],
    )
    return intervals.select(
        *_INTERVAL_KEY,
        add_hours("start_ts", F.col("hours")).alias("end_ts"),
        F.floor(seconds_between("fetched_at", "start_ts")).alias("lead_seconds"),
        EXPECTED_RAIN,
    )


def sum_expected_rain(
    vintages: DataFrame, horizons: tuple[int, ...] = (6, 24, 72)
) -> DataFrame:
    """Sum the expected rain in each basin's latest forecast over each horizon, given in hours.

    An interval that only partly overlaps a horizon is prorated.
    """
    issue_hour = hour_start("fetched_at")

    def sum_over_horizon(hours: int) -> Column:
        overlap_end = F.least("end_ts", add_hours(issue_hour, hours))
        overlap_seconds = seconds_between(
            F.greatest("start_ts", issue_hour), overlap_end
        )
        fraction = F.when(
            overlap_seconds > 0, overlap_seconds / seconds_between("start_ts", "end_ts")
        )
        return F.coalesce(F.sum(F.col(EXPECTED_RAIN) * fraction), F.lit(0.0))

    totals = [sum_over_horizon(hours).alias(f"next_{hours}h_mm") for hours in horizons]
    vintage_totals = vintages.groupBy("basin_id", "fetched_at").agg(*totals)
    return keep_latest(vintage_totals, ["basin_id"], ["fetched_at"])


def verify_rain_forecasts(vintages: DataFrame, rain_hours: DataFrame) -> DataFrame:
    """Compare forecast and observed rainfall per basin and lead time in days.

    An interval is included only if every one of its hours has an observation.
    """
    observed_df = materialize(
        rain_hours.filter(
            (F.col("series") == FORECAST_LOCATION) & (F.col("n_readings") > 0)
        ).select("basin_id", "ts", "value")
    )
    last_observed_df = observed_df.groupBy("basin_id").agg(
        epoch_hour(F.max("ts")).alias("last_observed")
    )

    def ceil_epoch_hour(ts: str) -> Column:
        return epoch_hour(ts) + (F.col(ts) > hour_start(ts)).cast("long")

    first_hour = ceil_epoch_hour("start_ts")
    last_hour = ceil_epoch_hour("end_ts") - 1
    forecasts_df = vintages.filter(
        F.col(EXPECTED_RAIN).isNotNull() & (F.col("lead_seconds") >= 0)
    )
    verifiable_df = join_lookup_table(
        forecasts_df, last_observed_df, ["basin_id"]
    ).filter(last_hour <= F.col("last_observed"))
    intervals = (
        explode_hours(verifiable_df, first_hour, last_hour)
        .join(observed_df.hint("merge"), ["basin_id", "ts"])
        .groupBy(*vintages.columns)
        .agg(F.sum("value").alias("fallen"), F.count("*").alias("n_hours"))
        .filter(F.col("n_hours") == last_hour - first_hour + 1)
    )

    forecast_mm = F.col(EXPECTED_RAIN)
    observed_mm = F.col("fallen")
    lead_days = F.floor(F.col("lead_seconds") / SECONDS_PER_DAY).cast("int")
    return intervals.groupBy("basin_id", lead_days.alias("lead_days")).agg(
        F.count("*").alias("n_intervals"),
        F.sum(forecast_mm).alias("forecast_mm"),
        F.sum(observed_mm).alias("observed_mm"),
        F.avg(F.abs(forecast_mm - observed_mm)).alias("mae_mm"),
        F.count_if((forecast_mm > 0) & (observed_mm > 0)).alias("n_hits"),
        F.count_if((forecast_mm <= 0) & (observed_mm > 0)).alias("n_misses"),
        F.count_if((forecast_mm > 0) & (observed_mm <= 0)).alias("n_false_alarms"),
    )
