"""Jobs that compute summary statistics and detect events for rivers and lakes."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.config import DOWNSTREAM_SERIES, UPSTREAM_SERIES
from gaugeflow.operators import events
from gaugeflow.operators.hourly import aggregate_gauge_hours
from gaugeflow.operators.network import build_network_table
from gaugeflow.plans.series.steps import (
    read_gauge_hours,
    read_named_readings,
    read_rain_hours,
)
from gaugeflow.sources.tables import Inputs


def daily_gauge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, mean, max and last value of each gauge series per local day."""
    inputs = Inputs(spark, data_dir)
    return events.compute_daily_summary(
        inputs.read("gauge_readings"), inputs.read("stations")
    )


def flow_duration_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven approximate percentiles, low flow to flood, over each site's full history."""
    return events.compute_flow_duration(Inputs(spark, data_dir).read("gauge_readings"))


def wave_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the wave travel time in hours from each upstream gauge to each forecast site."""
    gauge_hours = read_gauge_hours(
        Inputs(spark, data_dir), UPSTREAM_SERIES + DOWNSTREAM_SERIES
    )
    return events.estimate_travel_times(gauge_hours)


def lake_spill_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when a lake was full, with the peak level and peak downstream flow."""
    network = build_network_table(read_named_readings(Inputs(spark, data_dir)))
    return events.find_spill_episodes(aggregate_gauge_hours(network))


def storm_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect storms, with the antecedent soil saturation and subsequent peak flow of each."""
    inputs = Inputs(spark, data_dir)
    storms = events.detect_storms(read_rain_hours(inputs))
    return events.add_outlet_response(
        storms, read_gauge_hours(inputs, ("outlet_flow",))
    )
