"""Jobs that monitor source and sensor data quality."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import quality
from gaugeflow.operators.drift import compute_input_drift
from gaugeflow.operators.hourly import BASIN_SERIES_KEY
from gaugeflow.operators.spikes import screen_spikes
from gaugeflow.plans.features.steps import build_operational_features
from gaugeflow.plans.series.jobs import gauge_hourly_means
from gaugeflow.sources.store import Outputs
from gaugeflow.sources.tables import Inputs


def gauge_payload_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid gauge responses and points, recording the rejection reason."""
    inputs = Inputs(spark, data_dir)
    rejected = quality.find_rejected_gauge_data(
        inputs.read("gauge_payloads"), inputs.read("stations")
    )
    return Outputs(spark, out_dir).table("gauge_quarantine").replace(rejected)


def source_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each expected source's latest response as ok, empty, malformed or missing."""
    inputs = Inputs(spark, data_dir)
    stations = inputs.read("stations")
    expected_sources = {
        "gauge": stations.select("site_id"),
        "rain": inputs.read("rain_locations").select("location_id"),
        "outlook": stations.select("basin_id").distinct(),
    }
    statuses = [
        quality.classify_latest_responses(
            sources, inputs.read_optional(f"{kind}_payloads"), kind
        )
        for kind, sources in expected_sources.items()
    ]
    return reduce(DataFrame.union, statuses)


def gauge_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive missing hours per gauge series, with the values before and after."""
    return quality.find_outages(gauge_hourly_means(spark, data_dir))


def gauge_spike_screening(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the hourly gauge series with one-hour spikes smoothed out, and report the spikes."""
    outputs = Outputs(spark, out_dir)
    screened = screen_spikes(
        gauge_hourly_means(spark, data_dir).drop("n_readings"), BASIN_SERIES_KEY
    )
    stored = outputs.table("screened_series", time="ts", key="basin_id").replace(
        screened
    )
    outputs.report("gauge_spikes", stored.filter("is_spike").drop("is_spike"))
    return stored


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily drift of model inputs and targets against the preceding five days."""
    return compute_input_drift(build_operational_features(Inputs(spark, data_dir)))


def station_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage, invalid values, longest gap and longest flatline for each listed sensor."""
    inputs = Inputs(spark, data_dir)
    return quality.compute_sensor_health(
        inputs.read("gauge_readings"), inputs.read("stations")
    )


def late_and_revised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sensor's latency and revisions, including what a five-day refetch would miss."""
    return quality.compute_delivery_profile(
        Inputs(spark, data_dir).read("gauge_readings")
    )


def network_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily distinct counts of sites and readings across the network."""
    return quality.estimate_daily_coverage(
        Inputs(spark, data_dir).read("gauge_readings")
    )
