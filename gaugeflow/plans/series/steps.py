"""Readers for the archived time series that most jobs use as input."""

from pyspark.sql import DataFrame

from gaugeflow.functions.clock import epoch_hour
from gaugeflow.operators.hourly import (
    pivot_rain_archive,
    build_basin_hours,
    aggregate_gauge_hours,
    aggregate_rain_hours,
)
from gaugeflow.operators.network import (
    ingest_precip_forecast,
    add_series_names,
    build_network_table,
)
from gaugeflow.operators.revisions import clean_readings
from gaugeflow.operators.skew import estimate_bounded_task_count
from gaugeflow.sources.tables import Inputs


def read_named_readings(inputs: Inputs) -> DataFrame:
    """Read the listed stations' archived stage and flow readings, without deduplication."""
    return add_series_names(
        clean_readings(inputs.read("gauge_readings")), inputs.read("stations")
    )


def estimate_archive_sort_tasks(inputs: Inputs) -> int | None:
    """Estimate the task count for sorting the gauge archive.

    Returns None if a single site-hour is too large for one task.
    """
    return estimate_bounded_task_count(
        inputs.read("gauge_readings"), ["site_id", epoch_hour("ts")]
    )


def read_gauge_hours(inputs: Inputs, series: tuple[str, ...]) -> DataFrame:
    """Return the hourly means of the given gauge series, with one column per series."""
    readings = read_named_readings(inputs)
    return aggregate_gauge_hours(
        build_network_table(readings.filter(readings.series.isin(*series))), series
    )


def read_rain_hours(inputs: Inputs) -> DataFrame:
    """Aggregate the rain archive to hourly totals in UTC."""
    return aggregate_rain_hours(
        inputs.read("rain_readings"), inputs.read("rain_locations")
    )


def read_basin_hours(inputs: Inputs, convert_zones: bool = False) -> DataFrame:
    """Combine gauges, observed and forecast rain by basin hour. Only observed rain is optional."""
    rain = inputs.read_optional("rain_readings")
    locations = inputs.read_optional("rain_locations")
    return build_basin_hours(
        build_network_table(
            read_named_readings(inputs), sorts=estimate_archive_sort_tasks(inputs)
        ),
        pivot_rain_archive(rain, locations, convert_zones),
        ingest_precip_forecast(inputs.read("outlook_payloads")),
    )
