"""Jobs that resample the archives to an hourly grid and derive series from it."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.config import LAG_HOURS
from gaugeflow.operators.hourly import (
    BASIN_SERIES_KEY,
    build_basin_grid,
    build_gauge_grid,
    build_rain_grid,
    compute_saturation,
)
from gaugeflow.operators.skew import estimate_task_count
from gaugeflow.operators.timeseries import (
    fill_with_provenance,
    first_difference,
    lag_features,
)
from gaugeflow.plans.series.steps import (
    estimate_archive_sort_tasks,
    read_basin_hours,
    read_named_readings,
    read_rain_hours,
)
from gaugeflow.sources.tables import Inputs


def gauge_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each gauge series to hourly means over its basin's time range, null if missing."""
    inputs = Inputs(spark, data_dir)
    num_tasks = estimate_task_count(inputs.read("gauge_readings"))
    return build_gauge_grid(
        read_named_readings(inputs), num_tasks, estimate_archive_sort_tasks(inputs)
    )


def rain_hourly_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's rain for every hour of its time range, converted from local to UTC."""
    return build_rain_grid(read_rain_hours(Inputs(spark, data_dir)))


def basin_hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide table of gauge means, observed rain and forecast rain for every basin hour."""
    return build_basin_grid(read_basin_hours(Inputs(spark, data_dir)))


def soil_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 72-hour rain total per location and hour, a proxy for soil saturation."""
    return compute_saturation(rain_hourly_utc(spark, data_dir))


def gauge_lags_and_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add three- and six-hour lags and the first difference to each hourly gauge series."""
    grid = gauge_hourly_means(spark, data_dir).drop("n_readings")
    lags = lag_features(["value"], BASIN_SERIES_KEY, LAG_HOURS)
    return grid.withColumns(
        {**lags, "trend": first_difference("value", BASIN_SERIES_KEY)}
    )


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps in each gauge series, recording the source hour of every value."""
    return fill_with_provenance(gauge_hourly_means(spark, data_dir), BASIN_SERIES_KEY)
