"""Map gauge site and rain location readings to named series per basin."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import (
    LOOKBACK_DAYS,
    MEASURE_BY_CODE,
    NETWORK_SERIES,
    OBSERVED_RAIN,
    GAUGE_ROLES,
)
from gaugeflow.functions.clock import (
    add_hours,
    ntz_to_utc,
    day_start,
    hour_start,
    utc_date,
)
from gaugeflow.functions.display import matching_names
from gaugeflow.operators.revisions import (
    ARCHIVE_ORDER_COLUMNS,
    ENTRY_ORDER_COLUMNS,
    POINT_ORDER_COLUMNS,
    RAIN_KEY,
    READING_KEY,
    keep_latest,
)
from gaugeflow.operators.skew import join_lookup_table
from gaugeflow.operators.timeseries import align_series
from gaugeflow.sources.gauges import filter_valid_time_points
from gaugeflow.sources.weather import outlook_entries, rain_entries


def is_stage_or_flow() -> Column:
    """Return whether the row's ``code`` identifies a stage or flow measurement."""
    return F.col("code").isin(*MEASURE_BY_CODE)


def add_series_names(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep stage and flow at listed stations, adding ``basin_id`` and a ``series`` name."""
    measure = F.coalesce(
        *[F.when(F.col("code") == code, name) for code, name in MEASURE_BY_CODE.items()]
    )
    station_lookup = stations.select("site_id", "basin_id", "site_role")
    return (
        join_lookup_table(
            readings.filter(is_stage_or_flow()), station_lookup, ["site_id"]
        )
        .withColumn("series", F.concat_ws("_", "site_role", measure))
        .drop("site_role")
    )


def join_rain_locations(rain: DataFrame, locations: DataFrame) -> DataFrame:
    """Keep rain readings at listed locations, adding ``basin_id``, ``series`` and ``time_zone``."""
    location_lookup = locations.select("location_id", "basin_id", "series", "time_zone")
    return join_lookup_table(rain, location_lookup, ["location_id"])


def lookback_bounds(
    as_of: datetime | None, days: int, whole_days: bool = False
) -> tuple[Column, Column]:
    """Return the inclusive start and end of the window of ``days`` ending at ``as_of``.

    With ``whole_days``, the window is extended to UTC day boundaries.
    """
    end = F.lit(as_of).cast("timestamp")
    start = add_hours(end, -24 * days)
    if not whole_days:
        return start, end
    next_midnight = day_start(F.date_add(utc_date(end), 1))
    return day_start(utc_date(start)), F.timestamp_micros(
        F.unix_micros(next_midnight) - 1
    )


def in_lookback_window(
    ts: Column, as_of: datetime | None, days: int, whole_days: bool = False
) -> Column:
    """Return whether ``ts`` is within ``lookback_bounds``, inclusive."""
    return ts.between(*lookback_bounds(as_of, days, whole_days))


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Deduplicate overlapping responses to the latest point per site, code and timestamp."""
    return keep_latest(points, READING_KEY, POINT_ORDER_COLUMNS)


def deduplicate_rain_entries(payloads: DataFrame) -> DataFrame:
    """Deduplicate overlapping responses to the latest entry per location and local time."""
    entries = (
        rain_entries(payloads).filter(F.col("local_time").isNotNull()).drop("readable")
    )
    return keep_latest(entries, RAIN_KEY, ENTRY_ORDER_COLUMNS)


def repartition_by_basin_hour(readings: DataFrame, sorts: int | None) -> DataFrame:
    """Add ``hour`` and repartition by basin and hour into ``sorts`` partitions (at least two).

    Selecting the latest revisions sorts the readings, which needs about 30 times their stored
    size. If ``sorts`` is not set, there is no repartition and each task sorts all of its input.
    That suits small inputs, and skewed ones where a single hour is too large for one task.
    """
    with_hour_df = readings.withColumn("hour", hour_start("ts"))
    return (
        with_hour_df.repartition(max(2, sorts), "basin_id", "hour")
        if sorts
        else with_hour_df
    )


def build_network_table(
    readings: DataFrame,
    order_columns: Sequence[str] = ARCHIVE_ORDER_COLUMNS,
    sorts: int | None = None,
) -> DataFrame:
    """Pivot readings to one row per basin and exact timestamp, with one column per series."""
    keys = ["basin_id", "ts", "hour"] if sorts else ["basin_id", "ts"]
    return align_series(
        repartition_by_basin_hour(readings, sorts), keys, NETWORK_SERIES, order_columns
    ).drop("hour")


def find_stations_without_values(network: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the stations that have no stage or flow value in a network table."""
    roles_with_values = matching_names(
        {
            role: F.count(F.coalesce(f"{role}_flow", f"{role}_height")) > 0
            for role in GAUGE_ROLES
        }
    )
    reporting_df = network.groupBy("basin_id").agg(roles_with_values.alias("roles"))
    reporting_df = reporting_df.select(
        "basin_id", F.explode("roles").alias("site_role")
    )
    return stations.join(reporting_df, reporting_df.columns, "left_anti")


def ingest_gauges(
    entries: DataFrame,
    stations: DataFrame,
    as_of: datetime | None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the last ``days`` of stage and flow points in ``gauge_entries``, with series names."""
    return add_series_names(
        filter_valid_time_points(entries).filter(
            in_lookback_window(F.col("ts"), as_of, days)
        ),
        stations,
    )


def ingest_hourly_precip(
    entries: DataFrame,
    locations: DataFrame,
    as_of: datetime | None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Pivot ``rain_entries`` by basin and local time, from ``days`` before the ``as_of`` date."""
    recent_df = (
        join_rain_locations(entries, locations)
        .filter(
            in_lookback_window(
                ntz_to_utc(F.col("local_time")), as_of, days, whole_days=True
            )
        )
        .withColumnRenamed("precip_mm", "value")
    )
    return align_series(
        recent_df, ["basin_id", "local_time"], OBSERVED_RAIN, ENTRY_ORDER_COLUMNS
    )


def ingest_precip_forecast(payloads: DataFrame) -> DataFrame:
    """Return the latest rain forecast for each basin and interval start."""
    entries = (
        outlook_entries(payloads)
        .filter(F.col("ts").isNotNull())
        .drop("readable", "hours")
    )
    return keep_latest(entries, ["basin_id", "ts"], ENTRY_ORDER_COLUMNS).select(
        "basin_id", "ts", "precip_expected_mm", "fetched_at"
    )
