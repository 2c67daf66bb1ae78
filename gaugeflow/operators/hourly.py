"""Resample gauge and rain readings to an hourly grid.

Each basin's readings are pivoted by exact timestamp and aggregated to hours before they are
partitioned by basin, so high-frequency sensors do not skew the later stages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.config import (
    GAUGE_SERIES,
    NETWORK_SERIES,
    OBSERVED_RAIN,
    RAIN_SERIES,
    SATURATION_HOURS,
)
from gaugeflow.functions.clock import ntz_to_utc, hour_start, normalize_zone
from gaugeflow.operators.network import repartition_by_basin_hour, join_rain_locations
from gaugeflow.operators.revisions import (
    clean_rain,
    deduplicate_rain,
    latest_revision_aggs,
)
from gaugeflow.operators.timeseries import (
    align_series,
    densify,
    ensure_columns,
    resample_sum,
    rolling_sum,
)

BASIN_KEY = ("basin_id",)
BASIN_SERIES_KEY = ("basin_id", "series")
BASIN_HOUR_KEY = ("basin_id", "ts")
RAIN_LOCATION_KEY = ("location_id", "basin_id", "series")


def aggregate_gauge_hours(
    network: DataFrame, series: Sequence[str] = GAUGE_SERIES
) -> DataFrame:
    """Average a network table's ``series`` for each basin and hour that has at least one row."""
    return network.groupBy(*BASIN_KEY, hour_start("ts").alias("ts")).agg(
        *[F.avg(name).alias(name) for name in series]
    )


def build_gauge_grid(
    readings: DataFrame,
    output_partitions: int | None = None,
    sort_partitions: int | None = None,
) -> DataFrame:
    """Build a dense hourly grid of mean ``value`` and ``n_readings`` per basin and series.

    Every series with at least one reading gets a row for every hour of its basin's record.

    Each basin hour explodes into about a dozen rows after the last shuffle, which Spark does not
    account for when it coalesces small partitions. For large networks, set ``output_partitions``
    as well as ``sort_partitions``, which is passed to ``repartition_by_basin_hour``.
    """

    def aggregate_series(name: str) -> Column:
        value = F.col(name)["value"]
        stats = F.struct(
            F.avg(value).alias("value"), F.count(value).alias("n_readings")
        )
        return F.when(F.count(name) > 0, stats).alias(name)

    def to_series_struct(name: str) -> Column:
        has_readings = F.count(name).over(Window.partitionBy(*BASIN_KEY)) > 0
        return F.when(
            has_readings,
            F.struct(F.lit(name).alias("series"), F.col(name).alias("cell")),
        )

    partitioned_df = repartition_by_basin_hour(readings, sort_partitions)
    latest_df = partitioned_df.groupBy(*BASIN_HOUR_KEY, "hour").agg(
        *latest_revision_aggs(NETWORK_SERIES)
    )
    hourly_df = latest_df.groupBy(*BASIN_KEY, "hour").agg(
        *map(aggregate_series, NETWORK_SERIES)
    )
    hourly_df = hourly_df.withColumnRenamed("hour", "ts")
    return (
        densify(
            (
                hourly_df.repartition(output_partitions, *BASIN_KEY)
                if output_partitions
                else hourly_df
            ),
            BASIN_KEY,
        )
        .withColumn("rows", F.array(*map(to_series_struct, NETWORK_SERIES)))
        .select(*BASIN_HOUR_KEY, F.inline("rows"))
        .dropna(subset="series")
        .select(*BASIN_SERIES_KEY, "ts", "cell.*")
        .fillna(0, ["n_readings"])
    )


def aggregate_rain_hours(rain: DataFrame, locations: DataFrame) -> DataFrame:
    """Sum rainfall into ``value`` for each listed location and UTC hour that has a reading."""
    ts = normalize_zone(F.col("local_time"), F.col("time_zone"))
    joined_df = join_rain_locations(deduplicate_rain(rain), locations)
    return resample_sum(
        joined_df.withColumns({"ts": ts, "value": F.col("precip_mm")}),
        RAIN_LOCATION_KEY,
    )


def build_rain_grid(rain_hours: DataFrame) -> DataFrame:
    """Densify hourly rainfall, with ``precip_mm`` and ``n_readings`` of 0 for unobserved hours."""
    return densify(rain_hours, RAIN_LOCATION_KEY).select(
        "location_id",
        "ts",
        *BASIN_SERIES_KEY,
        F.coalesce("value", F.lit(0.0)).alias("precip_mm"),
        F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
    )


def compute_saturation(
    grid: DataFrame, window_hours: int = SATURATION_HOURS
) -> DataFrame:
    """Compute each location's rolling rain total and the number of observed hours in the window."""
    is_observed = (F.col("n_readings") > 0).cast("int")
    return grid.select(
        "location_id",
        "ts",
        *BASIN_SERIES_KEY,
        rolling_sum("precip_mm", RAIN_LOCATION_KEY, window_hours).alias(
            "saturation_mm"
        ),
        rolling_sum(is_observed, RAIN_LOCATION_KEY, window_hours)
        .cast("int")
        .alias("hours_observed"),
    )


def pivot_rain_archive(
    rain: DataFrame, locations: DataFrame, convert_zones: bool
) -> DataFrame:
    """Pivot the rain archive to one column per basin location, timestamped by ``ts``.

    Without ``convert_zones``, local time is treated as UTC. This is how the operational feature
    table joins rain to gauges, and it makes rain appear several hours before it fell.
    """
    local_time = F.col("local_time")
    ts = (
        normalize_zone(local_time, F.col("time_zone"))
        if convert_zones
        else ntz_to_utc(local_time)
    )
    joined_df = join_rain_locations(clean_rain(rain), locations).withColumnRenamed(
        "precip_mm", "value"
    )
    # Two local times can map to the same instant but are still distinct readings.
    keys = ["basin_id", "local_time", "ts"]
    return align_series(joined_df.withColumn("ts", ts), keys, OBSERVED_RAIN)


def build_basin_hours(network: DataFrame, *rain_tables: DataFrame) -> DataFrame:
    """Combine a network table with observed or forecast rain tables by basin and hour.

    Gauge values are averaged and rain is summed, defaulting to 0. The result has a row for every
    hour in any input, and ``gauged`` flags those in the network table. The inputs are unioned and
    aggregated in one pass; all downstream windows then reuse the partitioning by basin.
    """
    unioned_df = ensure_columns(network, {"gauged": F.lit(True)})
    for table in rain_tables:
        unioned_df = unioned_df.unionByName(table, allowMissingColumns=True)
    rain_defaults = dict.fromkeys(RAIN_SERIES, F.lit(0.0))
    grouped = ensure_columns(unioned_df, rain_defaults).groupBy(
        *BASIN_KEY, hour_start("ts").alias("ts")
    )
    return grouped.agg(
        *[F.expr(f"avg({name}) AS {name}") for name in GAUGE_SERIES],
        *[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in RAIN_SERIES],
        (F.count_if("gauged") > 0).alias("gauged"),
    ).repartition(*BASIN_KEY)


def trim_to_gauge_record(basin_hours: DataFrame) -> DataFrame:
    """Drop rain-only hours before a basin's first gauge reading and after its last.

    Adds ``has_lake``, which indicates whether the basin has any lake level reading.
    """
    basin_window = Window.partitionBy(*BASIN_KEY)
    gauged_ts = F.when(F.col("gauged"), F.col("ts"))
    flags = {
        "inside": F.col("ts").between(
            F.min(gauged_ts).over(basin_window), F.max(gauged_ts).over(basin_window)
        ),
        "has_lake": F.count("lake_height").over(basin_window) > 0,
    }
    return basin_hours.withColumns(flags).filter("inside").drop("inside", "gauged")


def build_basin_grid(basin_hours: DataFrame) -> DataFrame:
    """Build a dense hourly grid from each basin's first gauge reading to its last."""
    return densify(
        trim_to_gauge_record(basin_hours).drop("has_lake"), BASIN_KEY
    ).fillna(0.0, RAIN_SERIES)
