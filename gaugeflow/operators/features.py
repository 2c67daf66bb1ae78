"""Build the hourly feature table used for training and scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import (
    ANCHOR_SERIES,
    FEATURES,
    GAUGE_SERIES,
    LAG_HOURS,
    RAIN_SERIES,
    RATING_COLUMNS,
    SATURATION_HOURS,
    TARGETS,
    UPSTREAM_SERIES,
)
from gaugeflow.functions.clock import hours_between, local_issue_time, utc_date
from gaugeflow.functions.display import matching_names
from gaugeflow.functions.hydrology import apply_rating, headroom, seasonal_cycle
from gaugeflow.operators.hourly import BASIN_KEY, BASIN_HOUR_KEY, trim_to_gauge_record
from gaugeflow.operators.rating import resolve_rating_params, apply_rollouts
from gaugeflow.operators.revisions import keep_latest
from gaugeflow.operators.timeseries import (
    first_difference,
    lag_features,
    get_max_timestamp,
    rolling_sum,
)
from gaugeflow.session import materialize

FEATURE_TABLE_COLUMNS = (
    *BASIN_HOUR_KEY,
    *GAUGE_SERIES,
    *RAIN_SERIES,
    "day_of_year",
    "seasonal_cycle",
    *[f"{name}_saturation" for name in RAIN_SERIES],
    *[f"{name}_{hours}h_ago" for name in UPSTREAM_SERIES for hours in LAG_HOURS],
    "headwater_trend",
    "lake_headroom",
    "bridge_flow_est",
)

# Longest lookback of any lag or rolling rain sum: a change to one hour can affect this many
# subsequent hours.
MAX_LOOKBACK_HOURS = max(SATURATION_HOURS - 1, *LAG_HOURS)


def resolve_bridge_ratings(
    stations: DataFrame, documents: DataFrame, rollouts: DataFrame | None = None
) -> DataFrame:
    """Return the rating parameters of each basin's bridge, with any curve ``rollouts`` applied."""
    bridge_ratings = resolve_rating_params(
        stations.filter(F.col("site_role") == "bridge"), documents
    )
    return apply_rollouts(bridge_ratings, rollouts).select(*BASIN_KEY, *RATING_COLUMNS)


def drop_unobserved(hourly_df: DataFrame) -> DataFrame:
    """Drop hours with no observed stage at either the bridge or the outlet."""
    return hourly_df.dropna("all", subset=ANCHOR_SERIES)


def pointwise_features(missing_flow: float | None = 0.0) -> dict[str, Column]:
    """Return the features that depend only on one row, its basin's rating and ``has_lake``."""
    day_of_year = F.dayofyear(utc_date("ts"))
    return {
        "day_of_year": day_of_year,
        "seasonal_cycle": seasonal_cycle(day_of_year),
        "lake_headroom": F.when(
            F.col("has_lake"), headroom(F.col("lake_height"))
        ).otherwise(0.0),
        "bridge_flow_est": apply_rating(F.col("bridge_height"), missing_flow),
    }


def derive_features(
    basin_hours: DataFrame, ratings: DataFrame, missing_flow: float | None = 0.0
) -> DataFrame:
    """Compute feature rows from hourly basin data that includes the ``has_lake`` flag.

    Windows are time-based rather than row-based, so ``basin_hours`` may have gaps. A row is correct
    if the input covers the preceding ``MAX_LOOKBACK_HOURS``, or goes back to the start of the
    basin's gauge record.
    """
    windowed_df = basin_hours.withColumns(
        {
            **lag_features(UPSTREAM_SERIES, BASIN_KEY, LAG_HOURS),
            **{
                f"{name}_saturation": rolling_sum(name, BASIN_KEY, SATURATION_HOURS)
                for name in RAIN_SERIES
            },
            "headwater_trend": first_difference("headwater_height", BASIN_KEY),
        }
    )
    return (
        drop_unobserved(windowed_df)
        .join(ratings, list(BASIN_KEY), "left")
        .withColumns(pointwise_features(missing_flow))
        .select(*FEATURE_TABLE_COLUMNS)
    )


def build_features(
    basin_hours: DataFrame, ratings: DataFrame, missing_flow: float | None = 0.0
) -> DataFrame:
    """Build the feature table from the full history returned by ``build_basin_hours``.

    ``missing_flow`` is the bridge flow to use for hours without a bridge stage.
    """
    return derive_features(trim_to_gauge_record(basin_hours), ratings, missing_flow)


def recompute_bridge_flow(features: DataFrame, ratings: DataFrame) -> DataFrame:
    """Recompute ``bridge_flow_est`` for the basins in ``ratings``, leaving the rest unchanged."""
    recomputed_flow = F.when(
        F.col("breakpoint").isNotNull(), apply_rating(F.col("bridge_height"))
    )
    return (
        features.join(ratings, list(BASIN_KEY), "left")
        .withColumn(
            "bridge_flow_est", recomputed_flow.otherwise(F.col("bridge_flow_est"))
        )
        .select(*features.columns)
    )


def get_latest_conditions(features: DataFrame) -> DataFrame:
    """Return each basin's latest feature row, unfilled, with its age and missing model inputs."""
    display_columns = [*TARGETS, "lake_headroom", "headwater_trend"]
    missing_features = matching_names({name: F.col(name).isNull() for name in FEATURES})
    projected_df = features.select(
        *BASIN_HOUR_KEY, *dict.fromkeys([*display_columns, *FEATURES])
    )
    latest_df = materialize(keep_latest(projected_df, BASIN_KEY, ["ts"]))
    network_max_ts = F.lit(get_max_timestamp(latest_df, "ts")).cast("timestamp")
    return latest_df.select(
        *BASIN_HOUR_KEY,
        local_issue_time("ts").alias("issued_local"),
        hours_between("ts", network_max_ts).alias("hours_behind"),
        *display_columns,
        missing_features.alias("missing_features"),
    )


def get_observed_targets(gauge_hours: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the non-null ``value`` for each basin, hour and ``target``, without imputation."""
    return (
        gauge_hours.join(ratings, list(BASIN_KEY), "left")
        .withColumn(
            "bridge_flow_est", apply_rating(F.col("bridge_height"), missing=None)
        )
        .unpivot(BASIN_HOUR_KEY, TARGETS, "target", "value")
        .dropna(subset="value")
    )
