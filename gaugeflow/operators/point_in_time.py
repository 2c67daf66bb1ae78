"""Reconstruct the latest point-in-time feature row for every hourly run in a single job.

The feature table is built with hindsight: it includes late-arriving readings and corrections.
Neither was available at forecast time, so only these rows reflect a forecast's actual inputs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.config import (
    ANCHOR_SERIES,
    DOWNSTREAM_SERIES,
    FEATURES,
    LAG_HOURS,
    OBSERVED_RAIN,
    SATURATION_HOURS,
    TARGETS,
    UPSTREAM_SERIES,
)
from gaugeflow.functions.clock import ntz_to_utc, epoch_hour, from_epoch_hour
from gaugeflow.functions.display import matching_names
from gaugeflow.operators.bitemporal import (
    HINDSIGHT_RUN,
    VALIDITY_COLUMNS,
    first_run_after,
    max_known_as_of,
    join_facts_as_of,
    with_validity,
)
from gaugeflow.operators.features import pointwise_features
from gaugeflow.operators.hourly import BASIN_KEY, BASIN_HOUR_KEY, BASIN_SERIES_KEY
from gaugeflow.operators.network import add_series_names, join_rain_locations
from gaugeflow.operators.revisions import clean_rain, clean_readings, has_changed
from gaugeflow.operators.skew import try_repartition_by_range
from gaugeflow.session import materialize

_GAUGE_INPUT_SERIES = tuple(
    dict.fromkeys(UPSTREAM_SERIES + DOWNSTREAM_SERIES + ANCHOR_SERIES)
)
_SATURATION_SERIES = tuple(
    name for name in OBSERVED_RAIN if f"{name}_saturation" in FEATURES
)


def build_hourly_runs(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one ``run`` per basin after each hour in which any of its stations was fetched."""
    site_runs = readings.select(
        "site_id", first_run_after("fetched_at").alias("run")
    ).distinct()
    return site_runs.join(stations, "site_id").select(*BASIN_KEY, "run").distinct()


def build_hourly_facts(
    readings: DataFrame, stations: DataFrame, rain: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute the sum (``total``) and count (``n``) per series, ``hour`` and validity interval.

    An hour that was fetched once and never revised is one row, regardless of sensor frequency.
    Each run sums only the rows valid for it, so a retracted spike leaves no rounding error.
    """
    columns = *BASIN_SERIES_KEY, "ts", "value", "fetched_at"
    gauge_df = add_series_names(clean_readings(readings), stations)
    rain_df = join_rain_locations(clean_rain(rain), locations).withColumns(
        {"ts": ntz_to_utc(F.col("local_time")), "value": F.col("precip_mm")}
    )
    revisions = gauge_df.select(*columns).union(rain_df.select(*columns))
    revisions = revisions.withColumn("hour", epoch_hour("ts"))
    series_hour_key = [*BASIN_SERIES_KEY, "hour"]
    facts = with_validity(
        try_repartition_by_range(revisions, series_hour_key) or revisions,
        [*series_hour_key, "ts"],
    )
    return facts.groupBy(*series_hour_key, *VALIDITY_COLUMNS).agg(
        F.sum("value").alias("total"), F.count("value").alias("n")
    )


def build_features_as_of(
    facts: DataFrame, runs: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Build the latest feature row as of each run, from the output of ``build_hourly_facts``.

    Runs with no feature row available are omitted. ``changed_features`` lists the model inputs for
    that hour that have since changed, and is null if the hour has been retracted entirely.
    """
    facts = materialize(facts)
    feature_rows = _build_feature_rows(
        facts, _build_run_views(facts, materialize(runs)), ratings
    )
    is_hindsight = F.col("run") == HINDSIGHT_RUN
    final_features = F.when(
        is_hindsight & F.coalesce(*ANCHOR_SERIES).isNotNull(), F.struct(*FEATURES)
    )
    changed_features = matching_names(
        {name: has_changed(F.col(name), F.col("final")[name]) for name in FEATURES}
    )
    return (
        feature_rows.withColumn(
            "final", F.max(final_features).over(Window.partitionBy(*BASIN_HOUR_KEY))
        )
        .filter(~is_hindsight)
        .select(
            *BASIN_KEY,
            from_epoch_hour(F.col("run")).alias("run_ts"),
            "ts",
            *FEATURES,
            *TARGETS,
            F.when(F.col("final").isNotNull(), changed_features).alias(
                "changed_features"
            ),
        )
    )


def _build_run_views(facts: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize each basin's record as of each run, plus hindsight rows for the same hours.

    ``newest`` is the latest feature hour, and moves back if that hour is retracted. ``first`` is
    the first gauged hour, before which rain is ignored. ``has_lake`` flags any known lake level.
    """
    series = F.col("series")
    hour = F.col("hour")
    run = F.col("run")
    observed_hour = F.when(F.col("n") > 0, hour)
    max_exprs = {
        "newest": F.when(series.isin(*ANCHOR_SERIES), observed_hour),
        "earliness": -hour,
        "lake_hour": F.when(series == "lake_height", observed_hour),
    }
    all_runs = runs.union(runs.select(*BASIN_KEY, F.lit(HINDSIGHT_RUN)).distinct())
    summaries = max_known_as_of(
        facts.filter(~series.isin(*OBSERVED_RAIN)), all_runs, BASIN_KEY, max_exprs
    )
    first_hour = -F.col("earliness")
    has_lake = F.col("lake_hour").isNotNull()
    summaries = materialize(
        summaries.select(
            *BASIN_KEY,
            "run",
            "newest",
            first_hour.alias("first"),
            has_lake.alias("has_lake"),
        )
    )
    as_of_df = summaries.filter((run < HINDSIGHT_RUN) & F.col("newest").isNotNull())
    hindsight_df = summaries.filter(run == HINDSIGHT_RUN).drop("newest")
    return as_of_df.unionByName(
        as_of_df.select(*BASIN_KEY, "newest")
        .distinct()
        .join(hindsight_df, list(BASIN_KEY))
    )


def _build_feature_rows(
    facts: DataFrame, run_views: DataFrame, ratings: DataFrame
) -> DataFrame:
    def join_recent_facts(names: set[str], lookback_hours: int) -> DataFrame:
        return join_facts_as_of(
            facts.filter(F.col("series").isin(sorted(names))),
            run_views,
            BASIN_KEY,
            lookback_hours,
        )

    def sum_series(name: str, hour_predicate: str, column: str = "total") -> Column:
        return F.expr(
            f"sum({column}) FILTER (WHERE series = '{name}' AND hour {hour_predicate})"
        )

    def avg_series(name: str, lag: int = 0) -> Column:
        return F.try_divide(
            sum_series(name, f"= newest - {lag}"),
            sum_series(name, f"= newest - {lag}", "n"),
        )

    gauge_aggs = {
        **{name: avg_series(name) for name in _GAUGE_INPUT_SERIES},
        **{
            f"{name}_{lag}h_ago": avg_series(name, lag)
            for name in UPSTREAM_SERIES
            for lag in LAG_HOURS
        },
    }
    rain_aggs = {
        **{name: sum_series(name, "= newest") for name in OBSERVED_RAIN},
        **{
            f"{name}_saturation": sum_series(name, ">= first")
            for name in _SATURATION_SERIES
        },
    }
    recent_facts = join_recent_facts(
        {*_GAUGE_INPUT_SERIES, *OBSERVED_RAIN} - {*_SATURATION_SERIES},
        max(LAG_HOURS) + 1,
    )
    return (
        recent_facts.union(join_recent_facts({*_SATURATION_SERIES}, SATURATION_HOURS))
        .groupBy(
            *BASIN_KEY, from_epoch_hour(F.col("newest")).alias("ts"), "run", "has_lake"
        )
        .agg(*(expr.alias(name) for name, expr in (gauge_aggs | rain_aggs).items()))
        .fillna(0.0, list(rain_aggs))
        .join(ratings, list(BASIN_KEY), "left")
        .withColumns(pointwise_features())
    )
