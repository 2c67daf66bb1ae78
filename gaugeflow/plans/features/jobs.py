"""Jobs that build the feature table and derive training and evaluation examples from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.clock import add_hours
from gaugeflow.incremental.applied_files import AppliedFiles
from gaugeflow.incremental.observations import observations
from gaugeflow.operators.examples import (
    build_evaluation_examples,
    check_training_readiness,
    build_training_examples,
)
from gaugeflow.operators.features import get_latest_conditions
from gaugeflow.operators.hourly import BASIN_HOUR_KEY
from gaugeflow.operators.point_in_time import (
    build_features_as_of,
    build_hourly_facts,
    build_hourly_runs,
)
from gaugeflow.operators.timeseries import get_max_timestamp
from gaugeflow.plans.features.steps import (
    build_backtest_features,
    open_feature_table,
    open_feature_store,
    build_operational_features,
    read_bridge_ratings,
)
from gaugeflow.sources.store import Outputs
from gaugeflow.sources.tables import Inputs
from gaugeflow.sources.wide_csv import BasinCsvExport


def hourly_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    use_refits: bool = False,
) -> DataFrame:
    """Write the feature table for training and scoring: levels, lags, rain, season and lake state.

    Applies the rating curves rolled out in ``out_dir``. With ``use_refits``, also applies curves
    that have been fitted there but not rolled out.
    """
    outputs = Outputs(spark, out_dir)
    features = build_operational_features(Inputs(spark, data_dir), outputs, use_refits)
    return open_feature_table(outputs).replace(features)


def feature_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the feature table as CSV per basin, for spreadsheets and single-river notebooks."""
    outputs = Outputs(spark, out_dir)
    features = build_operational_features(Inputs(spark, data_dir), outputs)
    return BasinCsvExport(outputs.folder / "feature_csv").write(features)


def zone_aligned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the backtest feature table, with rain aligned to UTC to avoid look-ahead leakage."""
    return build_backtest_features(Inputs(spark, data_dir))


def feature_table_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    update_hours: int = 24,
) -> DataFrame:
    """Incrementally update a stored feature table, recomputing only rows affected by new data.

    The first run builds the table from all but the last ``update_hours`` of fetches, then applies
    the rest as an update; ``is_new`` flags hours missing from the initial build. Later runs process
    every new or modified file, regardless of when its rows were fetched. They also backfill basins
    whose stations, rain locations or rating have changed.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    store = open_feature_store(inputs, outputs, "incremental_features")
    initial_keys_table = outputs.table("incremental_features/first_build")
    file_tracker = AppliedFiles(
        inputs, outputs.table("incremental_features/applied_files")
    )
    readings = file_tracker.unapplied("gauge_readings")
    rain = file_tracker.unapplied("rain_readings", True)
    new_observations = observations(
        readings, rain, file_tracker.unapplied("outlook_payloads")
    )

    if not initial_keys_table.exists:
        max_fetched_at = F.lit(get_max_timestamp(readings, "fetched_at")).cast(
            "timestamp"
        )
        is_initial_load = (
            F.col("fetched_at") <= add_hours(max_fetched_at, -update_hours)
        ).eqNullSafe(True)
        store.update(new_observations.filter(is_initial_load))
        initial_keys_table.replace(store.features.read().select(*BASIN_HOUR_KEY))
        new_observations = new_observations.filter(~is_initial_load)
    store.update(new_observations)
    file_tracker.record()
    initial_keys = (
        initial_keys_table.read().withColumn("is_new", F.lit(False)).hint("merge")
    )
    return (
        store.features.read()
        .join(initial_keys, list(BASIN_HOUR_KEY), "left")
        .fillna(True, ["is_new"])
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time features for each hourly run and flag those revised later.

    A basin has a run at the end of every hour in which a row was fetched for one of its stations.
    Each run uses the latest feature row computable from the gauge and rain rows fetched by then.
    """
    inputs = Inputs(spark, data_dir)
    gauge_dfs = inputs.read("gauge_readings"), inputs.read("stations")
    rain_dfs = inputs.read_optional("rain_readings"), inputs.read_optional(
        "rain_locations"
    )
    facts = build_hourly_facts(*gauge_dfs, *rain_dfs)
    runs = build_hourly_runs(*gauge_dfs)
    return build_features_as_of(facts, runs, read_bridge_ratings(inputs))


def latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basin's latest hour, its lag behind the network and its missing features."""
    return get_latest_conditions(build_operational_features(Inputs(spark, data_dir)))


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled training examples for the published models, labelled six rows ahead."""
    return build_training_examples(build_operational_features(Inputs(spark, data_dir)))


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each basin has enough examples per target, and list its all-null columns."""
    inputs = Inputs(spark, data_dir)
    basins = inputs.read("stations").select("basin_id").distinct()
    return check_training_readiness(build_operational_features(inputs), basins)


def exact_horizon_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build evaluation examples, labelled exactly six hours ahead and never backward-filled."""
    return build_evaluation_examples(zone_aligned_features(spark, data_dir)).drop(
        "horizon_hours"
    )
