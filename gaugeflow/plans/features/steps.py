"""Shared steps for building, writing and reading the feature table."""

from functools import partial

from pyspark.sql import DataFrame

from gaugeflow.files import MissingInputError
from gaugeflow.incremental.feature_store import FeatureStore
from gaugeflow.incremental.observations import network_layout
from gaugeflow.operators.examples import get_last_known_features
from gaugeflow.operators.features import (
    resolve_bridge_ratings,
    build_features,
    recompute_bridge_flow,
)
from gaugeflow.plans.series.steps import read_basin_hours
from gaugeflow.session import materialize
from gaugeflow.sources.store import Outputs, StoredTable
from gaugeflow.sources.tables import Inputs


def open_rollout_table(outputs: Outputs) -> StoredTable:
    """Return the table of fitted rating curves that have been rolled out."""
    return outputs.table("rolled_out_ratings")


def read_rollouts(outputs: Outputs | None) -> DataFrame | None:
    """Read the rolled-out curves from an output folder, or return None if there are none."""
    return (
        table.read()
        if outputs and (table := open_rollout_table(outputs)).exists
        else None
    )


def read_bridge_ratings(
    inputs: Inputs, outputs: Outputs | None = None, use_refits: bool = False
) -> DataFrame:
    """Resolve each basin's bridge rating from rollouts, then saved documents, then defaults.

    Rollouts are read from ``outputs``. With ``use_refits``, all curves that calibration jobs have
    written there are treated as saved documents.
    """
    documents = inputs.read_optional("rating_params")
    for table_name in ("calibrated_rating_params", "refitted_rating_params"):
        if use_refits and (fitted_table := outputs.table(table_name)).exists:
            documents = documents.unionByName(fitted_table.read())
    return resolve_bridge_ratings(
        inputs.read("stations"), documents, read_rollouts(outputs)
    )


def read_network_layout(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Read the current stations, rain locations and ratings."""
    stations = inputs.read("stations")
    locations = inputs.read_optional("rain_locations")
    return network_layout(stations, locations, read_bridge_ratings(inputs, outputs))


def open_feature_store(
    inputs: Inputs, outputs: Outputs, name: str, for_scoring: bool = False
) -> FeatureStore:
    """Return a feature store that reloads its lookup tables for every batch."""
    return FeatureStore(
        outputs, name, partial(read_network_layout, inputs, outputs), for_scoring
    )


def build_operational_features(
    inputs: Inputs, outputs: Outputs | None = None, use_refits: bool = False
) -> DataFrame:
    """Build features for published forecasts: rain in local time, missing bridge flow as 0."""
    basin_hours = read_basin_hours(inputs)
    return build_features(basin_hours, read_bridge_ratings(inputs, outputs, use_refits))


def build_backtest_features(inputs: Inputs) -> DataFrame:
    """Build leakage-free features for backtests: rain in UTC, missing bridge flow as null."""
    basin_hours = read_basin_hours(inputs, convert_zones=True)
    return build_features(basin_hours, read_bridge_ratings(inputs), missing_flow=None)


def open_feature_table(outputs: Outputs) -> StoredTable:
    """Return the operational feature table that the batch jobs write to."""
    return outputs.table("hourly_features", time="ts", key="basin_id")


def read_stored_features(outputs: Outputs) -> DataFrame:
    """Read the stored feature table, raising ``MissingInputError`` if it has not been built."""
    table = open_feature_table(outputs)
    if not table.exists:
        raise MissingInputError(
            f"There is no feature table at {table.location.uri}; run hourly_feature_table first"
        )
    return table.read()


def backfill_ratings(
    outputs: Outputs, old_ratings: DataFrame, new_ratings: DataFrame
) -> None:
    """Backfill stored features for changed ratings, rewriting only the affected basins' buckets.

    Flow is recomputed from the stored stage, so the raw readings are not read again.
    """
    table = open_feature_table(outputs)
    changed_ratings = materialize(new_ratings.subtract(old_ratings))
    if partitions := table.buckets_of(changed_ratings):
        table.rewrite(
            partitions, recompute_bridge_flow(table.read(partitions), changed_ratings)
        )


def read_last_known_features(outputs: Outputs) -> DataFrame:
    """Return ``get_last_known_features`` of the stored feature table, cached per table version."""
    cache_table = outputs.table("last_known_features")
    feature_version = open_feature_table(outputs).version
    if cache_table.notes.get("build") != feature_version:
        cache_table.replace(
            get_last_known_features(read_stored_features(outputs)),
            build=feature_version,
        )
    return cache_table.read()
