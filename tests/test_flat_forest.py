"""Tests that scoring, feature importances and persistence match MLlib without using its models."""

from unittest import mock

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from gaugeflow.files import Location
from gaugeflow.models.forests import (
    Forest,
    ForestSettings,
    train_forecasters,
    summarize_training_sets,
)
from gaugeflow.models.mllib_format import read_forest
from gaugeflow.models.registry import ModelRegistry
from gaugeflow.session import materialize

FEATURE_NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def examples(spark):
    """Return synthetic hourly training examples for seven basins."""
    features_df = spark.range(0, 1_500, numPartitions=2).selectExpr(
        "id % 7 AS basin_id",
        "timestamp_seconds(id * 3600) AS ts",
        "'outlet_flow' AS target",
        *[
            f"double(pmod(xxhash64(id, '{name}'), 500)) AS {name}"
            for name in FEATURE_NAMES
        ],
    )
    return materialize(features_df.selectExpr("*", "a * b / 7 + c AS label"))


def train_forecaster(examples):
    settings = ForestSettings(tuple(FEATURE_NAMES), trees=4, max_depth=8)
    return train_forecasters(
        examples, summarize_training_sets(examples, features=FEATURE_NAMES), settings
    )[0]


def forbid_mllib_load():
    return mock.patch.object(
        Forest, "load", side_effect=AssertionError("MLlib loaded a forest")
    )


def assemble_features(df):
    return VectorAssembler(inputCols=FEATURE_NAMES, outputCol="features").transform(df)


def test_trained_forest_scores_without_loading_mllib_model(examples):
    with forbid_mllib_load():
        forecaster = train_forecaster(examples)
        scored_df = materialize(forecaster.score(examples))
    comparison_df = forecaster.forest.transform(assemble_features(scored_df))
    assert comparison_df.filter("projected = prediction").count() == 1_500


@pytest.mark.parametrize("depth, bins", [(0, 32), (9, 32), (9, 400)])
def test_forest_saved_by_mllib_matches_mllib_predictions(
    spark, examples, tmp_path, depth, bins
):
    regressor = RandomForestRegressor(numTrees=3, maxDepth=depth, maxBins=bins, seed=1)
    model = regressor.fit(assemble_features(examples))
    model.save(str(tmp_path / "forest"))
    forest = read_forest(Location(spark, str(tmp_path / "forest")))
    split_thresholds_df = examples.selectExpr(
        *[f"{name} + 0.5 AS {name}" for name in FEATURE_NAMES]
    )
    infinite_values_df = examples.selectExpr(
        "double('inf') AS a", "double('-inf') AS b", "c"
    )
    scored_df = model.transform(
        assemble_features(split_thresholds_df.union(infinite_values_df))
    )
    assert (
        scored_df.filter(
            scored_df["prediction"] == forest.prediction(FEATURE_NAMES)
        ).count()
        == 3_000
    )
    assert forest.importances == pytest.approx(
        model.featureImportances.toArray(), abs=1e-12
    )


@pytest.mark.parametrize("part", ["data", "metadata"])
def test_registry_skips_corrupt_forest(spark, examples, tmp_path, part):
    ModelRegistry(Location(spark, str(tmp_path))).save([train_forecaster(examples)])
    for file in tmp_path.glob(f"models-*/outlet_flow/{part}/part-*"):
        # Simulate file corruption.
        file.write_bytes(b"?" * file.stat().st_size)
    assert ModelRegistry(Location(spark, str(tmp_path))).load().forecasters == []


def test_registry_round_trips_forest_without_loading_mllib_model(
    spark, examples, tmp_path
):
    with forbid_mllib_load():
        forecaster = train_forecaster(examples)
        ModelRegistry(Location(spark, str(tmp_path))).save([forecaster])
        (loaded,) = ModelRegistry(Location(spark, str(tmp_path))).load().forecasters
    assert loaded.score(examples).collect() == forecaster.score(examples).collect()
    assert loaded.forest.totalNumNodes == forecaster.forest.totalNumNodes


def test_computes_feature_importances_without_loading_mllib_model(examples):
    with forbid_mllib_load():
        forecaster = train_forecaster(examples)
        importances = forecaster.importances()
    expected = dict(zip(FEATURE_NAMES, forecaster.forest.featureImportances.toArray()))
    assert importances == pytest.approx(expected, abs=1e-12)
