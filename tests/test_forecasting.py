"""Tests for model training, scoring and publishing.

Counts and labels must match exactly; forecasts must fall within a tolerance.
"""

import json
import shutil

import numpy as np
import pandas as pd
import pytest

from gaugeflow.config import FEATURES, TARGETS
from gaugeflow.models.forests import (
    ForestSettings,
    train_forecasters,
    summarize_training_sets,
)
from gaugeflow.operators.board import build_dashboard_cards
from tests.compare import assert_same_rows, run_reference_query, to_sorted_pandas, rows

pytestmark = pytest.mark.side_by_side

SMALL_FOREST = ForestSettings(trees=10, max_depth=5)


@pytest.fixture(scope="module")
def features(data_dir):
    return to_sorted_pandas(run_reference_query(data_dir, "hourly_feature_table"))


@pytest.fixture(scope="module")
def examples(data_dir):
    return to_sorted_pandas(run_reference_query(data_dir, "training_examples"))


def spread(values: pd.Series) -> float:
    return (values - values.mean()).abs().mean()


def summarize_labels(examples: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    labels = examples.groupby(keys, as_index=False)["label"]
    return labels.agg(
        n_examples="count", label_min="min", label_max="max", baseline_mae=spread
    )


def melt_target_values(features: pd.DataFrame) -> pd.DataFrame:
    return features.melt(["basin_id", "ts"], TARGETS, "target", "current_value")


def assert_columns_match(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert_same_rows(actual[expected.columns], expected)


def test_predictive_feature_ranks_first_and_constant_feature_has_zero_importance(
    spark, examples
):
    train_df = examples.query("target == 'outlet_flow'").assign(seasonal_cycle=0.5)
    train_df = spark.createDataFrame(
        train_df.assign(label=train_df["precip_south_saturation"])
    )
    (forecaster,) = train_forecasters(
        train_df, summarize_training_sets(train_df), SMALL_FOREST
    )
    importances = forecaster.importances()
    assert max(importances, key=importances.get) == "precip_south_saturation"
    assert importances["seasonal_cycle"] == 0


def test_forest_is_robust_to_label_outliers(spark, examples):
    clean_pdf = examples.query("target == 'lake_height'").reset_index(drop=True)
    noisy_labels = clean_pdf["label"].mask(clean_pdf.index % 50 == 9, 2.0)
    train_df = spark.createDataFrame(clean_pdf.assign(label=noisy_labels))
    (forecaster,) = train_forecasters(
        train_df, summarize_training_sets(train_df), SMALL_FOREST
    )
    scored_pdf = to_sorted_pandas(forecaster.score(spark.createDataFrame(clean_pdf)))
    assert (scored_pdf["projected"] - scored_pdf["label"]).abs().mean() <= 0.7 * spread(
        clean_pdf["label"]
    )


def test_forecast_ignores_sensor_dropout_labels_but_predicts_low_lake_levels(
    spark, examples
):
    lakes_pdf = examples.query("target == 'lake_height'").reset_index(drop=True)
    is_low_lake = lakes_pdf["basin_id"] == lakes_pdf["basin_id"].max()
    lakes_pdf = lakes_pdf[~is_low_lake | (lakes_pdf.index % 4 == 0)].copy()
    lakes_pdf.loc[is_low_lake, ["label", *FEATURES]] = 800.0
    lakes_pdf.loc[:19, ["label", *FEATURES]] = -1.0
    train_df = spark.createDataFrame(lakes_pdf)
    settings = ForestSettings(trees=10, max_bins=512)
    (forecaster,) = train_forecasters(
        train_df, summarize_training_sets(train_df), settings
    )
    projected = (
        to_sorted_pandas(forecaster.score(train_df))
        .groupby("label")["projected"]
        .mean()
    )
    assert 780 < projected[-1.0] < 800 <= projected[800.0] < 850
