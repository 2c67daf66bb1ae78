"""Pooled forests train on all examples, store them compactly, and load as MLlib models."""

import time
import tracemalloc
from dataclasses import replace
from pathlib import Path
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel

from gaugeflow.files import Location
from gaugeflow.models import histograms
from gaugeflow.models.histograms import LEAF, NODE, Grower, compute_bin_edges
from gaugeflow.models.mllib_format import save_forest
from gaugeflow.models.pooled import build_binned_blocks, grow_forest


def make_training_data(n: int) -> np.ndarray:
    """Return a (4, n) array: one row of labels followed by three rows of features."""
    rng = np.random.default_rng(n)
    x = rng.integers(0, 20, (3, n)).astype(float)
    return np.vstack([x[0] * (x[1] > 9) + rng.integers(0, 5, n), x])


def make_grower(values: np.ndarray, min_leaf: int = 1) -> Grower:
    return Grower.fitted_to(values, 32, tried_per_split=3, min_leaf=min_leaf, seed=1)


def to_training_df(spark, values: np.ndarray):
    return spark.createDataFrame(
        pd.DataFrame(values.T, columns=["label", "a", "b", "c"])
    )


def test_bin_edges_use_midpoints_for_low_cardinality_and_quantiles_for_high():
    assert list(compute_bin_edges(np.array([1.0, 1.0, 2.0, 4.0]), 32)) == [1.5, 3.0]
    assert list(compute_bin_edges(np.arange(100.0), 4)) == [24.5, 49.5, 74.5]
    assert list(compute_bin_edges(np.ones(9), 4)) == []


@pytest.mark.parametrize("min_leaf", [1, 25])
def test_each_node_split_minimizes_squared_error(min_leaf):
    values = make_training_data(400)
    grower, levels = make_grower(values, min_leaf), []
    block = grower.block(0, 0, *grower.binned(values)[0])
    level_samples = [values[:, np.repeat(*grower.bootstrap(0, block))]]
    for _ in range(6):
        if not level_samples:
            break
        levels.append(
            grower.best_splits(0, levels, grower.histogram(0, levels, [block]))
        )
        parent_samples, level_samples = level_samples, []
        for node, samples in zip(levels[-1], parent_samples, strict=True):
            errors = [
                samples[0, left].var() * left.sum()
                + samples[0, ~left].var() * (~left).sum()
                for left in (
                    feature <= value for feature in samples[1:] for value in range(20)
                )
                if min_leaf <= left.sum() <= len(left) - min_leaf
            ]
            sides = [samples]
            if node["feature"] != LEAF:
                left = (
                    samples[1 + node["feature"]]
                    <= grower.edges[node["feature"]][node["cut"]]
                )
                level_samples += (sides := [samples[:, left], samples[:, ~left]])
            min_error = min(errors, default=samples[0].var() * samples.shape[1])
            assert sum(
                side[0].var() * side.shape[1] for side in sides
            ) == pytest.approx(min_error)


def test_bootstrap_samples_match_dataset_size_and_cover_all_examples():
    values = make_training_data(30_000)
    grower = make_grower(values)
    block = grower.block(0, 0, *grower.binned(values)[0])
    samples = [np.repeat(*grower.bootstrap(tree, block)) for tree in range(30)]
    assert [len(indices) for indices in samples] == pytest.approx(
        [30_000] * 30, rel=0.03
    )
    assert len(np.unique(np.concatenate(samples))) == 30_000


def test_blocks_use_one_byte_per_feature_and_trees_are_independent_of_task_count(spark):
    values = make_training_data(3_000)
    grower = make_grower(values)
    blocks_df = build_binned_blocks(to_training_df(spark, values), grower)
    assert blocks_df.selectExpr("sum(length(bins) + length(labels))").first()[
        0
    ] == 3_000 * (3 + 8)
    assert grow_forest(blocks_df, grower, 5, 4, tasks=3) == grow_forest(
        blocks_df, grower, 5, 4, tasks=1
    )


def test_mllib_predictions_match_leaf_means(spark, tmp_path):
    values = make_training_data(300)
    grower = make_grower(values)
    training_df = to_training_df(spark, values)
    trees = grow_forest(build_binned_blocks(training_df, grower), grower, 3, 7, tasks=1)
    n_nodes = save_forest(
        trees, grower, {"numTrees": 3}, Location(spark, str(tmp_path))
    )
    forest = RandomForestRegressionModel.load(str(tmp_path))
    assert forest.totalNumNodes == n_nodes

    def predict_tree(nodes: np.ndarray, x: np.ndarray) -> float:
        index = 0
        while index < len(nodes) and (feature := nodes[index]["feature"]) != LEAF:
            is_right = x[feature] > grower.edges[feature][nodes[index]["cut"]]
            child_stats = nodes[index]["right" if is_right else "left"]
            index = 1 + 2 * (nodes[:index]["feature"] != LEAF).sum() + is_right
        return grower.centre + child_stats.imag / child_stats.real

    assembled_df = VectorAssembler(
        inputCols=["a", "b", "c"], outputCol="features"
    ).transform(training_df)
    for row in forest.transform(assembled_df).collect():
        predictions = [
            predict_tree(np.frombuffer(tree, NODE), row.features.toArray())
            for tree in trees
        ]
        assert row.prediction == pytest.approx(np.mean(predictions))


def grow_tree_levels(
    grower: Grower, values: np.ndarray, depth: int
) -> list[np.ndarray]:
    block = grower.block(0, 0, *grower.binned(values)[0])
    levels = []
    for _ in range(depth):
        levels.append(
            grower.best_splits(0, levels, grower.histogram(0, levels, [block]))
        )
    return levels


def test_batched_upper_level_traversal_matches_row_by_row_without_extra_lookups():
    values = make_training_data(5_001)
    grower = make_grower(values)
    levels = grow_tree_levels(grower, values, 9)
    row_by_row = grow_tree_levels(replace(grower, max_bins=128), values, 9)
    assert np.array_equal(np.concatenate(levels), np.concatenate(row_by_row))

    def count_lookups_per_row(depth: int) -> int:
        block = grower.block(0, 0, *grower.binned(values)[0])
        with mock.patch.object(histograms, "_at", wraps=histograms._at) as lookup_spy:
            grower.histogram(0, levels[:depth], [block])
        return sum(np.size(call.args[1]) > 1_000 for call in lookup_spy.call_args_list)

    assert count_lookups_per_row(6) == count_lookups_per_row(1)


@pytest.mark.parametrize("tasks", [1, 3])
def test_grow_forest_cleans_up_shuffle_files(spark, tasks):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    values = make_training_data(3_000)
    files_before = list_shuffle_files()
    grower = make_grower(values)
    grow_forest(
        build_binned_blocks(to_training_df(spark, values).repartition(3), grower),
        grower,
        3,
        3,
        tasks,
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before


def test_split_search_on_sparse_histograms_has_bounded_peak_memory():
    values = np.random.default_rng(0).random((4, 4_000))
    grower = Grower.fitted_to(values, 128, tried_per_split=3, min_leaf=1, seed=1)
    levels = grow_tree_levels(grower, values, 18)
    block = grower.block(0, 0, *grower.binned(values)[0])
    histogram = grower.histogram(0, levels, [block])
    tracemalloc.start()
    grower.best_splits(0, levels, histogram)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * histogram.nbytes


def test_empty_bootstrap_sample_yields_single_leaf():
    grower = make_grower(make_training_data(50))
    assert list(grower.best_splits(0, [], grower.histogram(0, [], []))["feature"]) == [
        LEAF
    ]
