"""Random forest forecast models, trained on data pooled across basins and saved in MLlib format."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from threading import Semaphore

from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import FEATURES, MIN_EXAMPLES, TARGETS
from gaugeflow.files import Location
from gaugeflow.models.flat_forest import FlatForest
from gaugeflow.models.histograms import Grower
from gaugeflow.models.mllib_format import read_forest, save_forest
from gaugeflow.models.pooled import to_column_matrix, build_binned_blocks, grow_forest
from gaugeflow.operators.hourly import BASIN_KEY, BASIN_HOUR_KEY
from gaugeflow.operators.spikes import screen_spikes
from gaugeflow.session import run_concurrently, materialize, new_scratch_folder

# (min, max) rows per training task. Every task shuffles split statistics for all open nodes however
# few rows it has, so tasks are added only if each gets the minimum or would exceed the maximum.
_ROWS_PER_TASK = (50_000, 1_500_000)
# Rows are ten times larger before binning.
_ROWS_PER_SORT = 250_000
# As in MLlib, bin edges are quantiles of a sample of at least this many rows.
_BIN_EDGE_SAMPLE_ROWS = 10_000

# Limit concurrent loads: reading a forest takes several times its size in driver memory.
_load_semaphore = Semaphore(3)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    ``features_per_split`` defaults to the square root of the number of features, rounded down.
    ``max_depth`` bounds the model size regardless of the amount of training data: a scoring task
    holds up to ``trees * 2 ** (max_depth + 1)`` nodes.

    A few outlier labels would dominate the splits of a pooled forest. A label that
    ``screen_spikes`` flags in its basin's series is therefore replaced with its neighbours' mean,
    provided it also deviates by more than ``spike_size`` times the ``usual_range`` of all labels.
    Two-hour floods, and labels next to a gap or at either end of a series, are left unchanged.
    Because those may include sensor dropouts, forecasts are also floored at that same distance below
    the lowest basin median. Set ``spike_size`` to None to disable both rules.
    """

    features: tuple[str, ...] = FEATURES
    trees: int = 150
    min_leaf: int = 1
    features_per_split: int | None = None
    max_depth: int = 10
    max_bins: int = 32
    seed: int = 42
    spike_size: float | None = 10.0

    @property
    def tried_per_split(self) -> int:
        """The number of candidate features considered at each split."""
        return self.features_per_split or math.isqrt(len(self.features))


@dataclass(frozen=True)
class TrainingSet:
    """Summary statistics of one model's examples, with a ``key`` like ``{"target": "outlet_flow"}``.

    ``usual_range`` is the difference between the 95th and 5th percentiles of the labels. ``floor``,
    if set, replaces ``label_min`` as the lower bound on forecasts.
    """

    key: dict[str, str | int]
    n_examples: int
    label_min: float
    label_max: float
    label_mean: float
    usual_range: float
    feature_means: dict[str, float]
    floor: float | None = None

    @property
    def forecast_range(self) -> tuple[float, float]:
        """The lower and upper bounds that forecasts are clipped to."""
        return self.label_min if self.floor is None else self.floor, self.label_max

    @property
    def trainable(self) -> bool:
        """Whether there are enough examples to train a model."""
        return self.n_examples >= MIN_EXAMPLES

    def select(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows that match this model's key."""
        return df.filter(
            reduce(Column.__and__, [F.col(k) == v for k, v in self.key.items()])
        )


class Forest(RandomForestRegressionModel):
    """An MLlib model that skips eagerly wrapping every tree in Python, which takes seconds."""

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        """The forest's trees, fetched from the JVM on demand."""
        return [DecisionTreeRegressionModel(tree) for tree in self._call_java("trees")]

    @classmethod
    def load(cls, path: str) -> "Forest":
        """Load a forest saved in MLlib's native format."""
        with _load_semaphore:
            forest = cls(RandomForestRegressionModel.read()._jread.load(path))
        forest._transfer_params_from_java()
        return forest


@dataclass(frozen=True)
class Forecaster:
    """A trained forest with its training summary and the ``folder`` it was loaded from."""

    trained_on: TrainingSet
    features: tuple[str, ...]
    trees: FlatForest
    folder: Location

    @cached_property
    def forest(self) -> Forest:
        """The equivalent MLlib model, loaded lazily because it takes seconds to build."""
        return Forest.load(self.folder.uri)

    def score(self, df: DataFrame) -> DataFrame:
        """Score the rows matching this model's key, adding ``projected`` and the training summary.

        Null features are imputed with their training means.
        """
        return score_ensemble([self.trees], self.trained_on, self.features, df)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the reduction in squared error achieved by the splits."""
        return dict(zip(self.features, self.trees.importances.tolist()))

    def top_features(self, k: int = 3) -> list[str]:
        """Return the ``k`` most important features, breaking ties alphabetically."""
        importances = self.importances()
        return sorted(importances, key=lambda name: (-importances[name], name))[:k]


def score_ensemble(
    forests: Sequence[FlatForest],
    summary: TrainingSet,
    features: Sequence[str],
    df: DataFrame,
) -> DataFrame:
    """Score like ``Forecaster.score``, averaging several forests weighted by their tree counts."""
    imputed_df = summary.select(df).fillna(
        {name: summary.feature_means[name] for name in features}
    )
    lower_bound, upper_bound = map(F.lit, summary.forecast_range)
    n_trees = sum(forest.n_trees for forest in forests)
    # Clip, since floating-point rounding can push the mean of equal leaves past their value.
    weighted_predictions = [
        F.least(F.greatest(forest.prediction(features), lower_bound), upper_bound)
        * (forest.n_trees / n_trees)
        for forest in forests
    ]
    return imputed_df.select(
        *df.columns,
        F.lit(summary.n_examples).cast("long").alias("n_examples"),
        F.lit(summary.label_min).alias("label_min"),
        F.lit(summary.label_max).alias("label_max"),
        F.lit(summary.label_mean).alias("training_mean"),
        sum(weighted_predictions[1:], weighted_predictions[0]).alias("projected"),
    )


def summarize_training_sets(
    examples_df: DataFrame,
    key_cols: Sequence[str] = ("target",),
    features: Sequence[str] = FEATURES,
) -> list[TrainingSet]:
    """Summarize each model's examples. Only one row per model is collected to the driver."""
    percentiles = F.percentile_approx("label", [0.05, 0.95], 1_000)
    summary_df = examples_df.groupBy(F.struct(*key_cols).alias("key")).agg(
        F.count("*").alias("n_examples"),
        F.min("label").alias("label_min"),
        F.max("label").alias("label_max"),
        F.avg("label").alias("label_mean"),
        (percentiles[1] - percentiles[0]).alias("usual_range"),
        F.struct(*[F.avg(name).alias(name) for name in features]).alias(
            "feature_means"
        ),
    )
    return [
        TrainingSet(**row.asDict(recursive=True))
        for row in sorted(summary_df.collect())
    ]


def screen_labels(
    df: DataFrame, training_set: TrainingSet, settings: ForestSettings
) -> DataFrame:
    """Add despiked labels to one training set's rows as ``learnt_as``, unless already present."""
    if "learnt_as" in df.columns:
        return df
    threshold = _outlier_threshold(training_set, settings)
    if not 0 < threshold < training_set.label_max - training_set.label_min:
        return df.withColumn("learnt_as", F.col("label"))
    # Without ``label_ts``, labels are a fixed number of hours after ``ts``, so it can be used instead.
    time_col = "label_ts" if "label_ts" in df.columns else "ts"
    # Only basins whose label range exceeds the threshold can contain a spike, so most skip the sort.
    label_ranges_df = df.groupBy(F.struct(*BASIN_KEY).alias("_basin")).agg(
        (F.max("label") - F.min("label")).alias("_spread")
    )
    candidate_basins_df = materialize(
        label_ranges_df.filter(F.col("_spread") > threshold)
    )
    join_condition = F.struct(*BASIN_KEY) == F.col("_basin")
    clean_df = df.join(candidate_basins_df, join_condition, "left_anti").withColumn(
        "learnt_as", F.col("label")
    )
    candidates_df = df.join(candidate_basins_df, join_condition, "left_semi")
    screened_df = screen_spikes(
        candidates_df, BASIN_KEY, "label", time_col, threshold
    ).drop("is_spike")
    return clean_df.unionByName(
        screened_df.withColumnRenamed("screened_value", "learnt_as")
    )


def with_label_floor(
    df: DataFrame, training_set: TrainingSet, settings: ForestSettings
) -> TrainingSet:
    """Return the training summary with ``floor`` set if the labels include a low outlier."""
    threshold = _outlier_threshold(training_set, settings)
    label_min = training_set.label_min
    if (
        training_set.floor is not None
        or not 0 < threshold < training_set.label_mean - label_min
    ):
        return training_set
    medians_df = df.groupBy(*BASIN_KEY).agg(
        F.percentile_approx("label", 0.5).alias("median")
    )
    (min_median,) = medians_df.agg(F.min("median")).first()
    return replace(training_set, floor=max(label_min, min_median - threshold))


def _outlier_threshold(training_set: TrainingSet, settings: ForestSettings) -> float:
    return (settings.spike_size or 0) * training_set.usual_range


def write_forest(
    examples_df: DataFrame,
    training_set: TrainingSet,
    settings: ForestSettings,
    model_dir: Location,
) -> int:
    """Fit a forest on all examples of one training set, save it and return its node count."""
    min_rows, max_rows = _ROWS_PER_TASK
    cores_per_model = max(
        2, examples_df.sparkSession.sparkContext.defaultParallelism // len(TARGETS)
    )
    n_rows = training_set.n_examples
    train_df = training_set.select(examples_df)
    n_tasks = max(
        math.ceil(n_rows / max_rows), min(n_rows // min_rows, cores_per_model)
    )
    grower = _fit_grower(train_df, n_rows, settings)
    screened_df = screen_labels(train_df, training_set, settings)
    screened_df = screened_df.repartition(
        n_tasks * math.ceil(n_rows / n_tasks / _ROWS_PER_SORT), *BASIN_KEY
    )
    # Sort so that the seeded bootstrap samples the same rows when a task is retried.
    screened_df = screened_df.sortWithinPartitions(*BASIN_HOUR_KEY)
    blocks = build_binned_blocks(
        screened_df.select("learnt_as", *settings.features), grower
    )
    trees = grow_forest(
        blocks, grower, settings.trees, max(1, settings.max_depth), n_tasks
    )
    params = {
        "numTrees": settings.trees,
        "minInstancesPerNode": settings.min_leaf,
        "featureSubsetStrategy": str(settings.tried_per_split),
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "seed": settings.seed,
    }
    return save_forest(trees, grower, params, model_dir)


def _fit_grower(df: DataFrame, n_rows: int, settings: ForestSettings) -> Grower:
    sample_modulus = max(1, n_rows // max(settings.max_bins**2, _BIN_EDGE_SAMPLE_ROWS))
    sampled_df = df.filter(
        F.xxhash64(F.lit(settings.seed), *BASIN_HOUR_KEY) % sample_modulus == 0
    )
    return Grower.fitted_to(
        to_column_matrix(sampled_df.select("label", *settings.features).toArrow()),
        settings.max_bins,
        tried_per_split=min(settings.tried_per_split, len(settings.features)),
        # A depth-0 tree still needs its root statistics, but must not be allowed to split.
        min_leaf=settings.min_leaf if settings.max_depth else math.inf,
        seed=settings.seed,
    )


def train_forecaster(
    examples_df: DataFrame, training_set: TrainingSet, settings: ForestSettings
) -> Forecaster:
    """Fit a forest on all examples of one training set."""
    model_dir = new_scratch_folder(examples_df.sparkSession)
    write_forest(examples_df, training_set, settings, model_dir)
    summary = with_label_floor(training_set.select(examples_df), training_set, settings)
    return Forecaster(summary, settings.features, read_forest(model_dir), model_dir)


def train_forecasters(
    examples_df: DataFrame,
    training_sets: Sequence[TrainingSet],
    settings: ForestSettings,
) -> list[Forecaster]:
    """Concurrently fit a forest for each training set that has enough examples."""
    return run_concurrently(
        examples_df.sparkSession,
        lambda training_set: train_forecaster(examples_df, training_set, settings),
        [training_set for training_set in training_sets if training_set.trainable],
    )


def union_scores(df: DataFrame, scored_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union each model's scores for ``df``. With no models, return no rows but the same schema."""
    if scored_dfs:
        return reduce(DataFrame.union, scored_dfs)
    double_cols = ("label_min", "label_max", "training_mean", "projected")
    null_columns = {name: F.lit(None).cast("double") for name in double_cols}
    return df.filter(F.lit(False)).withColumns(
        {"n_examples": F.lit(0).cast("long"), **null_columns}
    )


def score(forecasters: Sequence[Forecaster], df: DataFrame) -> DataFrame:
    """Score each row of a materialized ``df`` with its model, dropping rows that have none.

    Each model runs as a separate job, so a task only has to load one forest.
    """
    scored_dfs = run_concurrently(
        df.sparkSession, lambda model: materialize(model.score(df)), forecasters
    )
    return union_scores(df, scored_dfs)
