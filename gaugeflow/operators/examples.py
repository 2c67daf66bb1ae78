"""Build labelled examples and scoring rows from the feature table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import FEATURES, HORIZON_HOURS, MIN_EXAMPLES, TARGETS
from gaugeflow.functions.clock import add_hours
from gaugeflow.functions.display import matching_names
from gaugeflow.operators.hourly import BASIN_KEY, BASIN_HOUR_KEY
from gaugeflow.operators.timeseries import (
    forward_backward_fill,
    forward_fill,
    hourly_window,
    shift_by_hours,
)
from gaugeflow.session import materialize


def explode_targets(**fields: dict[str, Column]) -> Column:
    """Generate one row per ``target``.

    Each keyword names an output column and maps every target to its expression.
    """
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(target).alias("target"),
                    *[values[target].alias(name) for name, values in fields.items()],
                )
                for target in TARGETS
            ]
        )
    )


def _target_columns(prefix: str = "") -> dict[str, Column]:
    return {target: F.col(f"{prefix}{target}") for target in TARGETS}


def _unpivot_targets(
    hourly_df: DataFrame,
    shared_columns: Sequence[str],
    persist: bool,
    **fields: dict[str, Column],
) -> DataFrame:
    """Unpivot to one row per hour and target, with ``shared_columns`` and per-target ``fields``.

    With ``persist``, the data is materialized in wide format and unpivoted on read. A filter on
    the target then needs only one scan, which prunes the other targets' columns.
    """
    if not persist:
        return hourly_df.select(*shared_columns, explode_targets(**fields))
    target_fields = {
        f"_{name}_{target}": fields[name][target]
        for name in fields
        for target in TARGETS
    }
    wide_df = materialize(
        hourly_df.withColumns(target_fields).select(*shared_columns, *target_fields)
    )

    def select_target(target: str) -> DataFrame:
        values = [F.col(f"_{name}_{target}").alias(name) for name in fields]
        return wide_df.select(*shared_columns, F.lit(target).alias("target"), *values)

    return reduce(DataFrame.union, map(select_target, TARGETS))


def build_training_examples(
    features: DataFrame, horizon_steps: int = HORIZON_HOURS, persist: bool = False
) -> DataFrame:
    """Build complete examples for the operational models, one per basin, hour and target.

    To drop as few hours as possible, nulls are forward- and backward-filled and the label is taken
    ``horizon_steps`` rows later. This leaks future data, so use ``build_evaluation_examples`` for
    evaluation. Set ``persist`` if the examples are read more than once.
    """
    filled_df = forward_backward_fill(features, BASIN_KEY, FEATURES + TARGETS)
    future_targets = F.lead(F.struct("ts", *TARGETS), horizon_steps).over(
        hourly_window(BASIN_KEY)
    )
    hourly_df = filled_df.withColumn("later", future_targets).withColumn(
        "label_ts", F.col("later.ts")
    )
    shared_columns = [*BASIN_HOUR_KEY, "label_ts", *FEATURES]
    return (
        _unpivot_targets(
            hourly_df.dropna(subset=FEATURES),
            shared_columns,
            persist,
            label=_target_columns("later."),
        )
        .dropna(subset="label")
        .select(*BASIN_HOUR_KEY, "target", "label_ts", "label", *FEATURES)
    )


def build_evaluation_examples(
    features: DataFrame,
    horizons: Sequence[int] = (HORIZON_HOURS,),
    extra_columns: Sequence[str] = (),
    persist: bool = False,
) -> DataFrame:
    """Build complete examples whose inputs use only data up to their own hour.

    The label is the value observed exactly ``horizon_hours`` later, and nulls are only
    forward-filled. ``extra_columns`` lists additional feature table columns to include. Set
    ``persist`` if the examples are read more than once.
    """
    horizon_labels = [
        F.struct(
            F.lit(horizon).alias("horizon_hours"),
            shift_by_hours(F.struct(*TARGETS), BASIN_KEY, horizon).alias("later"),
        )
        for horizon in horizons
    ]
    labelled_df = features.withColumn("ahead", F.array(*horizon_labels))
    hourly_df = (
        forward_fill(labelled_df, BASIN_KEY, FEATURES + TARGETS)
        .dropna(subset=FEATURES)
        .select("*", F.inline("ahead"))
    )
    shared_columns = [
        *BASIN_HOUR_KEY,
        "horizon_hours",
        *dict.fromkeys([*FEATURES, *extra_columns]),
    ]
    return (
        _unpivot_targets(
            hourly_df,
            shared_columns,
            persist,
            current_value=_target_columns(),
            label=_target_columns("later."),
        )
        .dropna(subset=["current_value", "label"])
        .select(
            *BASIN_HOUR_KEY,
            "target",
            "horizon_hours",
            "current_value",
            "label",
            *FEATURES,
            *extra_columns,
        )
    )


def build_history_rows(features: DataFrame) -> DataFrame:
    """Return one row per target for every hour with complete features after forward-filling.

    ``observed`` is the target's actual value at ``valid_ts``.
    """
    future_targets = shift_by_hours(F.struct(*TARGETS), BASIN_KEY, HORIZON_HOURS)
    return (
        forward_fill(features.withColumn("later", future_targets), BASIN_KEY, FEATURES)
        .dropna(subset=FEATURES)
        .select(
            *BASIN_HOUR_KEY,
            add_hours("ts", HORIZON_HOURS).alias("valid_ts"),
            explode_targets(
                current_value=_target_columns(), observed=_target_columns("later.")
            ),
            *FEATURES,
        )
    )


def get_last_known_features(features: DataFrame) -> DataFrame:
    """Return each basin's latest hour, its unfilled targets and each feature's last non-null value.

    Feature values have no age limit. ``known_at`` lists the source timestamps: the latest hour,
    then one per feature.
    """
    non_null_timestamps = [
        F.when(F.col(name).isNotNull(), F.col("ts")) for name in FEATURES
    ]
    return features.groupBy(*BASIN_KEY).agg(
        F.max("ts").alias("ts"),
        *[F.max_by(target, "ts").alias(target) for target in TARGETS],
        *[
            F.max_by(name, ts).alias(name)
            for name, ts in zip(FEATURES, non_null_timestamps)
        ],
        F.array(F.max("ts"), *map(F.max, non_null_timestamps)).alias("known_at"),
    )


def build_scoring_rows(features: DataFrame) -> DataFrame:
    """Return one row per hour and target, with the target's ``current_value``."""
    return features.select(
        *BASIN_HOUR_KEY, explode_targets(current_value=_target_columns()), *FEATURES
    )


def build_latest_scoring_rows(features: DataFrame) -> DataFrame:
    """Build scoring rows for each basin's latest hour, forward-filling missing features."""
    return build_scoring_rows(get_last_known_features(features))


def check_training_readiness(
    features: DataFrame, basins: DataFrame, min_rows: int = MIN_EXAMPLES
) -> DataFrame:
    """Report the training example count and any blocking all-null columns per basin and target.

    ``build_training_examples`` fills every column that has at least one value, so non-null counts
    are sufficient.
    """
    counts = features.groupBy(*BASIN_KEY).agg(
        F.count("*").alias("n_hours"),
        *[F.count(name).alias(name) for name in FEATURES + TARGETS],
    )
    empty_columns = {
        target: matching_names({name: F.col(name) == 0 for name in (target, *FEATURES)})
        for target in TARGETS
    }
    labelled_hours = F.greatest(F.col("n_hours") - HORIZON_HOURS, F.lit(0))
    n_examples = F.when(F.size("empty_columns") == 0, labelled_hours).otherwise(0)
    return (
        basins.join(counts, list(BASIN_KEY), "left")
        .fillna(0)
        .select(*BASIN_KEY, "n_hours", explode_targets(empty_columns=empty_columns))
        .select(
            *BASIN_KEY,
            "target",
            "n_hours",
            n_examples.alias("n_examples"),
            (n_examples >= min_rows).alias("ready"),
            "empty_columns",
        )
    )
