"""Daily drift of model inputs relative to the lookback window used for retraining."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import FEATURES, LOOKBACK_DAYS, TARGETS
from gaugeflow.functions.clock import utc_date
from gaugeflow.operators.skew import (
    join_lookup_table,
    add_running_totals,
    split_into_slices,
)
from gaugeflow.session import materialize

_COMPARISON_KEYS = ["utc_date", "column_name"]


def compute_input_drift(
    features: DataFrame,
    columns: Sequence[str] = FEATURES + TARGETS,
    days: int = LOOKBACK_DAYS,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Compare each column's distribution per UTC day with the previous ``days``, across all basins.

    ``n_below`` and ``n_above`` count the day's values outside the baseline range, where a forest
    can't extrapolate. ``distance`` is the exact two-sample Kolmogorov-Smirnov statistic. Values
    within ``tolerance`` are treated as equal, so floating-point error isn't reported as drift. All
    three metrics are null if either sample is empty.

    Values are pre-aggregated into counts because most rainfall values are 0. Each day is then
    sorted in slices, so no single task has to sort a full day of data for the whole network.
    """
    value, count = F.col("value"), F.col("count")
    dated_df = features.withColumn("utc_date", utc_date("ts"))
    long_df = dated_df.unpivot("utc_date", list(columns), "column_name", "value")
    value_counts = materialize(long_df.groupBy(*_COMPARISON_KEYS, "value").count())
    is_current = F.col("age") == 0
    samples = value_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days)))
    ).withColumn("utc_date", F.date_add("utc_date", F.col("age")))

    def sum_if(condition: Column, column: Column = count) -> Column:
        return F.sum(F.when(condition, column).otherwise(0))

    sample_stats = materialize(
        samples.groupBy(*_COMPARISON_KEYS)
        .agg(
            sum_if(is_current & value.isNotNull()).alias("n_day"),
            sum_if(is_current & value.isNull()).alias("n_null"),
            sum_if(~is_current & value.isNotNull()).alias("n_earlier"),
            F.min(F.when(~is_current, value)).alias("lowest"),
            F.max(F.when(~is_current, value)).alias("highest"),
        )
        .filter("n_day + n_null > 0")
    )
    comparable = sample_stats.filter("n_day > 0 AND n_earlier > 0")

    # Each value adds a step to its sample's empirical CDF, plus a probe at ``value + tolerance``
    # where the two CDFs are compared.
    def make_point(position: Column, is_probe: bool) -> Column:
        return F.struct(position.alias("value"), F.lit(is_probe).alias("is_probe"))

    is_probe = F.col("point.is_probe")
    position = F.col("point.value")
    step_and_probe = F.array(
        make_point(value, False), make_point(value + tolerance, True)
    )
    points = (
        join_lookup_table(
            samples.dropna(subset="value"),
            comparable.select(*_COMPARISON_KEYS),
            _COMPARISON_KEYS,
        )
        .withColumn("point", F.explode(step_and_probe))
        .select(
            *_COMPARISON_KEYS,
            "point",
            F.when(~is_probe & is_current, count).otherwise(0).alias("own"),
            F.when(~is_probe & ~is_current, count).otherwise(0).alias("earlier"),
        )
    )
    increments = {"own_up_to": F.col("own"), "earlier_up_to": F.col("earlier")}
    cumulative_counts = add_running_totals(
        materialize(split_into_slices(points, _COMPARISON_KEYS, "point")),
        _COMPARISON_KEYS,
        "point",
        increments,
    )
    cdf_diff = F.abs(
        F.try_divide("own_up_to", "n_day") - F.try_divide("earlier_up_to", "n_earlier")
    )
    drift_metrics = (
        join_lookup_table(cumulative_counts, comparable, _COMPARISON_KEYS)
        .groupBy(*_COMPARISON_KEYS)
        .agg(
            sum_if(F.col("lowest") - position > tolerance, F.col("own")).alias(
                "n_below"
            ),
            sum_if(position - F.col("highest") > tolerance, F.col("own")).alias(
                "n_above"
            ),
            F.max(F.when(is_probe, cdf_diff)).alias("distance"),
        )
    )
    return sample_stats.drop("lowest", "highest").join(
        drift_metrics, _COMPARISON_KEYS, "left"
    )
