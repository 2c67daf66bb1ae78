"""Outlier detection that distinguishes one-hour sensor spikes from floods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.clock import epoch_hour
from gaugeflow.operators.revisions import CHANGE_TOLERANCE

_LOW, _MEDIAN, _HIGH = 5, 50, 95


def with_percentiles(
    hourly: DataFrame, keys: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Add ``percentile_P`` of each key's non-null values for every integer ``P`` in ``percents``.

    Percentiles are exact, interpolated at position ``(n - 1) * P / 100`` among the ``n`` sorted
    values using integer arithmetic for the position. They share one sort, which can spill to disk.
    """
    key_window = Window.partitionBy(*keys)
    rank = F.row_number().over(key_window.orderBy(F.asc_nulls_last(column))) - 1

    def value_at_rank(target_rank: Column) -> Column:
        return F.max(F.when(F.col("_rank") == target_rank, F.col(column))).over(
            key_window
        )

    def percentile(percent: int) -> Column:
        scaled_rank = (F.col("_n") - 1) * percent
        lower = value_at_rank(F.floor(scaled_rank / 100))
        upper = value_at_rank(F.ceil(scaled_rank / 100))
        return lower + (upper - lower) * (scaled_rank % 100) / 100

    return (
        hourly.withColumns({"_rank": rank, "_n": F.count(column).over(key_window)})
        .withColumns(
            {f"percentile_{percent}": percentile(percent) for percent in percents}
        )
        .drop("_rank", "_n")
    )


def screen_spikes(
    hourly: DataFrame,
    keys: Sequence[str],
    column: str = "value",
    time_col: str = "ts",
    min_margin: float = 0.0,
) -> DataFrame:
    """Add ``is_spike`` and ``screened_value``, which replaces a spike with its neighbours' mean.

    A spike is more than a margin above, or below, all of the previous hour, the next hour and the
    key's median. The margin is the key's 5th-to-95th percentile range plus the difference between
    the two neighbours, and at least ``min_margin``. This excludes two-hour floods, steep rises and
    a normal hour between two spikes. Hours at either end of the series or next to a gap are never
    flagged, since there is no evidence that the value was transient.
    """
    window = Window.partitionBy(*keys).orderBy(epoch_hour(time_col))
    neighbours = {
        name: F.first(column).over(window.rangeBetween(offset, offset))
        for name, offset in (("_before", -1), ("_after", 1))
    }
    value = F.col(column)
    before = F.col("_before")
    after = F.col("_after")
    low, median, high = (
        F.col(f"percentile_{percent}") for percent in (_LOW, _MEDIAN, _HIGH)
    )
    margin = (high - low) + F.abs(after - before) + CHANGE_TOLERANCE
    deviation = F.greatest(
        value - F.greatest(before, after, median),
        F.least(before, after, median) - value,
    )
    is_spike = ((deviation > margin) & (deviation > min_margin)).eqNullSafe(True)
    return (
        with_percentiles(hourly, keys, column, (_LOW, _MEDIAN, _HIGH))
        .withColumns(neighbours)
        .select(
            *hourly.columns,
            is_spike.alias("is_spike"),
            F.when(is_spike, (before + after) / 2)
            .otherwise(value)
            .alias("screened_value"),
        )
    )
