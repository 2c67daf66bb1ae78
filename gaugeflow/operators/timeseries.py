"""Operators on keyed time series with the timestamp column ``ts``.

Raw readings are only aggregated. Window functions run on hourly rows, which limits each key to
8,784 rows per year regardless of the sensors' sampling rate.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeflow.functions.clock import add_hours, epoch_hour, from_epoch_hour, hour_start
from gaugeflow.operators.revisions import ARCHIVE_ORDER_COLUMNS, latest_revision_aggs

# Gaps are exploded in blocks of this many hours, so a long gap cannot exceed the array size limit.
_BLOCK_HOURS = 4_096


def get_max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum timestamp in a column, or None if there are no rows.

    Jobs derive the current time from the data. As a literal it can be pushed down into scans.
    """
    micros = df.agg(F.unix_micros(F.max(column))).first()[0]
    if micros is None:
        return None
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)


def hourly_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by hour, so range frames are in hours."""
    return Window.partitionBy(*keys).orderBy(epoch_hour("ts"))


def resample_mean(
    df: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Compute the mean and the non-null count ``n_readings`` for each hour that has rows."""
    return df.groupBy(*keys, hour_start("ts").alias("ts")).agg(
        F.avg(value_col).alias(value_col), F.count(value_col).alias("n_readings")
    )


def resample_sum(
    df: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Compute the sum (0 if all values are null) and ``n_readings`` for each hour that has rows."""
    return df.groupBy(*keys, hour_start("ts").alias("ts")).agg(
        F.coalesce(F.sum(value_col), F.lit(0.0)).alias(value_col),
        F.count(value_col).alias("n_readings"),
    )


def align_series(
    readings: DataFrame,
    keys: Sequence[str],
    series: Sequence[str],
    order_cols: Sequence[str] = ARCHIVE_ORDER_COLUMNS,
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot readings to one column per series, grouped by ``keys``, which include the timestamp.

    A single aggregation both deduplicates by ``order_cols`` and outer-joins all the series.
    A missing series yields a null column, so the schema is stable.
    """
    pivoted = readings.groupBy(*keys).agg(
        *latest_revision_aggs(series, order_cols), *extra_aggs
    )
    return pivoted.selectExpr(
        *[f"{n}.value AS {n}" if n in series else n for n in pivoted.columns]
    )


def explode_hours(
    df: DataFrame, first_hour: Column, last_hour: Column, output_col: str = "ts"
) -> DataFrame:
    """Repeat each row for every epoch hour in an inclusive range, with its start in ``output_col``."""
    block_start = F.col("_block")
    range_end = F.col("_last")
    block_starts = F.sequence("_first", range_end, F.lit(_BLOCK_HOURS).cast("long"))
    return (
        df.withColumns({"_first": first_hour, "_last": last_hour})
        .withColumn("_block", F.explode(block_starts))
        .withColumn(
            "_hour",
            F.explode(
                F.sequence(
                    block_start, F.least(block_start + _BLOCK_HOURS - 1, range_end)
                )
            ),
        )
        .withColumn(output_col, from_epoch_hour(F.col("_hour")))
        .drop("_first", "_last", "_block", "_hour")
    )


def densify(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert a row of nulls for each missing hour between a key's first and last hour.

    Each row generates the missing hours that follow it, which avoids a join with a calendar table.
    """
    hour = epoch_hour("ts")
    last_hour = F.coalesce(F.lead(hour).over(hourly_window(keys)) - 1, hour)
    value_exprs = [
        f"IF(_grid_ts = ts, {n}, NULL) AS {n}" for n in hourly.drop(*keys, "ts").columns
    ]
    return explode_hours(hourly, hour, last_hour, "_grid_ts").selectExpr(
        *keys, "_grid_ts AS ts", *value_exprs
    )


def shift_by_hours(column: Column | str, keys: Sequence[str], hours: int) -> Column:
    """Return the value exactly ``hours`` later (earlier if negative), or null if there is no row."""
    return F.first(column).over(hourly_window(keys).rangeBetween(hours, hours))


def lag_features(
    columns: Sequence[str], keys: Sequence[str], lags: Sequence[int]
) -> dict[str, Column]:
    """Build ``COLUMN_Nh_ago`` for each column and lag. Lags count hours, including missing ones."""
    return {
        f"{name}_{lag}h_ago": shift_by_hours(name, keys, -lag)
        for name in columns
        for lag in lags
    }


def first_difference(column: str, keys: Sequence[str]) -> Column:
    """Return the change from the previous hour, or 0 if either value is missing."""
    return F.coalesce(F.col(column) - shift_by_hours(column, keys, -1), F.lit(0.0))


def rolling_sum(column: Column | str, keys: Sequence[str], hours: int) -> Column:
    """Sum the last ``hours`` hours, including the current one. Partial windows are summed as is."""
    return F.sum(column).over(hourly_window(keys).rangeBetween(1 - hours, 0))


def last_known(column: Column | str, keys: Sequence[str]) -> Column:
    """Return the last non-null value at or before the current row, with no limit on its age."""
    running_window = hourly_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(column, ignorenulls=True).over(running_window)


def first_non_null(column: Column | str, keys: Sequence[str]) -> Column:
    """Return the earliest non-null value for the row's key."""
    full_window = hourly_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.first(column, ignorenulls=True).over(full_window)


def ffill_bfill_column(column: Column | str, keys: Sequence[str]) -> Column:
    """Forward-fill a column, then backward-fill it.

    Only leading nulls remain after the forward fill and they all take the first non-null value, so
    the backward fill needs no second sort.
    """
    return F.coalesce(last_known(column, keys), first_non_null(column, keys))


def forward_fill(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace nulls with the nearest earlier value, without looking ahead."""
    return df.withColumns({name: last_known(name, keys) for name in columns})


def forward_backward_fill(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace nulls with the nearest earlier value, falling back to the nearest later one."""
    return df.withColumns({name: ffill_bfill_column(name, keys) for name in columns})


def fill_with_provenance(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forward- and backward-fill ``value``, recording its origin in ``fill_kind`` and ``source_ts``."""
    source = ffill_bfill_column(
        F.when(F.col("value").isNotNull(), F.struct("ts", "value")), keys
    )
    fill_kind = (
        F.when(F.col("source.ts") == F.col("ts"), "observed")
        .when(F.col("source.ts") < F.col("ts"), "forward")
        .when(F.col("source.ts") > F.col("ts"), "backward")
        .otherwise("none")
    )
    return hourly.withColumn("source", source).select(
        *keys,
        "ts",
        "source.value",
        fill_kind.alias("fill_kind"),
        F.col("source.ts").alias("source_ts"),
    )


def assign_run_ids(
    hourly: DataFrame, keys: Sequence[str], max_step: int = 1
) -> DataFrame:
    """Sessionize rows: consecutive rows at most ``max_step`` hours apart share a ``run`` ID."""
    window = hourly_window(keys)
    is_same_run = F.col("ts") <= add_hours(F.lag("ts").over(window), max_step)
    return hourly.withColumn("run", F.when(is_same_run, 0).otherwise(1)).withColumn(
        "run", F.sum("run").over(window)
    )


def ensure_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add any columns missing from ``df`` with their default values."""
    return df.withColumns(
        {n: value for n, value in defaults.items() if n not in df.columns}
    )
