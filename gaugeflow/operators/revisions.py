"""Deduplication and upserts for readings that are redelivered, revised or retracted."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.parsing import finite_or_null

READING_KEY = ("site_id", "code", "ts")
RAIN_KEY = ("location_id", "local_time")

# Archive rows are ranked by fetch time, with ties broken by the greatest value. Null ranks lowest
# within one fetch, but a null in a later fetch retracts an earlier value.
ARCHIVE_ORDER_COLUMNS = ("fetched_at", "value")
# Landed responses are ranked by fetch time, with ties broken by ingestion order.
RESPONSE_ORDER_COLUMNS = ("fetched_at", "payload_id")
POINT_ORDER_COLUMNS = (*RESPONSE_ORDER_COLUMNS, "point_index")
ENTRY_ORDER_COLUMNS = (*RESPONSE_ORDER_COLUMNS, "position")

# Smaller differences are floating-point error caused by summation order.
CHANGE_TOLERANCE = 1e-6


def has_changed(before: Column, after: Column) -> Column:
    """Check whether the values differ by more than ``CHANGE_TOLERANCE`` or exactly one is null."""
    return F.coalesce(
        F.abs(after - before) > CHANGE_TOLERANCE, before.isNull() != after.isNull()
    )


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` per key, plus any per-key ``extra_aggs``.

    Using an aggregation deduplicates map-side before the shuffle, and also works on streams.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_winner"), *extra_aggs
    )
    extra_cols = latest.columns[len(keys) + 1 :]
    return latest.select(*keys, "_winner.*", *extra_cols).select(
        *df.columns, *extra_cols
    )


def latest_revision_aggs(
    series: Sequence[str],
    order_cols: Sequence[str] = ARCHIVE_ORDER_COLUMNS,
    series_col: str = "series",
) -> list[Column]:
    """Build one aggregate per series that returns its latest revision as a struct with ``value``."""
    revision_struct = f"struct({', '.join(dict.fromkeys([*order_cols, 'value']))})"
    return [
        F.expr(f"max({revision_struct}) FILTER (WHERE {series_col} = '{n}') AS `{n}`")
        for n in series
    ]


def first_revision_agg() -> Column:
    """Build an aggregate that returns ``value`` and ``fetched_at`` of a reading's first revision."""
    negated_fetch_time = (-F.unix_micros("fetched_at")).alias("earliness")
    return F.max(F.struct(negated_fetch_time, "value", "fetched_at")).dropFields(
        "earliness"
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the gauge archive with null."""
    return readings.select(
        *READING_KEY, finite_or_null(F.col("value")).alias("value"), "fetched_at"
    )


def clean_rain(rain: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts in the rain archive with null."""
    return rain.select(
        *RAIN_KEY, finite_or_null(F.col("precip_mm")).alias("precip_mm"), "fetched_at"
    )


def current_readings(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest revision for each site, code and timestamp in the gauge archive."""
    return keep_latest(
        clean_readings(readings), READING_KEY, ARCHIVE_ORDER_COLUMNS, *extra_aggs
    )


def deduplicate_rain(rain: DataFrame) -> DataFrame:
    """Return the latest revision for each location and local time in the rain archive."""
    return keep_latest(clean_rain(rain), RAIN_KEY, ("fetched_at", "precip_mm"))


def merge_revisions(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    value_col: str,
    repartition_fn: (
        Callable[[DataFrame, Sequence[str]], tuple[DataFrame, Sequence[str]]] | None
    ) = None,
) -> DataFrame:
    """Upsert one incoming row per key into the stored rows, unless the stored row is newer.

    Each stored row records the last response merged into it (``payload_id``) and the result
    (``outcome``). The merge is idempotent: replaying a response changes nothing, even the outcome.
    Pass a table's ``gather`` as ``repartition_fn`` to co-locate both sides in the write tasks.
    """
    old = stored.select(
        *keys, F.struct(value_col, "fetched_at", "payload_id", "outcome").alias("old")
    )
    new = incoming.select(
        *keys, F.struct(value_col, "fetched_at", "payload_id").alias("new")
    )
    is_noop = F.col("new").isNull() | F.col("new.payload_id").eqNullSafe(
        F.col("old.payload_id")
    )
    is_stale = F.col("new.fetched_at") < F.col("old.fetched_at")
    outcome = (
        F.when(is_noop, F.col("old.outcome"))
        .when(F.col("old").isNull(), "inserted")
        .when(is_stale, "stale")
        .when(F.col("new")[value_col].eqNullSafe(F.col("old")[value_col]), "confirmed")
        .otherwise("updated")
    )
    merged_cols = [
        F.when(is_noop | is_stale, F.col("old")[name])
        .otherwise(F.col("new")[name])
        .alias(name)
        for name in (value_col, "fetched_at")
    ]
    combined = old.unionByName(new, allowMissingColumns=True)
    # As in a join, a key containing a null never matches a row on the other side.
    is_incoming_null_key = (
        F.expr(" OR ".join(f"{key} IS NULL" for key in keys)) & F.col("old").isNull()
    )
    combined, group_cols = (
        repartition_fn(combined, keys) if repartition_fn else (combined, keys)
    )
    side_aggs = [F.any_value(name, True).alias(name) for name in ("old", "new")]
    return (
        combined.groupBy(*group_cols, is_incoming_null_key.alias("side"))
        .agg(*side_aggs)
        .select(
            *dict.fromkeys([*keys, *group_cols]),
            *merged_cols,
            F.coalesce("new.payload_id", "old.payload_id").alias("payload_id"),
            outcome.alias("outcome"),
        )
    )
