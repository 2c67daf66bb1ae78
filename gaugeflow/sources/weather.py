"""Parsing of raw weather responses: observed hourly rain and rain forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.parsing import (
    finite_or_null,
    interval_hours,
    parse_interval_start,
    parse_timestamp_ntz,
)
from gaugeflow.sources.bodies import prevent_filter_pushdown, parse_bodies

RAIN_RESPONSE_SCHEMA = (
    "hourly struct<time: array<string>, precipitation: array<double>>"
)
OUTLOOK_RESPONSE_SCHEMA = """
    properties struct<quantitativePrecipitation: struct<
        values: array<struct<validTime: string, value: double>>>>
"""


def rain_entries(payloads: DataFrame) -> DataFrame:
    """Zip and explode the parallel time and amount arrays of each observed-rain response.

    Adds ``readable``, ``position``, ``local_time`` (null if unparseable) and ``precip_mm``.
    A response whose arrays differ in length is marked unreadable. A response without entries
    yields one row with a null time.
    """
    metadata_cols = payloads.drop("body").columns
    times = F.col("doc.hourly.time")
    amounts = F.col("doc.hourly.precipitation")
    lengths_match = F.array_size(times) == F.array_size(amounts)
    zipped = F.when(
        lengths_match, F.arrays_zip(times.alias("time"), amounts.alias("amount"))
    )
    entries_df = (
        parse_bodies(payloads, f"struct<{RAIN_RESPONSE_SCHEMA}>")
        .withColumn("readable", F.coalesce(lengths_match, F.col("doc").isNotNull()))
        .select(
            *metadata_cols,
            "readable",
            F.posexplode_outer(zipped).alias("position", "entry"),
        )
    )
    return entries_df.select(
        *metadata_cols,
        "readable",
        "position",
        prevent_filter_pushdown(parse_timestamp_ntz(F.col("entry.time"))).alias(
            "local_time"
        ),
        finite_or_null(F.col("entry.amount")).alias("precip_mm"),
    )


def outlook_entries(payloads: DataFrame) -> DataFrame:
    """Explode each rain-forecast response into one row per interval.

    Adds ``readable``, ``position``, ``ts`` (the interval start) and ``hours``, each null if
    unparseable, and the interval's total ``precip_expected_mm``. A response without intervals
    yields one row with a null start.
    """
    metadata_cols = payloads.drop("body").columns
    intervals = F.col("doc.properties.quantitativePrecipitation.values")
    entries_df = (
        parse_bodies(payloads, f"struct<{OUTLOOK_RESPONSE_SCHEMA}>")
        .withColumn("readable", F.col("doc").isNotNull())
        .select(
            *metadata_cols,
            "readable",
            F.posexplode_outer(intervals).alias("position", "entry"),
        )
    )
    return entries_df.select(
        *metadata_cols,
        "readable",
        "position",
        prevent_filter_pushdown(parse_interval_start(F.col("entry.validTime"))).alias(
            "ts"
        ),
        interval_hours(F.col("entry.validTime")).alias("hours"),
        finite_or_null(F.col("entry.value")).alias("precip_expected_mm"),
    )
