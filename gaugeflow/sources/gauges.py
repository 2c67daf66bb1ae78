"""Parsing of raw gauge responses: nested JSON with one series per parameter code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.parsing import parse_number, parse_time
from gaugeflow.sources.bodies import prevent_filter_pushdown, parse_bodies

GAUGE_RESPONSE_SCHEMA = """
    value struct<timeSeries: array<struct<
        variable: struct<variableCode: array<struct<value: string>>>,
        values: array<struct<value: array<struct<dateTime: string, value: string>>>>>>>
"""


def _variable_code(series: Column) -> Column:
    return F.get(series["variable"]["variableCode"], 0)["value"]


def _last_series_per_code(all_series: Column) -> Column:
    """Keep the last series for each code, since a repeated code corrects the earlier series."""
    reversed_codes = F.reverse(F.transform(all_series, _variable_code))
    return F.filter(
        all_series,
        lambda series, index: (
            F.array_position(reversed_codes, _variable_code(series))
            == F.size(all_series) - index
        ),
    )


def gauge_entries(payloads: DataFrame) -> DataFrame:
    """Explode responses into one row per point, valid or not, with raw and parsed values.

    Adds ``readable``, ``code``, ``point_index``, ``raw_time``, ``raw_value``, ``ts`` and
    ``value``. A response without points yields one row, in which all of these except ``readable``
    are null. Only the first code and the first block of values in each series are used.
    """
    metadata_cols = [*payloads.drop("body").columns, "readable"]
    series_df = (
        parse_bodies(payloads, f"struct<{GAUGE_RESPONSE_SCHEMA}>")
        .withColumn("readable", F.col("doc").isNotNull())
        .withColumn(
            "series",
            F.explode_outer(_last_series_per_code(F.col("doc.value.timeSeries"))),
        )
        .select(
            *metadata_cols,
            _variable_code(F.col("series")).alias("code"),
            F.get("series.values", 0)["value"].alias("points"),
        )
    )
    points_df = series_df.select(
        *metadata_cols,
        "code",
        F.posexplode_outer("points").alias("point_index", "point"),
    )
    return points_df.select(
        *metadata_cols,
        "code",
        "point_index",
        F.col("point.dateTime").alias("raw_time"),
        F.col("point.value").alias("raw_value"),
        prevent_filter_pushdown(parse_time(F.col("point.dateTime"))).alias("ts"),
        parse_number(F.col("point.value")).alias("value"),
    )


def filter_valid_time_points(entries: DataFrame) -> DataFrame:
    """Return the entries with a valid timestamp. Non-numeric values are kept as null."""
    return entries.filter(F.col("ts").isNotNull()).select(
        "payload_id", "code", "point_index", "site_id", "ts", "value", "fetched_at"
    )


def flatten_gauge_json(payloads: DataFrame) -> DataFrame:
    """Flatten responses to one row per point for all sites and codes, keeping duplicate times."""
    return filter_valid_time_points(gauge_entries(payloads))
