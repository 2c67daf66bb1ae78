"""Jobs that parse raw gauge, rain and forecast responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.config import LOOKBACK_DAYS
from gaugeflow.incremental.response_index import overlaps
from gaugeflow.plans.ingest.steps import (
    GAUGE_FEED,
    RAIN_FEED,
    Feed,
    store_network,
    store_observed_rain,
    store_rain_forecast,
)
from gaugeflow.sources.gauges import flatten_gauge_json
from gaugeflow.sources.store import Outputs
from gaugeflow.sources.tables import Inputs


def gauge_payload_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw gauge responses into one row per point with a valid timestamp."""
    return flatten_gauge_json(Inputs(spark, data_dir).read("gauge_payloads"))


def gauge_network_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = LOOKBACK_DAYS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write each basin's recent stages and flows from the raw gauge responses as a wide table.

    The lookback window ends at ``as_of``, which defaults to the latest fetch time. Stations with no
    readings are reported, and an empty result does not overwrite the stored table. Later runs with
    the same ``out_dir`` parse only new files and responses that may overlap their window.
    """
    return store_network(Inputs(spark, data_dir), Outputs(spark, out_dir), days, as_of)


def observed_rain_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = LOOKBACK_DAYS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write each basin's hourly rain, in local time, for today and the preceding ``days`` days."""
    return store_observed_rain(
        Inputs(spark, data_dir), Outputs(spark, out_dir), days, as_of
    )


def rain_forecast_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each basin's forecast rain, keeping the latest issued forecast for each interval."""
    return store_rain_forecast(Inputs(spark, data_dir), Outputs(spark, out_dir))


def response_time_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Index raw responses by reading time and flag the fetch dates that ingestion still needs.

    Returns one row per ``feed`` and fetch date. Rain timestamps are in local time. Responses from
    a date whose ``last_ts`` precedes the lookback window are never parsed again.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)

    def summarize_by_fetch_date(feed: Feed) -> DataFrame:
        index = feed.index(inputs, outputs)
        time_ranges = index.parts.groupBy(
            F.lit(feed.table).alias("feed"), "fetch_date"
        ).agg(
            F.sum("n_responses").alias("n_responses"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        return time_ranges.withColumn(
            "needed", overlaps(*feed.window(index.newest_fetch, days))
        )

    return summarize_by_fetch_date(GAUGE_FEED).union(summarize_by_fetch_date(RAIN_FEED))
