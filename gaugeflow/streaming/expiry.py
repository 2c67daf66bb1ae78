"""Detection of expired basin forecasts, using state timeouts since a basin may stop reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from gaugeflow.config import ANCHOR_SERIES, HORIZON_HOURS, MEASURE_BY_CODE, STAGE_CODE
from gaugeflow.functions.clock import (
    add_hours,
    ceil_to_millisecond,
    epoch_hour,
    from_epoch_hour,
    seconds_between,
)
from gaugeflow.incremental.keyed_table import KeyedTable
from gaugeflow.incremental.progress import advance_clock
from gaugeflow.operators.hourly import BASIN_KEY, BASIN_HOUR_KEY
from gaugeflow.operators.revisions import clean_readings
from gaugeflow.operators.skew import join_lookup_table
from gaugeflow.session import materialize
from gaugeflow.sources.store import Outputs
from gaugeflow.sources.tables import Inputs
from gaugeflow.streaming import validity
from gaugeflow.streaming.runner import TriggerConfig, run_stream_to_table

# Event times are shifted forward by this offset, and the watermark delay is set to match. The
# watermark then tracks the latest fetch time, but no row is ever dropped as late.
_EVENT_TIME_OFFSET_HOURS = 1_000_000


def stream_forecast_expiry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Log each forecast that expires before its basin reports a newer hour, and for how long.

    A basin issues a forecast whenever a fetch returns a stage reading for a newer hour from its
    bridge or outlet. The forecast is valid for six hours from the start of that hour, measured
    against the latest fetch time across all sites. ``forecast_expiry/status`` records whether each
    basin's forecast is ``valid`` or ``expired``. A log entry without ``renewed_at`` is still open,
    and its duration is measured up to the latest fetch time.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    log_table = KeyedTable(
        outputs.table("forecast_expiry/log", time="ts", key="basin_id"), BASIN_HOUR_KEY
    )
    status_table = KeyedTable(
        outputs.table("forecast_expiry/status", key="basin_id"), BASIN_KEY
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        changes_df = batch_df.where("NOT is_clock")
        forecast_cols = *BASIN_HOUR_KEY, "issued_at", "valid_ts"
        expired_at = F.greatest("valid_ts", "issued_at")
        expired_df = changes_df.where("expired").select(
            *forecast_cols,
            expired_at.alias("expired_at"),
            "renewed_at",
            seconds_between(expired_at, "renewed_at").alias("expired_seconds"),
        )
        log_table.upsert(expired_df, scope=changes_df.select(*BASIN_HOUR_KEY))

        status = F.when(F.col("expired"), "expired").otherwise("valid").alias("status")
        clock = advance_clock(
            status_table.stored, batch_df.withColumnRenamed("issued_at", "fetched_at")
        )
        status_table.upsert(
            changes_df.where("renewed_at IS NULL").select(*forecast_cols, status),
            clock=clock,
        )

    readings = inputs.stream("gauge_readings", trigger.files_per_batch)
    stream = track_forecast_changes(readings, inputs.read("stations"))
    log_df = run_stream_to_table(
        log_table, stream, process_batch, trigger, mode="update"
    )
    elapsed_seconds = seconds_between(
        "expired_at", F.lit(status_table.stored.notes["clock"]).cast("timestamp")
    )
    return log_df.withColumn(
        "expired_seconds", F.coalesce("expired_seconds", elapsed_seconds)
    )


def track_forecast_changes(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return a change stream of forecasts that were issued, ``expired`` or renewed after expiry.

    The state is one forecast per basin, with an event-time timeout at the end of its validity.
    """
    stage_series = F.concat_ws("_", "site_role", F.lit(MEASURE_BY_CODE[STAGE_CODE]))
    anchor_sites_df = stations.where(stage_series.isin(*ANCHOR_SERIES)).select(
        "site_id", *BASIN_KEY
    )
    is_stage = (F.col("code") == STAGE_CODE) & F.col("value").isNotNull()
    arrivals_df = join_lookup_table(
        clean_readings(readings), anchor_sites_df, ["site_id"], "left", is_stage
    ).select(
        *BASIN_KEY,
        epoch_hour("ts").alias("hour"),
        F.unix_micros("fetched_at").alias("fetched"),
    )
    event_time = add_hours(
        ceil_to_millisecond(F.timestamp_micros("fetched")), _EVENT_TIME_OFFSET_HOURS
    )
    changes_df = (
        arrivals_df.mapInArrow(validity.first_arrivals, validity.ARRIVAL_SCHEMA)
        .withColumn("event_time", event_time)
        .withWatermark("event_time", f"{_EVENT_TIME_OFFSET_HOURS} hours")
        .groupBy("is_clock", *BASIN_KEY)
        .applyInPandasWithState(
            validity.follow_basin,
            validity.CHANGE_SCHEMA,
            validity.STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    ts = from_epoch_hour(F.col("hour"))
    return changes_df.select(
        "is_clock",
        *BASIN_KEY,
        ts.alias("ts"),
        F.timestamp_micros("issued").alias("issued_at"),
        add_hours(ts, HORIZON_HOURS).alias("valid_ts"),
        "expired",
        F.timestamp_micros("renewed").alias("renewed_at"),
    )
