"""Streaming jobs over gauge and rain readings.

Unless a job states otherwise, its output table is independent of row arrival order and of
micro-batch boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.config import LOOKBACK_DAYS, SATURATION_HOURS
from gaugeflow.functions.clock import add_hours, epoch_hour, hour_start, normalize_zone
from gaugeflow.incremental.keyed_table import KeyedTable
from gaugeflow.incremental.progress import advance_clock
from gaugeflow.incremental.revision_log import RevisionLog
from gaugeflow.operators.calibration import pair_stage_flow
from gaugeflow.operators.hourly import BASIN_SERIES_KEY, RAIN_LOCATION_KEY
from gaugeflow.operators.network import (
    is_stage_or_flow,
    add_series_names,
    join_rain_locations,
)
from gaugeflow.operators.rating import estimate_flow_from_stages, resolve_river_ratings
from gaugeflow.operators.revisions import (
    ARCHIVE_ORDER_COLUMNS,
    POINT_ORDER_COLUMNS,
    RAIN_KEY,
    READING_KEY,
    clean_rain,
    clean_readings,
    first_revision_agg,
)
from gaugeflow.operators.skew import join_lookup_table
from gaugeflow.operators.timeseries import explode_hours, resample_mean
from gaugeflow.session import materialize
from gaugeflow.sources.gauges import gauge_entries, filter_valid_time_points
from gaugeflow.sources.store import Outputs
from gaugeflow.sources.tables import Inputs
from gaugeflow.streaming.runner import (
    TriggerConfig,
    current_batch_id,
    run_stream_to_table,
)


def stream_gauge_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest gauge responses into a table of latest readings by series; quarantine malformed ones."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    table = RevisionLog(
        outputs.table("live_readings", time="ts", key="basin_id"),
        [*BASIN_SERIES_KEY, "ts"],
        POINT_ORDER_COLUMNS,
    )
    quarantine_table = outputs.table(
        "unreadable_responses", time="fetched_at", key="payload_id"
    )

    def process_batch(payloads: DataFrame) -> None:
        entries = materialize(gauge_entries(payloads).drop("raw_time", "raw_value"))
        malformed = entries.filter(~F.col("readable")).select(
            "payload_id", "site_id", "fetched_at"
        )
        quarantine_table.upsert(malformed, scope=malformed)

        points = add_series_names(
            filter_valid_time_points(entries), inputs.read("stations")
        )
        table.add(points.select(*BASIN_SERIES_KEY, "ts", "value", *POINT_ORDER_COLUMNS))

    stream = inputs.stream("gauge_payloads", pace.files_per_batch)
    return run_stream_to_table(table, stream, process_batch, pace).drop("point_index")


def stream_hourly_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    accept_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Upsert hourly gauge means, accepting rows fetched up to ``accept_days`` days late."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    table = KeyedTable(
        outputs.table("live_hourly_means/means", time="ts", key="basin_id"),
        [*BASIN_SERIES_KEY, "ts"],
    )
    sensor_hour_key = ["site_id", "code", "hour"]
    revision_log = RevisionLog(
        outputs.table("live_hourly_means/readings", time="hour", key="site_id"),
        keys=[*sensor_hour_key, "ts"],
        rank=ARCHIVE_ORDER_COLUMNS,
    )

    def process_batch(batch: DataFrame) -> None:
        stations = inputs.read("stations")
        affected_keys, latest_readings = revision_log.absorb(batch, sensor_hour_key)
        # An hour has few readings, so partial aggregation would barely reduce a task's row count.
        means = add_series_names(
            resample_mean(
                *revision_log.stored.gather(latest_readings, sensor_hour_key)
            ),
            stations,
        )
        table.upsert(
            means.select(*BASIN_SERIES_KEY, "ts", "value", "n_readings"),
            scope=add_series_names(affected_keys, stations).select(
                *BASIN_SERIES_KEY, F.col("hour").alias("ts")
            ),
        )

    stream = (
        clean_readings(inputs.stream("gauge_readings", pace.files_per_batch))
        .filter(
            is_stage_or_flow()
            & (F.col("fetched_at") <= add_hours("ts", 24 * accept_days))
        )
        .withColumn("hour", hour_start("ts"))
    )
    return run_stream_to_table(table, stream, process_batch, pace)


def stream_closed_hours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    wait_hours: int = 2,
) -> DataFrame:
    """Append each gauge hour's final mean exactly once, after waiting ``wait_hours`` for late data.

    Readings are deduplicated to their first revision. The maximum ``fetched_at`` is the watermark
    that closes hours, so batches must arrive in that order. A watermark on ``ts`` would let one
    sensor with clock skew close the hours of all sensors. Only readings of open hours are kept as
    state. Rows that were fetched on time but arrive after their hour has closed are written to
    ``reports/missed_closed_hours``.
    """
    outputs = Outputs(spark, out_dir)
    closed_table = outputs.table("closed_hours/means", time="ts", key="site_id")
    compacting_log = RevisionLog(closed_table, READING_KEY, rank=["n_readings"])
    pending_table = outputs.table("closed_hours/waiting")
    late_table = outputs.table("reports/missed_closed_hours", time="fetched_at")
    deadline = add_hours(hour_start("ts"), 1 + wait_hours)

    def is_closed(watermark: str | None) -> Column:
        return (
            deadline < F.lit(watermark).cast("timestamp") if watermark else F.lit(False)
        )

    def process_batch(batch: DataFrame) -> None:
        watermark = advance_clock(pending_table, batch)
        on_time = batch.filter(F.col("fetched_at") <= deadline)
        was_closed = is_closed(pending_table.notes.get("clock"))
        late_rows = on_time.filter(was_closed)
        open_rows = on_time.filter(~was_closed)
        if pending_table.exists:
            open_rows = open_rows.unionByName(pending_table.read())
            if (
                pending_table.notes.get("batch") != current_batch_id.get()
                and not late_rows.isEmpty()
            ):
                RevisionLog(
                    late_table, [*READING_KEY, "fetched_at"], rank=["value"]
                ).add(late_rows)
        deduplicated = open_rows.groupBy(*READING_KEY).agg(
            first_revision_agg().alias("first")
        )
        deduplicated = deduplicated.select(*READING_KEY, "first.*")
        # After a failure between the two writes, the closed table's watermark prevents duplicates.
        newly_closed = deduplicated.filter(
            is_closed(watermark) & ~is_closed(closed_table.notes.get("clock"))
        )
        compacting_log.add(
            resample_mean(newly_closed, ["site_id", "code"]), clock=watermark
        )
        pending_table.replace(
            deduplicated.filter(~is_closed(watermark)),
            clock=watermark,
            batch=current_batch_id.get(),
        )

    stream = clean_readings(
        Inputs(spark, data_dir).stream("gauge_readings", pace.files_per_batch)
    )
    return run_stream_to_table(closed_table, stream, process_batch, pace)


def stream_rain_saturation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each location's latest hourly rainfall and its trailing 72-hour total."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    table = outputs.table("live_saturation/totals", key="location_id")
    revision_log = RevisionLog(
        outputs.table("live_saturation/readings", time="ts", key="location_id"),
        keys=RAIN_KEY,
        rank=["fetched_at", "precip_mm"],
    )

    def process_batch(batch: DataFrame) -> None:
        hours = revision_log.add(batch).select("location_id", "ts")
        if table.exists:
            existing_totals = table.matching(hours.select("location_id").distinct())
            hours = hours.union(existing_totals.select("location_id", "ts"))
        latest_hours = materialize(
            hours.groupBy("location_id").agg(F.max("ts").alias("newest_ts"))
        )
        end_hour = epoch_hour("newest_ts")
        window_hours = explode_hours(
            latest_hours, end_hour - SATURATION_HOURS + 1, end_hour
        ).drop("newest_ts")
        latest_precip = F.when(F.col("ts") == F.col("newest_ts"), F.col("precip_mm"))
        totals = (
            join_lookup_table(
                revision_log.current(window_hours), latest_hours, ["location_id"]
            )
            .groupBy(*RAIN_LOCATION_KEY, F.col("newest_ts").alias("ts"))
            .agg(
                F.sum(latest_precip).alias("precip_mm"),
                F.sum("precip_mm").alias("saturation_mm"),
            )
            .fillna(0.0, ["precip_mm", "saturation_mm"])
        )
        table.upsert(totals, scope=latest_hours.select("location_id"))

    rain = clean_rain(inputs.stream("rain_readings", pace.files_per_batch))
    hour = hour_start(normalize_zone(F.col("local_time"), F.col("time_zone")))
    stream = join_rain_locations(rain, inputs.read("rain_locations")).withColumn(
        "ts", hour
    )
    return run_stream_to_table(table, stream.drop("time_zone"), process_batch, pace)


def stream_rating_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each measured stage-flow pair with the flow estimated from the saved rating curve.

    Stage and flow may arrive arbitrarily far apart, and a revision updates or deletes the pair.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    table = KeyedTable(
        outputs.table("live_rating_check/pairs", time="ts", key="site_id"),
        ["site_id", "ts"],
    )
    revision_log = RevisionLog(
        outputs.table("live_rating_check/readings", time="ts", key="site_id"),
        keys=READING_KEY,
        rank=ARCHIVE_ORDER_COLUMNS,
    )
    rating_params = inputs.read_optional("rating_params")
    ratings = materialize(resolve_river_ratings(inputs.read("stations"), rating_params))

    def process_batch(batch: DataFrame) -> None:
        affected_keys, latest_readings = revision_log.absorb(batch, ["site_id", "ts"])
        estimates = estimate_flow_from_stages(
            pair_stage_flow(latest_readings), ratings
        ).drop("segment")
        with_ratio = estimates.withColumn(
            "flow_ratio", F.try_divide("flow_est", "flow")
        )
        table.upsert(with_ratio, scope=affected_keys)

    stream = clean_readings(inputs.stream("gauge_readings", pace.files_per_batch))
    return run_stream_to_table(
        table, stream.filter(is_stage_or_flow()), process_batch, pace
    )


def stream_silent_stations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    silent_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Track each station's latest reading time, and flag it after ``silent_days`` days without one.

    The watermark is the maximum ``fetched_at`` across all sites, so rows from other sites can
    cause a station to be flagged as silent.
    """
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, out_dir).table("live_station_status")
    timestamp_columns = ["last_ts", "last_fetched_at"]

    def process_batch(updates: DataFrame) -> None:
        updates = materialize(updates)
        watermark = advance_clock(table, updates)
        site_times = updates.select("site_id", *timestamp_columns)
        if table.exists:
            site_times = site_times.union(
                table.read().select("site_id", *timestamp_columns)
            )
        latest_times = site_times.groupBy("site_id").agg(
            *[F.max(name).alias(name) for name in timestamp_columns]
        )
        is_stale = add_hours("last_ts", 24 * silent_days) < F.lit(watermark).cast(
            "timestamp"
        )
        stations = inputs.read("stations").select("site_id", "basin_id", "site_role")
        status = stations.join(latest_times, "site_id", "left")
        table.replace(
            status.withColumn("silent", F.col("last_ts").isNull() | is_stale),
            clock=watermark,
        )

    latest_per_site = (
        inputs.stream("gauge_readings", pace.files_per_batch)
        .groupBy("site_id")
        .agg(
            F.max(F.when(is_stage_or_flow(), F.col("ts"))).alias("last_ts"),
            F.max(F.when(is_stage_or_flow(), F.col("fetched_at"))).alias(
                "last_fetched_at"
            ),
            F.max("fetched_at").alias("fetched_at"),
        )
    )
    return run_stream_to_table(
        table, latest_per_site, process_batch, pace, mode="update"
    )
