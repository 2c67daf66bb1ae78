"""Data quality checks on the sources: rejected responses, sensor outages, flatlines, late data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.config import LOOKBACK_DAYS, MEASURE_BY_CODE
from gaugeflow.functions.clock import (
    SECONDS_PER_DAY,
    add_hours,
    epoch_hour,
    hours_between,
    seconds_between,
    utc_date,
)
from gaugeflow.operators.hourly import BASIN_SERIES_KEY
from gaugeflow.operators.network import is_stage_or_flow
from gaugeflow.operators.revisions import (
    RESPONSE_ORDER_COLUMNS,
    current_readings,
    first_revision_agg,
    keep_latest,
)
from gaugeflow.operators.skew import join_lookup_table
from gaugeflow.operators.timeseries import hourly_window
from gaugeflow.sources.gauges import gauge_entries
from gaugeflow.sources.weather import outlook_entries, rain_entries

SENSOR_KEY = ("site_id", "code")
_SLICE_HOURS = 6


def flag_listed_sites(payloads: DataFrame, stations: DataFrame) -> DataFrame:
    """Add a ``listed`` flag that is true when the row's site is in ``stations``."""
    listed_sites = stations.select("site_id", F.lit(True).alias("listed"))
    return join_lookup_table(payloads, listed_sites, ["site_id"], "left").fillna(
        False, ["listed"]
    )


def find_rejected_gauge_data(payloads: DataFrame, stations: DataFrame) -> DataFrame:
    """Return invalid gauge responses and invalid stage or flow points, each with a ``reason``.

    A response that is rejected entirely has an empty ``code`` and a ``point_index`` of -1.
    """
    is_bad_response = ~F.col("readable") | ~F.col("listed")
    is_point = is_stage_or_flow() & F.col("point_index").isNotNull()
    reason = (
        F.when(~F.col("readable"), "malformed")
        .when(~F.col("listed"), "unlisted_site")
        .when(is_point & F.col("ts").isNull(), "bad_time")
        .when(is_point & F.col("value").isNull(), "bad_value")
    )
    validated = gauge_entries(flag_listed_sites(payloads, stations)).select(
        "payload_id",
        F.when(is_bad_response, "").otherwise(F.col("code")).alias("code"),
        F.when(is_bad_response, -1)
        .otherwise(F.col("point_index"))
        .alias("point_index"),
        "site_id",
        reason.alias("reason"),
        *[
            F.when(~is_bad_response, F.col(name)).alias(name)
            for name in ("raw_time", "raw_value")
        ],
    )
    return validated.dropna(subset="reason").distinct()


def classify_latest_responses(
    sources: DataFrame, payloads: DataFrame, kind: str
) -> DataFrame:
    """Return the status of the latest response for each id in the single-column ``sources``.

    ``kind`` is ``gauge``, ``rain`` or ``outlook``. Only the latest responses are parsed.
    """
    parse_entries, time_col = {
        "gauge": (gauge_entries, "ts"),
        "rain": (rain_entries, "local_time"),
        "outlook": (outlook_entries, "ts"),
    }[kind]
    (key,) = sources.columns
    latest = keep_latest(
        payloads, [key], RESPONSE_ORDER_COLUMNS, F.count("*").alias("n_payloads")
    )
    point_counts = (
        parse_entries(latest)
        .groupBy(key, "n_payloads", "payload_id", "fetched_at", "readable")
        .agg(F.count(time_col).alias("n_points"))
    )
    status = (
        F.when(F.col("payload_id").isNull(), "missing")
        .when(~F.col("readable"), "malformed")
        .when(F.col("n_points") == 0, "empty")
        .otherwise("ok")
    )
    return sources.join(point_counts, key, "left").select(
        F.lit(kind).alias("kind"),
        F.col(key).cast("string").alias("source_id"),
        F.coalesce("n_payloads", F.lit(0)).alias("n_payloads"),
        "payload_id",
        "fetched_at",
        status.alias("status"),
        F.coalesce("n_points", F.lit(0)).alias("n_points"),
    )


def find_outages(grid: DataFrame) -> DataFrame:
    """Return each run of null hours in a dense gauge grid, with the values before and after it."""
    window = hourly_window(BASIN_SERIES_KEY)
    null_hours = grid.withColumns(
        {
            # The running count of non-null values is constant within a gap, so it is the run ID.
            "run": F.count("value").over(window),
            "before": F.lag("value").over(window),
            "after": F.lead("value").over(window),
        }
    ).filter(F.col("value").isNull())
    is_leading = F.max("before").isNull()
    is_trailing = F.max("after").isNull()
    kind = (
        F.when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
    )
    outages = null_hours.groupBy(*BASIN_SERIES_KEY, "run").agg(
        F.min("ts").alias("start_ts"),
        add_hours(F.max("ts"), 1).alias("end_ts"),
        F.count("*").alias("n_hours"),
        F.max("before").alias("value_before"),
        F.max("after").alias("value_after"),
        kind.otherwise("inner").alias("kind"),
    )
    return outages.drop("run")


def compute_sensor_health(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute coverage, invalid value counts, longest gap and longest flatline per listed sensor.

    Gaps and runs require ordered readings. They are computed within time slices of a few hours and
    then merged across slices, so no task sorts a sensor's full history.
    """
    listed_readings = join_lookup_table(
        readings.filter(is_stage_or_flow()), stations.select("site_id"), ["site_id"]
    )
    slices = current_readings(listed_readings).withColumn(
        "slice", F.floor(epoch_hour("ts") / _SLICE_HOURS)
    )
    health = _merge_slice_profiles(_profile_slices(slices))
    sensors = stations.select(
        "site_id", F.explode(F.lit(list(MEASURE_BY_CODE))).alias("code"), "basin_id"
    )
    count_cols = [
        "n_readings",
        "n_null",
        "n_nonpositive",
        "n_hours",
        "longest_flat_run",
    ]
    return sensors.join(health, list(SENSOR_KEY), "left").fillna(0, count_cols)


def _profile_slices(slices: DataFrame) -> DataFrame:
    """Aggregate per sensor and slice, keeping the boundary values needed to merge slices."""
    # Null readings form a separate group, for which only the count is used.
    partition_cols = [*SENSOR_KEY, "slice", "has_value"]
    window = Window.partitionBy(*partition_cols).orderBy("ts")
    with_changes = slices.withColumn(
        "has_value", F.col("value").isNotNull()
    ).withColumns(
        {
            "place": F.row_number().over(window).cast("long"),
            "previous_ts": F.lag("ts").over(window),
            "changed": ~F.col("value").eqNullSafe(F.lag("value").over(window)),
        }
    )
    run_start = F.max(F.when(F.col("changed"), F.col("place"))).over(window)
    run_length = F.col("place") - F.col("run_start") + 1
    return (
        with_changes.withColumn("run_start", run_start)
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("value") <= 0).alias("n_nonpositive"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min_by("value", "ts").alias("first_value"),
            F.max_by("value", "ts").alias("last_value"),
            F.count_if(hours_between("previous_ts", "ts") > 0).alias("hour_changes"),
            F.max(seconds_between("previous_ts", "ts")).alias("longest_gap"),
            F.max(run_length).alias("longest_run"),
            F.count_if(F.col("run_start") == 1).alias("opening_run"),
            F.max("run_start").alias("closing_run_start"),
        )
    )


def _merge_slice_profiles(profiles: DataFrame) -> DataFrame:
    """Merge slice profiles, accounting for gaps, hours and runs that span slice boundaries."""
    window = Window.partitionBy(*SENSOR_KEY, "has_value").orderBy("slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    with_previous = profiles.repartition(*SENSOR_KEY).withColumns(
        {
            "offset": F.sum("n").over(window) - F.col("n"),
            "previous_ts": F.lag("last_ts").over(window),
            "continues": F.col("first_value").eqNullSafe(
                F.lag("last_value").over(window)
            ),
        }
    )
    starts_new_run = (F.col("closing_run_start") > 1) | ~F.col("continues")
    last_run_start = F.max(
        F.when(starts_new_run, F.col("offset") + F.col("closing_run_start"))
    )
    carried_length = F.when(
        F.col("continues"), F.col("offset") + 1 - last_run_start.over(preceding_window)
    )
    starts_new_hour = ~epoch_hour("first_ts").eqNullSafe(epoch_hour("previous_ts"))

    def when_has_value(column: Column | str) -> Column:
        return F.when(
            F.col("has_value"), F.col(column) if isinstance(column, str) else column
        )

    longest_gap = F.greatest("longest_gap", seconds_between("previous_ts", "first_ts"))
    longest_run = F.greatest("longest_run", F.col("carried") + F.col("opening_run"))
    return (
        with_previous.withColumn("carried", carried_length)
        .groupBy(*SENSOR_KEY)
        .agg(
            F.sum("n").alias("n_readings"),
            F.sum(F.when(~F.col("has_value"), F.col("n"))).alias("n_null"),
            F.sum("n_nonpositive").alias("n_nonpositive"),
            F.min(when_has_value("first_ts")).alias("first_ts"),
            F.max(when_has_value("last_ts")).alias("last_ts"),
            F.sum(
                when_has_value(F.col("hour_changes") + starts_new_hour.cast("long"))
            ).alias("n_hours"),
            F.max(when_has_value(longest_gap)).alias("longest_gap_seconds"),
            F.max(when_has_value(longest_run)).alias("longest_flat_run"),
        )
    )


def compute_delivery_profile(
    readings: DataFrame, refetch_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute first-arrival latency and revision statistics for each sensor."""
    deduplicated = current_readings(
        readings, first_revision_agg().alias("first"), F.count("*").alias("n")
    )
    delay = seconds_between("ts", "first.fetched_at")
    return deduplicated.groupBy(*SENSOR_KEY).agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_readings"),
        F.count_if(~F.col("value").eqNullSafe(F.col("first.value"))).alias("n_revised"),
        F.max(F.abs(F.col("value") - F.col("first.value"))).alias("max_revision"),
        F.avg(delay).alias("mean_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
        F.count_if(delay > refetch_days * SECONDS_PER_DAY).alias("n_beyond_refetch"),
    )


def estimate_daily_coverage(readings: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Count rows and approximate distinct sites and readings per UTC date and code.

    Only HyperLogLog sketches are shuffled. Their standard error is about
    ``2 ** (-sketch_bits / 2)``.
    """

    def approx_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), sketch_bits)
        )

    return readings.groupBy(utc_date("ts").alias("reading_date"), "code").agg(
        F.count("*").alias("n_rows"),
        approx_distinct("site_id").alias("approx_sites"),
        approx_distinct("site_id", "ts").alias("approx_readings"),
    )
