"""Stage-to-flow conversion using each site's saved rating parameters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import DEFAULT_RATING, RATING_COLUMNS, STAGE_CODE
from gaugeflow.functions.hydrology import apply_rating, rating_segment
from gaugeflow.operators.revisions import current_readings, keep_latest
from gaugeflow.operators.skew import join_lookup_table
from gaugeflow.sources.ratings import parse_rating_params

COEFFICIENTS = ("low_a", "low_b", "high_a", "high_b")


def has_both_segments() -> Column:
    """Return a condition that is true when all four coefficients are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in COEFFICIENTS))


def resolve_rating_params(stations: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the active rating parameters to each station, with their ``params_id`` and ``origin``.

    Only a site's latest document is used. If it is ``absent`` or ``broken``, all five parameters
    fall back to their defaults, since a curve mixed from two sources would fit neither.
    """
    latest = keep_latest(
        parse_rating_params(documents), ["site_id"], ["saved_at", "params_id"]
    )
    origin = (
        F.when(has_both_segments(), "saved")
        .when(F.col("params_id").isNull(), "absent")
        .otherwise("broken")
    )
    parameters = [
        F.coalesce(F.when(has_both_segments(), F.col(name)), F.lit(default)).alias(name)
        for name, default in DEFAULT_RATING.items()
    ]
    return stations.join(latest, "site_id", "left").select(
        *stations.columns, origin.alias("origin"), "params_id", *parameters
    )


def apply_rollouts(resolved: DataFrame, rollouts: DataFrame | None) -> DataFrame:
    """Override resolved parameters with rolled-out fitted curves that have the same ``params_id``.

    A document saved manually after the rollout takes precedence again, regardless of timestamps.
    """
    if rollouts is None:
        return resolved
    curve = F.struct(
        F.lit("fitted").alias("origin"), "params_id", *RATING_COLUMNS
    ).alias("curve")
    has_rollout = F.col("curve").isNotNull() & F.col("curve.params_id").eqNullSafe(
        F.col("params_id")
    )
    overrides = {
        name: F.when(has_rollout, F.col("curve")[name]).otherwise(F.col(name))
        for name in ("origin", *RATING_COLUMNS)
    }
    joined = resolved.join(rollouts.select("site_id", curve), "site_id", "left")
    return joined.withColumns(overrides).select(*resolved.columns)


def select_curves_to_roll_out(
    active_curves: DataFrame, refitted_curves: DataFrame, rel_tol: float = 1e-12
) -> DataFrame:
    """Return the refitted curves, each with the ``params_id`` of the document it replaces.

    Two fits of the same pairs can differ by floating-point error. The active curve is kept if the
    new one matches it within the relative tolerance ``rel_tol``, which avoids rewriting its history.
    """
    old_curves = active_curves.select(
        "site_id", "params_id", F.array(*RATING_COLUMNS).alias("old")
    )
    new_params = F.array(*RATING_COLUMNS)
    is_close = F.array_min(
        F.zip_with("old", new_params, lambda a, b: F.abs(a - b) <= rel_tol * F.abs(a))
    )
    selected_params = F.when(is_close, F.col("old")).otherwise(new_params)
    return refitted_curves.join(old_curves, "site_id").select(
        "site_id",
        "params_id",
        *(selected_params[i].alias(name) for i, name in enumerate(RATING_COLUMNS)),
    )


def resolve_river_ratings(stations: DataFrame, documents: DataFrame) -> DataFrame:
    """Return rating parameters for river stations only, as flow can't be derived from lake level."""
    river_stations = stations.filter(F.col("site_role") != "lake")
    return resolve_rating_params(river_stations, documents).select(
        "site_id", *RATING_COLUMNS
    )


def get_current_stages(readings: DataFrame) -> DataFrame:
    """Return the latest ``stage`` revision for each site and timestamp in the archive."""
    stages = current_readings(readings.filter(F.col("code") == STAGE_CODE))
    return stages.select("site_id", "ts", F.col("value").alias("stage"))


def estimate_flow_from_stages(stages: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``segment`` and ``flow_est``, keeping only the sites present in ``ratings``."""
    stage = F.col("stage")
    return (
        join_lookup_table(stages, ratings, ["site_id"])
        .withColumns(
            {"segment": rating_segment(stage), "flow_est": apply_rating(stage)}
        )
        .drop(*RATING_COLUMNS)
    )
