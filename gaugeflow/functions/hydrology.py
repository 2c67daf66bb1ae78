"""Hydrology formulas: rating curves, lake headroom and seasonality."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.config import SPILLWAY_FEET
from gaugeflow.functions.parsing import finite_or_null


def power_law_flow(stage: Column, segment: str) -> Column:
    """Compute a rating segment's unscaled flow from columns ``{segment}_a`` and ``{segment}_b``."""
    return F.col(f"{segment}_a") * F.pow(stage, F.col(f"{segment}_b"))


def rating_segment(stage: Column) -> Column:
    """Label a stage ``low`` up to the row's ``breakpoint``, ``high`` above it, ``none`` if dry."""
    segment = F.when(stage <= F.col("breakpoint"), "low").otherwise("high")
    return F.when(stage > 0, segment).otherwise("none")


def apply_rating(stage: Column, missing: float | None = 0.0) -> Column:
    """Convert stage to flow using the rating parameters on the same row.

    The high segment is rescaled to match the low segment at the breakpoint, keeping the curve
    continuous. Returns 0 for a dry gauge, ``missing`` for a null stage and null for a non-finite
    result.
    """
    break_stage = F.col("breakpoint")
    continuity_factor = F.coalesce(
        F.try_divide(
            power_law_flow(break_stage, "low"), power_law_flow(break_stage, "high")
        ),
        F.lit(1.0),
    )
    return finite_or_null(
        F.when(stage.isNull(), F.lit(missing).cast("double"))
        .when(stage <= 0, 0.0)
        .when(stage <= break_stage, power_law_flow(stage, "low"))
        .otherwise(power_law_flow(stage, "high") * continuity_factor)
    )


def headroom(height: Column, level: float = SPILLWAY_FEET) -> Column:
    """Return the lake's distance below the spillway, floored at 0. Null if ``height`` is null."""
    return F.when(height < level, level - height).when(height >= level, 0.0)


def seasonal_cycle(day_of_year: Column) -> Column:
    """Encode the day of year as a sine wave with a 365-day period."""
    return F.sin(2 * math.pi * day_of_year / 365)
