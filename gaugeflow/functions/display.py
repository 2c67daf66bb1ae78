"""Display formatting for forecasts and check results."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Splits a fraction into high and low bits that can each be scaled without rounding error.
_SPLIT_FACTOR = float(2**26)


def trend_direction(current: Column, projected: Column) -> Column:
    """Return ``up`` if the projection is at least the current value, or ``down`` if it is lower."""
    return F.when(projected >= current, "up").when(projected < current, "down")


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a double to 1-4 decimals, rounding its exact binary value half away from zero.

    Spark's ``round`` and ``format_string`` round the shortest decimal representation instead, which
    turns 2.675 (stored as 2.67499...) into 2.68 where a browser shows 2.67.
    """
    scale = 10**decimals
    integer_part = F.abs(value).try_cast("long")
    fraction = F.abs(value) % 1
    fraction_high = F.floor(fraction * _SPLIT_FACTOR) / _SPLIT_FACTOR
    truncated = F.floor(fraction * scale)
    midpoint_diff = (fraction_high * scale - (truncated + 0.5)) + (
        fraction - fraction_high
    ) * scale
    rounded = truncated + (midpoint_diff >= 0).cast("long")
    formatted = F.format_string(
        f"%s%d.%0{decimals}d",
        F.when(value < 0, "-").otherwise(""),
        integer_part + (rounded == scale).cast("long"),
        rounded % scale,
    )
    overflow_fallback = F.format_string(f"%.{decimals}f", value)
    return F.when(integer_part.isNotNull(), formatted).when(
        value.isNotNull(), overflow_fallback
    )


def format_by_unit(value: Column, unit: Column) -> Column:
    """Format values in feet with two decimals and all other units with one."""
    return F.when(unit.contains("ft"), format_fixed_point(value, 2)).otherwise(
        format_fixed_point(value, 1)
    )


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return F.array_compact(
        F.array(*[F.when(conditions[n], n) for n in sorted(conditions)])
    )
