"""Timestamp arithmetic on epoch offsets, so results don't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.config import DASHBOARD_TIMEZONE

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND


def epoch_hour(ts: Column | str) -> Column:
    """Convert ``ts`` to hours since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR)


def from_epoch_hour(hour: Column) -> Column:
    """Convert hours since the Unix epoch to a timestamp."""
    return F.timestamp_seconds(hour * SECONDS_PER_HOUR)


def hour_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC hour."""
    return from_epoch_hour(epoch_hour(ts))


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to ``ts``, regardless of DST transitions."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(hours).cast("long") * MICROS_PER_HOUR
    )


def ceil_to_millisecond(ts: Column | str) -> Column:
    """Round ``ts`` up so a millisecond-precision watermark passes a deadline when ``ts`` does."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.pmod(-F.unix_micros(ts), F.lit(1_000))
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries between ``start`` (exclusive) and ``end`` (inclusive)."""
    return epoch_hour(end) - epoch_hour(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    )


def day_start(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC on ``date``."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def local_date(ts: Column | str, zone: str = DASHBOARD_TIMEZONE) -> Column:
    """Return the date of a timestamp in ``zone``."""
    return utc_date(F.from_utc_timestamp(ts, zone))


def ntz_to_utc(clock: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    since_epoch = clock - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds(since_epoch.cast("decimal(18,6)"))


def normalize_zone(clock: Column, zone: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as local time in ``zone``.

    Ambiguous times resolve to the earlier instant; nonexistent times shift forward by the DST gap.
    """
    return F.to_utc_timestamp(ntz_to_utc(clock), zone)


def local_issue_time(ts: Column | str, zone: str = DASHBOARD_TIMEZONE) -> Column:
    """Format a timestamp in local time for the dashboard, e.g. ``2025-01-31 07:00 PM``."""
    second_of_day = F.pmod(
        F.unix_seconds(F.from_utc_timestamp(ts, zone)), SECONDS_PER_DAY
    )
    hour = F.floor(second_of_day / SECONDS_PER_HOUR)
    time_of_day = F.format_string(
        " %02d:%02d %s",
        (hour + 11) % 12 + 1,
        F.floor(second_of_day / 60) % 60,
        F.when(hour < 12, "AM").otherwise("PM"),
    )
    return F.concat(local_date(ts, zone).cast("string"), time_of_day)
