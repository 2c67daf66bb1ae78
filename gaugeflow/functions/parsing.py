"""Strict parsers for raw source strings. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.config import DASHBOARD_TIMEZONE

# Spark's casts are lenient ("1d" is a number and "2025" a timestamp), so validate the format first.
_DECIMAL = r" *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *"
_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d(\.\d+)?"
_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
_DAYS_AND_HOURS = r"\A[^/]*/P(?:(\d+)D)?(?:T(\d+)H)?\z"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, ignoring leading and trailing spaces."""
    return F.when(
        text.rlike(rf"\A{_DECIMAL}\z"), finite_or_null(text.try_cast("double"))
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and a UTC offset or ``Z``."""
    return _null_unless_matches(text, f"{_DATE}T{_TIME}{_OFFSET}").try_cast("timestamp")


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse a timestamp without a time zone, such as ``2025-11-03T14:00``."""
    return _null_unless_matches(text, rf"{_DATE}T\d\d:\d\d").try_cast("timestamp_ntz")


def parse_export_time(text: Column) -> Column:
    """Parse a timestamp such as ``2025-10-20 14:15:00``, assuming UTC if it has no offset."""
    utc_text = F.concat(_null_unless_matches(text, f"{_DATE} {_TIME}"), F.lit("Z"))
    return F.coalesce(
        _null_unless_matches(text, f"{_DATE} {_TIME}{_OFFSET}"), utc_text
    ).try_cast("timestamp")


def parse_issue_time(text: Column, zone: str = DASHBOARD_TIMEZONE) -> Column:
    """Parse a timestamp such as ``2025-01-31 07:00 PM`` as local time in ``zone``."""
    valid_text = _null_unless_matches(text, rf"{_DATE} (0[1-9]|1[0-2]):[0-5]\d [AP]M")
    as_utc = F.try_to_timestamp(
        F.concat(valid_text, F.lit(" Z")), F.lit("yyyy-MM-dd hh:mm a X")
    )
    return F.to_utc_timestamp(as_utc, zone)


def parse_interval_start(text: Column) -> Column:
    """Parse the start of an ISO 8601 ``start/duration`` interval. The duration is optional."""
    return parse_time(F.substring_index(text, "/", 1))


def interval_hours(text: Column) -> Column:
    """Return the hours in ``start/duration``. Only positive whole days and hours are supported."""

    def parse_group(group: int) -> Column:
        digits = F.concat(F.lit("0"), F.regexp_extract(text, _DAYS_AND_HOURS, group))
        return digits.try_cast("double")

    return F.nullif((parse_group(1) * 24 + parse_group(2)).try_cast("int"), F.lit(0))


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(text, r"\r?\n")
