"""Event time arithmetic. Dates and windows use UTC regardless of the session time zone.

Column arguments are passed as column names or SQL expressions.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
SESSION_SECONDS = 1_800

# Inclusive bounds of the supported timestamp range (years 1 to 9999), in epoch seconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def timestamp_literal(value: date | datetime) -> Column:
    """Build a timestamp literal, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return expr(f"TIMESTAMP_LTZ '{value.isoformat()}'")


def is_valid_epoch(epoch_seconds: str) -> Column:
    """Check whether epoch seconds fall within the years 1 to 9999."""
    return expr(f"{epoch_seconds} BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}")


def from_epoch(epoch_seconds: str) -> Column:
    """Convert epoch seconds to a timestamp. Out-of-range values become null to avoid overflow."""
    return when(
        is_valid_epoch(epoch_seconds), expr(f"timestamp_seconds({epoch_seconds})")
    )


def epoch_to_clamped_date(epoch_seconds: str) -> Column:
    """Convert epoch seconds to a UTC date, clamped to the years 1 to 9999."""
    clamped = (
        f"least(greatest({epoch_seconds}, {MIN_EPOCH_SECONDS}), {MAX_EPOCH_SECONDS})"
    )
    return to_utc_date(f"timestamp_seconds(nvl2({epoch_seconds}, {clamped}, NULL))")


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY_SECONDS})))"
    )


def window_start(timestamp: str, window_seconds: int = SESSION_SECONDS) -> Column:
    """Return the start of a timestamp's epoch-aligned tumbling window. Handles pre-1970 values."""
    epoch_seconds = f"unix_seconds({timestamp})"
    return expr(
        f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, {window_seconds}))"
    )


def add_seconds(timestamp: str, seconds: int) -> Column:
    """Truncate a timestamp to whole seconds and add `seconds` to it."""
    return expr(f"timestamp_seconds(unix_seconds({timestamp}) + {seconds})")


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return expr(f"unix_seconds({end}) - unix_seconds({start})")
