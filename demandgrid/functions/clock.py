"""Arithmetic on wall-clock timestamps.

All timestamps are ``timestamp_ntz`` and every day has 24 hours. ``date_trunc``, ``date_format`` and
``timestampdiff`` convert through the session time zone and shift timestamps that fall into a daylight-saving gap,
so these expressions avoid them and are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(time: Column | str) -> Column:
    return F.col(time) if isinstance(time, str) else time


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def hours_interval(num_hours: Column | int) -> Column:
    """Return an interval of ``num_hours`` hours."""
    return F.lit(timedelta(hours=1)) * num_hours


def day_start(time: Column | str) -> Column:
    return _to_column(time).cast("date").cast("timestamp_ntz")


def hour_start(time: Column | str) -> Column:
    return day_start(time) + hours_interval(F.hour(time))


def week_start(time: Column | str) -> Column:
    """Truncate the timestamp to the start of its week (Monday 00:00)."""
    return F.trunc(_to_column(time).cast("date"), "week").cast("timestamp_ntz")


def month_start(time: Column | str) -> Column:
    return F.trunc(_to_column(time).cast("date"), "month").cast("timestamp_ntz")


def epoch_hours(time: Column | str) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00."""
    return F.unix_date(_to_column(time).cast("date")).cast("bigint") * 24 + F.hour(time)


def from_epoch_hours(hours: Column) -> Column:
    """Convert hours since the epoch to a timestamp. Inverse of :func:`epoch_hours`."""
    return timestamp_literal(datetime(1970, 1, 1)) + hours_interval(hours)


def epoch_seconds(time: Column | str) -> Column:
    """Return the seconds since 1970-01-01 00:00, including the fractional part."""
    seconds = (_to_column(time) - timestamp_literal(datetime(1970, 1, 1))).cast(
        "decimal(18,6)"
    )
    return seconds.cast("double")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return F.floor((_to_column(end) - _to_column(start)).cast("decimal(18,6)")).cast(
        "bigint"
    )


def format_iso_timestamp(time: Column | str) -> Column:
    """Format the timestamp as ``YYYY-MM-DDTHH:MM:SS``."""
    truncated = F.substring_index(_to_column(time).cast("string"), ".", 1)
    return F.replace(truncated, F.lit(" "), F.lit("T"))
