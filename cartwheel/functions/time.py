"""Time helpers that do not depend on the session time zone.

Calendar days, hours, minutes and weeks are computed from the microsecond
epoch value of an instant, so a UTC day is a UTC day whatever
``spark.sql.session.timeZone`` says.  All are JVM-side expressions.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def utc_day(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / MICROS_PER_DAY).cast("int"))


def truncate_micros(ts, unit_micros: int) -> Column:
    """Instant truncated down to a whole multiple of ``unit_micros`` since the epoch."""
    return F.timestamp_micros(F.floor(epoch_micros(ts) / unit_micros) * unit_micros)


def utc_hour(ts) -> Column:
    return truncate_micros(ts, MICROS_PER_HOUR)


def utc_minute(ts) -> Column:
    return truncate_micros(ts, MICROS_PER_MINUTE)


def utc_week_start(ts) -> Column:
    """Monday (UTC) of the week holding an instant; 1970-01-01 was a Thursday."""
    day_number = F.floor(epoch_micros(ts) / MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(day_number - F.pmod(day_number + 3, F.lit(7)))


def calendar_days_between(earlier, later) -> Column:
    """Whole UTC calendar days from the date of ``earlier`` to the date of ``later``."""
    return (F.unix_date(utc_day(later)) - F.unix_date(utc_day(earlier))).cast("bigint")


def whole_seconds_between(earlier, later) -> Column:
    """Elapsed seconds from ``earlier`` to ``later``, rounded toward negative infinity."""
    return F.floor((epoch_micros(later) - epoch_micros(earlier)) / MICROS_PER_SECOND).cast("bigint")


def instant(value) -> datetime:
    """A timezone-aware UTC datetime from an ISO-8601 string or a datetime.

    A string or datetime without a zone is taken as UTC.
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_lit(value) -> Column:
    """A timestamp literal for an instant given as ISO-8601 text or a datetime."""
    return F.lit(instant(value))
