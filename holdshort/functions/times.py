"""UTC time arithmetic on epoch microseconds, independent of the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def floor_datetime(dt: datetime, interval: timedelta) -> datetime:
    """Round a Python datetime down to an interval boundary, like :func:`floor_time`."""
    return dt - (dt - EPOCH) % interval


def floor_time(ts: Column | str, interval: timedelta) -> Column:
    """Round ``ts`` down to an epoch-aligned interval boundary."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(interval))))


def ceil_time(ts: Column | str, interval: timedelta) -> Column:
    """Return the first interval boundary at or after ``ts``."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros + pmod(-epoch_micros, lit(micros(interval))))


def shift_time(ts: Column | str, offset: timedelta) -> Column:
    """Shift ``ts`` by exactly ``offset``, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(ts) + micros(offset))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of ``ts``."""
    return date_from_unix_date(
        (unix_seconds(floor_time(ts, DAY)) / DAY.total_seconds()).cast("int")
    )


def period_of_day(ts: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals since UTC midnight, e.g. the hour of day for :data:`HOUR`."""
    return floor(pmod(unix_micros(ts), lit(micros(DAY))) / micros(interval))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact difference in microseconds, for comparisons with :func:`micros`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the unrounded difference in seconds."""
    return micros_between(start, end) / 1e6


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the unrounded difference in minutes."""
    return micros_between(start, end) / 6e7
