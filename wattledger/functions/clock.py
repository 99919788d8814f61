"""Date and time helpers that are independent of the session time zone.

Three time zones are involved: timestamps are stored in UTC, a delivery day is a Central European calendar day, and
period labels use London time. Spark's ``to_date``, ``hour`` and ``date_format`` depend on the session time zone, so
these helpers work on epoch seconds instead.
"""

import re
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

UTC = "UTC"
MARKET_ZONE = "Europe/Oslo"
HOME_ZONE = "Europe/London"

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND

Day = date | str


def parse_day(day: Day) -> date:
    """Parse a ``YYYY-MM-DD`` string, or return a date unchanged. Raise ``ValueError`` for any other string."""
    if isinstance(day, date):
        return day
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {day!r}")
    return date.fromisoformat(day)


def day_or_today(day: Day | None) -> date:
    """Return the given date, defaulting to today in ``HOME_ZONE``."""
    return datetime.now(ZoneInfo(HOME_ZONE)).date() if day is None else parse_day(day)


def date_range(first_day: Day, last_day: Day) -> list[date]:
    """Return the dates from ``first_day`` to ``last_day``, inclusive."""
    first = parse_day(first_day)
    last = parse_day(last_day)
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def _local_epoch_seconds(timestamp: Column | str, zone: str) -> Column:
    return unix_seconds(
        timestamp if zone == UTC else from_utc_timestamp(timestamp, zone)
    )


def _extract_time_field(seconds: Column, unit_seconds: int, modulus: int) -> Column:
    return pmod(floor(seconds / unit_seconds), modulus).cast("int")


def _format_hour_minute(seconds: Column) -> Column:
    hour = _extract_time_field(seconds, SECONDS_PER_HOUR, 24)
    minute = _extract_time_field(seconds, 60, 60)
    return concat(lpad(hour, 2, "0"), lit(":"), lpad(minute, 2, "0"))


def local_date(timestamp: Column | str, zone: str = UTC) -> Column:
    """Return the local date of a timestamp in ``zone``."""
    return date_from_unix_date(
        floor(_local_epoch_seconds(timestamp, zone) / SECONDS_PER_DAY).cast("int")
    )


def local_hour(timestamp: Column | str, zone: str) -> Column:
    """Return the local hour (0 to 23) of a timestamp in ``zone``."""
    return _extract_time_field(
        _local_epoch_seconds(timestamp, zone), SECONDS_PER_HOUR, 24
    )


def local_time_to_utc(
    day: Column | str, local_time: time = time.min, zone: str = UTC
) -> Column:
    """Convert a date and local time in ``zone`` to a UTC timestamp. The time defaults to midnight."""
    second_of_day = (
        local_time.hour * SECONDS_PER_HOUR + local_time.minute * 60 + local_time.second
    )
    local_timestamp = timestamp_seconds(
        unix_date(day).cast("bigint") * SECONDS_PER_DAY + second_of_day
    )
    return local_timestamp if zone == UTC else to_utc_timestamp(local_timestamp, zone)


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(hour: Column) -> Column:
    """Convert an :func:`epoch_hour` value to the timestamp at the start of that hour."""
    return timestamp_seconds(hour * SECONDS_PER_HOUR)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds; negative if ``end`` is before ``start``."""
    return unix_micros(end) - unix_micros(start)


def day_minutes(day: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Return the length of a local day in minutes. DST transition days are an hour longer or shorter."""
    micros = micros_between(
        local_time_to_utc(day, zone=zone),
        local_time_to_utc(date_add(day, 1), zone=zone),
    )
    return (micros / MICROS_PER_MINUTE).cast("int")


def window_label(
    start: Column | str, end: Column | str, zone: str = HOME_ZONE
) -> Column:
    """Format a period as ``HH:MM - HH:MM`` in the local time of ``zone``; null if ``end`` is null.

    Do not use labels as keys: the hour in which DST ends in London is labelled ``01:00 - 01:00``.
    """
    return concat(
        _format_hour_minute(_local_epoch_seconds(start, zone)),
        lit(" - "),
        _format_hour_minute(_local_epoch_seconds(end, zone)),
    )


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS+00:00``, adding six fractional digits if the fraction is nonzero."""
    seconds = unix_seconds(timestamp)
    fraction = pmod(unix_micros(timestamp), MICROS_PER_SECOND)
    return concat(
        local_date(timestamp).cast("string"),
        lit(" "),
        _format_hour_minute(seconds),
        lit(":"),
        lpad(_extract_time_field(seconds, 1, 60), 2, "0"),
        when(fraction > 0, concat(lit("."), lpad(fraction, 6, "0"))).otherwise(""),
        lit("+00:00"),
    )
