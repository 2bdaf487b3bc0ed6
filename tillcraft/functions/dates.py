"""Date, timestamp and period helpers. Time zones are always explicit, never taken from the session."""

from calendar import monthrange
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
GRAINS = ("day", "week", "month", "quarter", "year")
RELATIVE_PERIODS = ("last_month", "last_12_months", "this_quarter", "this_year")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def local_date(timestamp: Column | str, tz: str) -> Column:
    """Return the date of a timestamp in time zone ``tz``."""
    return utc_date(F.from_utc_timestamp(timestamp, tz))


def local_second_of_day(timestamp: Column | str, tz: str) -> Column:
    """Return the wall-clock time of a timestamp in time zone ``tz``, as seconds since midnight."""
    return F.pmod(
        F.unix_seconds(F.from_utc_timestamp(timestamp, tz)), F.lit(SECONDS_PER_DAY)
    )


def local_to_timestamp(
    day: Column | str, second_of_day: Column | int, tz: str
) -> Column:
    """Convert a local date and time of day in time zone ``tz`` to a timestamp."""
    wall_clock = F.timestamp_seconds(
        F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + second_of_day
    )
    return F.to_utc_timestamp(wall_clock, tz)


def format_with_offset(timestamp: Column | str, tz: str) -> Column:
    """Format a timestamp as local time with its UTC offset, e.g. ``2026-01-05 09:30:00+01:00``."""
    second_of_day = local_second_of_day(timestamp, tz)
    offset = F.unix_seconds(F.from_utc_timestamp(timestamp, tz)) - F.unix_seconds(
        timestamp
    )
    return F.format_string(
        "%s %02d:%02d:%02d%s%02d:%02d",
        local_date(timestamp, tz).cast("string"),
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
        F.when(offset < 0, "-").otherwise("+"),
        F.floor(F.abs(offset) / 3600),
        F.floor(F.abs(offset) / 60) % 60,
    )


def period_contains(valid_from: Column, valid_to: Column, day: Column) -> Column:
    """Check whether ``day`` is within the inclusive range. A null end is open-ended; a null start never matches."""
    return (valid_from <= day) & (valid_to.isNull() | (valid_to >= day))


def age_days(since: Column, as_of: Column) -> Column:
    """Return the calendar days from ``since`` to ``as_of``: 0 if ``since`` is in the future, null if it is null."""
    return F.when(since.isNotNull(), F.greatest(F.datediff(as_of, since), F.lit(0)))


def period_start(day: Column, grain: str) -> Column:
    """Truncate ``day`` to the start of its period at the given grain. Trading weeks start on Tuesday."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {GRAINS}")
    if grain == "day":
        return day
    if grain == "week":
        return F.date_sub(F.next_day(day, "Tuesday"), 7)
    return F.trunc(day, grain)


def in_relative_period(day: Column, period: str, as_of: date) -> Column:
    """Check whether ``day`` is in the named period relative to ``as_of``. Periods span whole calendar months."""
    month_start = as_of.replace(day=1)
    period_ranges = {
        "last_month": (add_months(month_start, -1), 1),
        "last_12_months": (add_months(month_start, -12), 12),
        "this_quarter": (add_months(month_start, -((month_start.month - 1) % 3)), 3),
        "this_year": (month_start.replace(month=1), 12),
    }
    if period not in period_ranges:
        raise ValueError(f"unknown period {period!r}; choose from {RELATIVE_PERIODS}")
    start, months = period_ranges[period]
    return (day >= F.lit(start)) & (day < F.lit(add_months(start, months)))


def within_last_days(day: Column, days: int, as_of: date) -> Column:
    """Check whether ``day`` is between ``as_of - days`` and ``as_of``, inclusive."""
    return day.between(F.lit(as_of - timedelta(days=days)), F.lit(as_of))


def add_months(day: date, months: int) -> date:
    """Shift a date by ``months``, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def utc_midnight(day: date) -> datetime:
    """Return the start of ``day`` as a UTC datetime."""
    return datetime.combine(day, time.min, tzinfo=UTC)
