"""Public holidays as predicates on a date column, valid for any Gregorian year."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MONDAY, THURSDAY, FRIDAY = 0, 3, 4

# Statutory holidays with a fixed date, as (month, day).
CZECH_FIXED_HOLIDAYS = (
    (1, 1),
    (5, 1),
    (5, 8),
    (7, 5),
    (7, 6),
    (9, 28),
    (10, 28),
    (11, 17),
    (12, 24),
    (12, 25),
    (12, 26),
)
US_FIXED_HOLIDAYS = ((1, 1), (6, 19), (7, 4), (11, 11), (12, 25))

# US federal holidays on the nth weekday of a month, as (month, weekday, n); n = -1 means the last occurrence.
US_FLOATING_HOLIDAYS = (
    (1, MONDAY, 3),
    (2, MONDAY, 3),
    (5, MONDAY, -1),
    (9, MONDAY, 1),
    (10, MONDAY, 2),
    (11, THURSDAY, 4),
)


def easter_sunday(year: Column) -> Column:
    """Return the date of Gregorian Easter: the first Sunday after the paschal full moon (Lichtenberg's formula)."""
    century = F.floor(year / 100)
    metonic_year = year % 19
    lunar_correction = (
        15 + F.floor((century * 3 + 3) / 4) - F.floor((century * 8 + 13) / 25)
    )
    full_moon_offset = (metonic_year * 19 + lunar_correction) % 30
    days_after_equinox = full_moon_offset - F.floor(
        (full_moon_offset + F.floor(metonic_year / 11)) / 29
    )
    full_moon = F.date_add(
        F.make_date(year, F.lit(3), F.lit(21)), days_after_equinox.cast("int")
    )
    return F.next_day(full_moon, "Sunday")


def is_czech_holiday(day: Column) -> Column:
    """Check for a Czech fixed-date holiday, Good Friday or Easter Monday. Weekend holidays have no substitute day."""
    return _is_fixed_holiday(day, CZECH_FIXED_HOLIDAYS) | F.datediff(
        day, easter_sunday(F.year(day))
    ).isin(-2, 1)


def is_us_holiday(day: Column) -> Column:
    """Check for a US federal holiday. Saturday holidays are also observed on Friday, and Sunday holidays on Monday."""
    weekday = F.weekday(day)
    observed_friday = (weekday == FRIDAY) & _is_fixed_holiday(
        F.date_add(day, 1), US_FIXED_HOLIDAYS
    )
    observed_monday = (weekday == MONDAY) & _is_fixed_holiday(
        F.date_sub(day, 1), US_FIXED_HOLIDAYS
    )
    floating = [
        (F.month(day) == month) & (weekday == dow) & _is_nth_weekday(day, nth)
        for month, dow, nth in US_FLOATING_HOLIDAYS
    ]
    return reduce(
        or_,
        floating,
        _is_fixed_holiday(day, US_FIXED_HOLIDAYS) | observed_friday | observed_monday,
    )


HOLIDAY_RULES: dict[str, Callable[[Column], Column]] = {
    "us": is_us_holiday,
    "cz": is_czech_holiday,
}


def _is_fixed_holiday(day: Column, holidays: tuple[tuple[int, int], ...]) -> Column:
    return (F.month(day) * 100 + F.dayofmonth(day)).isin(
        [month * 100 + day_of_month for month, day_of_month in holidays]
    )


def _is_nth_weekday(day: Column, nth: int) -> Column:
    if nth == -1:
        return F.datediff(F.last_day(day), day) < 7
    return F.dayofmonth(day).between(7 * nth - 6, 7 * nth)
