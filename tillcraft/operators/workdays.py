"""Working-day arithmetic that uses calendar ordinals instead of range joins."""

from functools import lru_cache
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.errors import Refused
from tillcraft.functions.numbers import integer_array
from tillcraft.sources.world import World


class WorkingDays:
    """Working-day calendar built from ``date_dim``: Monday to Friday, excluding holidays.

    The weekday is derived from the date, since the stored weekday and weekend columns may be wrong. Dates outside
    the calendar are not working days.
    """

    def __init__(self, world: World):
        self._world = world

    def ordinal(self, day: Column) -> Column:
        """Count the working days from the start of the calendar through ``day``, without a join."""
        first_month, masks = _month_bitmasks(self._world["date_dim"])
        prefix_sums = list(accumulate((mask.bit_count() for mask in masks), initial=0))
        month_index = _month_number(day) - first_month
        month_to_date_mask = F.shiftleft(_day_bit(day), 1) - 1
        day_count = integer_array(prefix_sums)[month_index] + F.bit_count(
            integer_array(masks)[month_index].bitwiseAND(month_to_date_mask)
        )
        return (
            F.when(month_index < 0, 0)
            .when(month_index >= len(masks), prefix_sums[-1])
            .otherwise(day_count)
        )

    def between(self, start_date: Column, end_date: Column) -> Column:
        """Count the working days in ``(start_date, end_date]``. Never negative, and null if either date is null."""
        return (
            F.when(end_date <= start_date, 0)
            .otherwise(self.ordinal(end_date) - self.ordinal(start_date))
            .cast("int")
        )

    def shift(
        self, df: DataFrame, day: Column, offset: Column | int, output_col: str
    ) -> DataFrame:
        """Add the date ``offset`` working days after ``day``, or null if it falls outside the calendar.

        A negative offset gives the working day that is followed by that many working days, up to and including ``day``.
        """
        working_days = _filter_working_days(self._world["date_dim"])
        ordinals = working_days.select(
            self.ordinal(F.col("d_date")).alias("_ordinal"),
            F.col("d_date").alias(output_col),
        )
        ordinals = self._world.broadcast_if_small(ordinals, "date_dim")
        return df.join(
            ordinals, self.ordinal(day) + offset == F.col("_ordinal"), "left"
        ).drop("_ordinal")


def _filter_working_days(calendar: DataFrame) -> DataFrame:
    return calendar.where("weekday(d_date) < 5 AND d_holiday IS DISTINCT FROM 'Y'")


@lru_cache(maxsize=8)
def _month_bitmasks(calendar: DataFrame) -> tuple[int, list[int]]:
    """Return the first month with a working day, and a bitmask of working days for each month from then on."""
    day = F.col("d_date")
    masks = dict(
        _filter_working_days(calendar)
        .groupBy(_month_number(day))
        .agg(F.bit_or(_day_bit(day)))
        .collect()
    )
    if not masks:
        raise Refused("the calendar has no working days")
    return min(masks), [
        masks.get(month, 0) for month in range(min(masks), max(masks) + 1)
    ]


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def _day_bit(day: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.dayofmonth(day))
