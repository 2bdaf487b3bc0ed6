"""Timers stored in a table partitioned by due date, so advancing the watermark reads only the elapsed days."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.functions.dates import utc_date
from tillcraft.operators.stacking import empty_dataframe
from tillcraft.sources.workspace import Step
from tillcraft.sources.world import World

_DUE_DAY_COLUMN = "due_day"


@dataclass(frozen=True)
class TimerStore:
    """A ``table`` of timers, with a watermark in epoch seconds before which all timers have fired.

    The watermark is stored in ``marks`` under the table's name. Timers are never cancelled, so a handler must check the
    key's current state and may have nothing to do.
    """

    table: str

    def set(self, step: Step, world: World, timers_df: DataFrame) -> None:
        """Add (key, timestamp) timers. Overdue timers fire when the watermark advances; null timestamps never fire."""
        due_at = F.when(
            F.col("at").isNotNull(),
            F.greatest("at", _epoch_to_timestamp(world.marks.get(self.table))),
        )
        scheduled_df = (
            timers_df.toDF("key", "at")
            .withColumn("at", due_at)
            .withColumn(_DUE_DAY_COLUMN, utc_date("at"))
        )
        step.append(
            self.table, scheduled_df.hint("rebalance", _DUE_DAY_COLUMN), _DUE_DAY_COLUMN
        )

    def waiting(self, world: World, before: int | None = None) -> DataFrame:
        """Return the distinct keys with a pending timer, optionally only those due ``before`` an epoch second."""
        if self.table not in world:
            return empty_dataframe(world.spark, "key bigint")
        timers_df = world[self.table]
        due_day = F.col(_DUE_DAY_COLUMN)
        due_at = F.col("at")
        if (watermark := world.marks.get(self.table)) is not None:
            timers_df = timers_df.where(
                due_day.isNull()
                | (
                    (due_day >= utc_date(_epoch_to_timestamp(watermark)))
                    & (due_at >= _epoch_to_timestamp(watermark))
                )
            )
        if before is not None:
            timers_df = timers_df.where(
                (due_day <= utc_date(_epoch_to_timestamp(before)))
                & (due_at < _epoch_to_timestamp(before))
            )
        return timers_df.select("key").distinct()

    def advance(self, step: Step, world: World, watermark: int | None) -> None:
        """Record that all timers due before ``watermark`` have fired. The stored watermark never decreases."""
        watermarks = [
            seconds
            for seconds in (watermark, world.marks.get(self.table))
            if seconds is not None
        ]
        step.mark(**{self.table: max(watermarks, default=None)})


def _epoch_to_timestamp(epoch_seconds: int | None) -> Column:
    return F.timestamp_seconds(F.lit(epoch_seconds).cast("bigint"))
