"""Run scheduling for closed-loop jobs: a key is evaluated on its events and in a catch-up run at local midnight.

Event time determines which days have started. A batch may span many days, and its result must not depend on that.
Each job therefore emits rows for the few days on which a key's verdict can change, and evaluates them in one plan.
"""

from dataclasses import dataclass
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.functions.dates import local_date, local_to_timestamp
from tillcraft.functions.numbers import holds
from tillcraft.functions.subjects import build_subject_key
from tillcraft.operators.joins import lookup
from tillcraft.plans.decisions.dockets import EventRuns
from tillcraft.plans.decisions.focus import prune_to_keys, prune_ledger_to_cases
from tillcraft.plans.decisions.recipe import Recipe
from tillcraft.settings import BUSINESS_ZONE
from tillcraft.sources.scratch import materialize_with_count
from tillcraft.sources.workspace import Step
from tillcraft.sources.world import World
from tillcraft.streaming.events import IngestedBatch

CATCH_UP = "catch_up"


def turn(timestamp: Column | str = "as_of", trigger_col: str = "trigger") -> Column:
    """Return a sort key that orders runs by time, with a catch-up run before any events in the same second."""
    return 2 * F.unix_seconds(timestamp) + (F.col(trigger_col) != CATCH_UP).cast("int")


def without_due_days(candidates: DataFrame, *_: object) -> DataFrame:
    """Add an empty ``due_days`` array to :meth:`Agenda.docket` candidates that need no time-based re-evaluation."""
    return candidates.withColumn("due_days", F.array().cast("array<date>"))


@dataclass(frozen=True)
class Agenda:
    """A batch's run schedule: its events, plus catch-up runs from ``first_day`` through ``today`` (epoch days)."""

    arrivals: IngestedBatch
    first_day: int
    today: int

    @classmethod
    def begin(cls, step: Step, ingested: IngestedBatch, mark_key: str) -> "Agenda":
        """Create a batch's schedule and record its progress. The first catch-up is on the day of the first event."""
        if ingested.clock is None:
            return cls(ingested, 1, 0)
        epoch = date(1970, 1, 1)
        last_catch_up = step.world.marks.get(mark_key)
        today = datetime.fromtimestamp(ingested.clock, ZoneInfo(BUSINESS_ZONE)).date()
        step.mark(**{mark_key: today})
        first_day = (
            (date.fromisoformat(last_catch_up) - epoch).days + 1
            if last_catch_up
            else ingested.first_day
        )
        return cls(ingested, first_day, (today - epoch).days)

    @property
    def catches_up(self) -> bool:
        """Whether a new day starts in this batch, in which case any candidate may be due for a run."""
        return self.first_day <= self.today

    def world_for(self, world: World, kind: str, recipe: Recipe) -> World:
        """Prune a recipe's candidates and their history to the keys with new events, unless a catch-up is due."""
        if self.catches_up:
            return world
        keys = self.arrivals.docket(kind).keys.toDF(recipe.key)
        return prune_ledger_to_cases(
            prune_to_keys(world, keys, recipe.moves, recipe.key),
            keys,
            build_subject_key(recipe.subject),
        )

    def docket(self, kind: str, candidates: DataFrame) -> EventRuns | None:
        """Return the runs that could change a candidate's verdict, or ``None`` if there are none.

        ``candidates`` needs the columns ``event_key``, ``created`` (a date), ``after`` (an exclusive lower bound on
        :func:`turn`) and ``due_days`` (the dates on which time alone can change the verdict). Each candidate is
        evaluated on its events of the given ``kind``, in its first eligible catch-up and in those on its due days.
        """
        start_date, today = (
            F.date_from_unix_date(F.lit(day)) for day in (self.first_day, self.today)
        )
        last_evaluated = local_date(
            F.timestamp_seconds(F.floor(F.col("after") / 2)), BUSINESS_ZONE
        )
        earliest = F.greatest(
            start_date, F.date_add("created", 1), F.date_add(last_evaluated, 1)
        )
        run_days = F.array_union(F.array(earliest), F.coalesce("due_days", F.array()))
        catch_up_runs = candidates.select(
            F.lit(CATCH_UP).alias("kind"),
            "event_key",
            F.explode(
                F.filter(run_days, lambda day: day.between(earliest, today))
            ).alias("event_day"),
        ).withColumn("event_time", local_to_timestamp("event_day", 0, BUSINESS_ZONE))

        events = lookup(
            self.arrivals.events.where(F.col("kind") == kind),
            candidates,
            "event_key",
            "inner",
        )
        event_runs = events.where(
            ~holds(turn("event_time", "kind") <= F.col("after"))
        ).select(catch_up_runs.columns)
        runs, run_count = materialize_with_count(catch_up_runs.union(event_runs))
        return (
            EventRuns(runs, min(self.arrivals.first_day, self.first_day), self.today)
            if run_count
            else None
        )

    def has_come(self, timestamp: Column | str) -> Column:
        """Check whether the event-time clock is at or past ``timestamp``."""
        return F.unix_seconds(timestamp) <= F.lit(self.arrivals.clock)
