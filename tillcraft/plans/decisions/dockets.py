"""Case batches define which records to evaluate and as of when. Recipes take a case batch, so the same rules can
evaluate a full table as of one date or a batch of events as of each event's date."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcraft.errors import Refused
from tillcraft.functions.hashing import draw
from tillcraft.functions.numbers import integer_array
from tillcraft.operators.joins import lookup, with_cumulative_totals
from tillcraft.plans.decisions.focus import prune_to_keys
from tillcraft.sources.moves import TRANSITION_LOGS
from tillcraft.sources.scratch import materialize_with_count
from tillcraft.sources.world import World


@dataclass(frozen=True)
class WorkList:
    """A materialized column of distinct ``keys``, with a ``fingerprint`` that depends only on the set of keys."""

    keys: DataFrame
    fingerprint: str

    @classmethod
    def of(cls, spark: SparkSession, keys: "Keys") -> "WorkList | None":
        """Build a work list from a few integers or a single-column DataFrame, without collecting it. Drops nulls."""
        if keys is None or isinstance(keys, WorkList):
            return keys
        if not isinstance(keys, DataFrame):
            keys = (
                spark.range(1, numPartitions=1).select(F.explode(integer_array(keys)))
                if keys
                else spark.range(0)
            )
        if len(keys.columns) != 1:
            raise Refused(f"a table of keys must have one column, not {keys.columns}")
        distinct_keys = (
            keys.toDF("key").select(F.col("key").cast("bigint")).dropna().distinct()
        )
        observation = Observation()
        hash_sums = [
            F.sum(draw(salt, "key").cast("decimal(38,0)")).cast("string").alias(salt)
            for salt in ("one", "two")
        ]
        materialized, count = materialize_with_count(
            distinct_keys.observe(observation, *hash_sums)
        )
        return cls(
            materialized,
            f"{count}:"
            + "".join(
                f"{int(total or 0) % 2**64:016x}" for total in observation.get.values()
            ),
        )


# The keys a batch run evaluates; ``None`` means all candidates.
Keys = Sequence[int] | DataFrame | WorkList | None


class CaseBatch(ABC):
    """The cases for one or more runs. A case is a candidate paired with its evaluation date, ``day``.

    ``keys`` is a single-column DataFrame of the distinct keys to evaluate, or ``None`` to evaluate all candidates.
    """

    keys: DataFrame | None

    def candidates(self, world: World, table: str, states: Sequence[str]) -> DataFrame:
        """Return the orders or return lines in the given states. Rows outside this batch's keys may be pruned."""
        return prune_to_keys(
            world, self.keys, table, TRANSITION_LOGS[table].key
        ).in_states(table, states)

    def narrow(self, candidates: DataFrame, key: str) -> DataFrame:
        """Filter the candidates to those in this batch."""
        return (
            candidates
            if self.keys is None
            else lookup(candidates, self.keys.toDF(key), key, "left_semi")
        )

    @abstractmethod
    def span(self) -> tuple[Column, Column]:
        """Return the lower and upper bounds of the evaluation dates as constant columns."""

    @abstractmethod
    def cases(self, candidates: DataFrame, key: str) -> DataFrame:
        """Return one row per candidate and ``day``."""

    @abstractmethod
    def stamp(self, evaluated: DataFrame, key: str) -> DataFrame:
        """Return the evaluated cases once per requesting run, with its ``run_id``, ``as_of`` and ``trigger``."""

    def totals_before(
        self, cases: DataFrame, amounts: DataFrame, key: str, date_col: str
    ) -> DataFrame:
        """Add to each case the sums of its key's ``amounts`` where ``date_col`` is before ``day``."""
        start_date, end_date = self.span()
        effective_from = F.greatest(F.date_add(date_col, 1), start_date)
        amounts = (
            amounts.where(F.col(date_col) < end_date)
            .withColumn("_time", F.unix_date(effective_from))
            .drop(date_col)
        )
        return self._totals(
            cases.withColumn("_time", F.unix_date("day")), amounts, key
        ).drop("_time")

    def totals_since(
        self,
        cases: DataFrame,
        amounts: DataFrame,
        key: str,
        date_col: str,
        lookback_days: int,
    ) -> DataFrame:
        """Add to each case the sums of its key's ``amounts`` where ``date_col >= day - lookback_days``."""
        start_date, end_date = self.span()
        effective_to = F.least(F.date_add(date_col, lookback_days), end_date)
        amounts = amounts.where(
            F.col(date_col) >= F.date_sub(start_date, lookback_days)
        )
        amounts = amounts.withColumn("_time", -F.unix_date(effective_to)).drop(date_col)
        return self._totals(
            cases.withColumn("_time", -F.unix_date("day")), amounts, key
        ).drop("_time")

    def _totals(self, cases: DataFrame, amounts: DataFrame, key: str) -> DataFrame:
        """Sum amounts up to each case's ``_time``. Times are clamped to the date range, so most rows pre-aggregate."""
        return with_cumulative_totals(cases, amounts, [key], "_time")


@dataclass(frozen=True)
class BatchRun(CaseBatch):
    """A single run that evaluates all candidates, or only the given ``keys``, as of one timestamp and its UTC date."""

    as_of: datetime
    run_id: int
    keys: DataFrame | None = None

    def span(self) -> tuple[Column, Column]:
        day = F.lit(self.as_of.astimezone(UTC).date())
        return day, day

    def cases(self, candidates: DataFrame, key: str) -> DataFrame:
        return self.narrow(candidates, key).withColumn("day", self.span()[0])

    def stamp(self, evaluated: DataFrame, key: str) -> DataFrame:
        run_id = F.lit(self.run_id).cast("bigint")
        return evaluated.withColumns(
            {"run_id": run_id, "as_of": F.lit(self.as_of), "trigger": F.lit("batch")}
        )

    def _totals(self, cases: DataFrame, amounts: DataFrame, key: str) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in amounts.columns
            if name not in (key, "_time")
        ]
        return lookup(cases, amounts.groupBy(key).agg(*sums), key)


@dataclass(frozen=True)
class EventRuns(CaseBatch):
    """One run per event, as of the event's timestamp and local date. The date bounds are days since the Unix epoch.

    Each key is evaluated once per day, regardless of how many events it has on that day.
    """

    events: DataFrame
    first_day: int
    last_day: int

    def span(self) -> tuple[Column, Column]:
        return F.date_from_unix_date(F.lit(self.first_day)), F.date_from_unix_date(
            F.lit(self.last_day)
        )

    @property
    def keys(self) -> DataFrame:
        return self.events.select("event_key").distinct()

    def cases(self, candidates: DataFrame, key: str) -> DataFrame:
        event_days = self.events.select("event_key", "event_day").distinct()
        return lookup(candidates, event_days.toDF(key, "day"), key, "inner")

    def stamp(self, evaluated: DataFrame, key: str) -> DataFrame:
        run_id = event_run_id("kind", "event_key", "event_time")
        runs = self.events.select(
            "event_key", "event_day", run_id, "event_time", "kind"
        )
        return lookup(
            runs.toDF(key, "day", "run_id", "as_of", "trigger"),
            evaluated,
            [key, "day"],
            "inner",
        )


def event_run_id(*id_cols: Column | str) -> Column:
    """Hash an event's identifying columns into a non-negative run ID that is stable across replays."""
    return F.shiftrightunsigned(F.xxhash64(*id_cols), 1)
