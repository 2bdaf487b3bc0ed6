"""Prune large tables to the rows referenced by a small set of cases.

A micro-batch or keyed run evaluates thousands of cases against tables with billions of rows. Without pruning, Spark
would scan, aggregate and shuffle those tables in full before joining them to the cases. If a table is bucketed by the
join key, only the matching buckets are read. Other large tables are scanned within the cases' key range and filtered
before the shuffle.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import reduce
from operator import or_
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcraft.plans.ledger.entries import OBLIGATION_CHANGES_TABLE, list_verdict_tables
from tillcraft.sources.keyed import KeyedCopy
from tillcraft.sources.moves import TRANSITION_LOGS
from tillcraft.sources.scratch import materialize_with_count
from tillcraft.sources.world import World

# Tables below this size are cheaper to shuffle than to pre-filter.
LARGE_TABLE_BYTES = 128 << 20

# Maximum number of cases whose keys are broadcast. Above this, tables are shuffled without pruning.
FEW_CASES = 1_000_000

# Limits for runs over all candidates: the most cases whose keys are broadcast, and Spark's auto-broadcast size cap.
FULL_RUN_CASE_THRESHOLD = 10_000
FULL_RUN_BROADCAST_BYTES = 256 << 10
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_in_full_run: ContextVar[bool] = ContextVar("in_full_run", default=False)
# The original broadcast threshold of each overridden session, with one entry per active full run.
_saved_thresholds: dict[SparkSession, list[str]] = {}
_threshold_lock = Lock()

# Maps table name -> join key column -> the case columns or expressions that the key may match.
TableJoinKeys = Mapping[str, Mapping[str, Sequence[Column | str]]]


def prune_to_cases(world: World, cases: DataFrame, join_keys: TableJoinKeys) -> World:
    """Return ``world`` with its large or bucketed tables pruned to the rows that match a case on any join key.

    Pruning does not change the cases' verdicts. The result must not be used to write those tables back. Tables supplied
    as DataFrames are treated as large, and missing tables are skipped.
    """
    lookups_by_table = {}
    for table in (table for table in join_keys if table in world):
        lookups = [
            _KeyLookup(table, column, case_cols, KeyedCopy.find(world, table, column))
            for column, case_cols in join_keys[table].items()
        ]
        if (
            all(lookup.copy for lookup in lookups)
            or table in world.frames
            or world.stored_bytes(table) > LARGE_TABLE_BYTES
        ):
            lookups_by_table[table] = lookups
    if not lookups_by_table:
        return world

    lookups, observation = [
        lookup
        for table_lookups in lookups_by_table.values()
        for lookup in table_lookups
    ], Observation()
    key_values = cases.select(
        [value for lookup in lookups for value in lookup.values(world)]
    )
    keys, count = materialize_with_count(
        key_values.observe(
            observation, *[metric for lookup in lookups for metric in lookup.extent()]
        )
    )
    if count > (FULL_RUN_CASE_THRESHOLD if _in_full_run.get() else FEW_CASES):
        return world
    pruned = world.with_tables(
        **{
            table: _lookup_matching_rows(world, table_lookups, keys, observation.get)
            for table, table_lookups in lookups_by_table.items()
        }
    )
    for table in lookups_by_table.keys() & TRANSITION_LOGS.keys():
        transition_log = TRANSITION_LOGS[table]
        pruned = prune_to_keys(
            pruned,
            pruned.unmoved(table).select(transition_log.key),
            transition_log.table,
            transition_log.key,
        )
    return pruned


def prune_to_keys(
    world: World, keys: DataFrame | None, table: str, column: str
) -> World:
    """Prune one table to a column of ``keys`` using :func:`prune_to_cases`. No-op if ``keys`` is ``None``."""
    return (
        world
        if keys is None
        else prune_to_cases(world, keys, {table: {column: keys.columns}})
    )


def prune_ledger_to_cases(world: World, cases: DataFrame, subject: Column) -> World:
    """Prune the ledger and verdict tables to the cases' subjects using :func:`prune_to_cases`."""
    tables = "run_ledger", OBLIGATION_CHANGES_TABLE, *list_verdict_tables(world)
    return prune_to_cases(
        world, cases, {table: {"subject": [subject]} for table in tables}
    )


@contextmanager
def full_run(spark: SparkSession) -> Iterator[None]:
    """Lower the broadcast thresholds during a run over all candidates to favor shuffle joins. Results are unaffected.

    A full run's cases, transitions and dimensions all grow with business volume, and each of its many writes would
    collect them to the driver again. Runs may overlap: the session's original threshold is restored after the last one.
    """
    with _threshold_lock:
        threshold_stack = _saved_thresholds.setdefault(spark, [])
        threshold_stack.append(
            threshold_stack[0]
            if threshold_stack
            else spark.conf.get(_BROADCAST_THRESHOLD_KEY)
        )
        spark.conf.set(
            _BROADCAST_THRESHOLD_KEY,
            min(_parse_byte_size(threshold_stack[0]), FULL_RUN_BROADCAST_BYTES),
        )
    token = _in_full_run.set(True)
    try:
        yield
    finally:
        _in_full_run.reset(token)
        with _threshold_lock:
            original_threshold = threshold_stack.pop()
            if not threshold_stack:
                del _saved_thresholds[spark]
                spark.conf.set(_BROADCAST_THRESHOLD_KEY, original_threshold)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@dataclass(frozen=True)
class _KeyLookup:
    table: str
    column: str
    of_case: Sequence[Column | str]
    copy: KeyedCopy | None

    @property
    def names(self) -> list[str]:
        return [f"{self.table}_{self.column}_{i}" for i in range(len(self.of_case))]

    def values(self, world: World) -> list[Column]:
        data_type = world.unmoved(self.table).schema[self.column].dataType
        columns = [
            F.col(value) if isinstance(value, str) else value for value in self.of_case
        ]
        return [
            value.cast(data_type).alias(name)
            for value, name in zip(columns, self.names)
        ]

    def extent(self) -> list[Column]:
        aggregations = {"least": F.min, "greatest": F.max}
        if self.copy:
            aggregations["buckets"] = lambda value: F.collect_set(
                self.copy.bucket_of(value)
            )
        return [
            agg(F.col(name)).alias(f"{name}_{stat}")
            for name in self.names
            for stat, agg in aggregations.items()
        ]

    def in_range(self, key_stats: Mapping) -> Column:
        """Build a key range predicate that is pushed down to Parquet to skip non-matching row groups and pages."""
        ranges = [
            (F.lit(key_stats[f"{name}_least"]), F.lit(key_stats[f"{name}_greatest"]))
            for name in self.names
        ]
        return reduce(or_, [F.col(self.column).between(*bounds) for bounds in ranges])

    def in_buckets(self, key_stats: Mapping) -> DataFrame:
        buckets = {
            bucket for name in self.names for bucket in key_stats[f"{name}_buckets"]
        }
        return self.copy.read(sorted(buckets)).where(self.in_range(key_stats))


def _lookup_matching_rows(
    world: World, lookups: Sequence[_KeyLookup], keys: DataFrame, key_stats: Mapping
) -> DataFrame:
    full_table = world.unmoved(lookups[0].table)

    def filter_by_first_match(
        df: DataFrame, lookup_indices: Sequence[int]
    ) -> DataFrame:
        for i, lookup in enumerate(lookups):
            key_values = keys.select(
                F.explode(F.array(*lookup.names)).alias(lookup.column),
                F.lit(i).alias(f"_tie_{i}"),
            )
            df = df.join(F.broadcast(key_values.distinct()), lookup.column, "left")
        return df.where(
            F.coalesce(*[f"_tie_{i}" for i in range(len(lookups))]).isin(
                *lookup_indices
            )
        ).select(full_table.columns)

    if not all(lookup.copy for lookup in lookups):
        return filter_by_first_match(
            full_table.where(
                reduce(or_, [lookup.in_range(key_stats) for lookup in lookups])
            ),
            range(len(lookups)),
        )
    # A row that matches several join keys is read from several bucketed copies; keep the first to avoid duplicates.
    return reduce(
        DataFrame.union,
        [
            filter_by_first_match(lookup.in_buckets(key_stats), [i])
            for i, lookup in enumerate(lookups)
        ],
    )
