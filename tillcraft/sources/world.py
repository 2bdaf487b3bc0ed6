"""The catalog of one retailer's tables, which share a currency and a calendar."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from os import PathLike, fspath
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.operators.ranking import latest_per_group
from tillcraft.operators.transitions import states_reaching
from tillcraft.sources.files import FileSystemClient
from tillcraft.sources.moves import TRANSITION_LOGS
from tillcraft.sources.parts import Part, read_parts
from tillcraft.sources.schemas import FACT_DATE_COLUMN, PERIOD_COLUMN, SCHEMAS
from tillcraft.sources.step_log import StepRecord, read_log, get_records_since_reset

# Broadcast threshold (size on disk) for the calendar and master data, which do not grow with business volume.
SMALL_TABLE_BYTES = 8 << 20
# A dimension is roughly at least this many times larger than a projection of its key and a few short labels.
NARROW_SHARE = 8
# Tables that receive corrections as appended rows: (key columns, ordering columns that select the latest row).
VERSIONED_TABLES = {
    "verdict_history": (("run_id", "subject", "route"), ("written_at", "entry_id"))
}


@dataclass(frozen=True)
class World:
    """An immutable catalog of tables. ``world[name]`` returns a lazy DataFrame."""

    spark: SparkSession
    location: str | None = None
    parts: Mapping[str, list[Part]] = field(default_factory=dict)
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)
    _scans: dict[tuple[Part, ...], DataFrame] = field(default_factory=dict, repr=False)
    _sizes: dict[str, int] = field(default_factory=dict, repr=False)
    _findings: dict[Hashable, Any] = field(default_factory=dict, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> World:
        """Open a folder of ``<table>.parquet`` files or folders, or the target folder of an earlier job.

        A target folder exposes the tables that its steps published and falls back to its own source for the rest.
        """
        if isinstance(source, World):
            return source
        fs = FileSystemClient(spark)
        location = fs.qualified(fspath(source))
        records = read_log(fs, location)
        if not records:
            return cls.of_files(spark, location)
        return cls.origin_of(spark, location, records[0]).after(
            get_records_since_reset(records), location
        )

    @classmethod
    def of_files(cls, spark: SparkSession, folder: str) -> World:
        """Create a catalog of the plain Parquet tables in a folder, using their declared schemas."""
        parts = {
            table: [Part(f"{folder}/{table}.parquet", schema)]
            for table, schema in SCHEMAS.items()
        }
        return cls(spark, folder, parts)

    @classmethod
    def origin_of(cls, spark: SparkSession, location: str, first: StepRecord) -> World:
        """Open the source catalog named in the first step record of the workspace at ``location``."""
        if first.source is None:
            return cls(spark)
        return (
            cls.of_files(spark, location)
            if first.source == location
            else cls.open(spark, first.source)
        )

    def __contains__(self, table: str) -> bool:
        return table in self.frames or table in self.parts

    def __getitem__(self, table: str) -> DataFrame:
        rows = self._moved(table, self.unmoved(table))
        return (
            latest_per_group(rows, *VERSIONED_TABLES[table])
            if table in VERSIONED_TABLES
            else rows
        )

    def unmoved(self, table: str) -> DataFrame:
        """Return a table as stored, without applying the state transitions logged by later decisions."""
        stored = self._stored(table)
        return stored.drop(PERIOD_COLUMN) if self._has_periods(table, any) else stored

    def in_states(self, table: str, states: Sequence[str]) -> DataFrame:
        """Return the orders or return lines currently in ``states``. The scan skips rows stored in a later state."""
        transition_log = TRANSITION_LOGS[table]
        state = F.col(transition_log.columns[0])
        candidates = self.unmoved(table).where(
            state.isin(states_reaching(transition_log.machine, states))
        )
        return self._moved(table, candidates).where(state.isin(*states))

    def by_period(self, table: str, rows: DataFrame) -> tuple[DataFrame, str | None]:
        """Add the year partition column if the table uses one. Returns the rows and that column's name, or ``None``."""
        if (
            table not in FACT_DATE_COLUMN
            or table not in self.parts
            or not self._has_periods(table, all)
        ):
            return rows, None
        years = self.calendar.select(
            F.col("d_date_sk").alias(FACT_DATE_COLUMN[table]),
            F.col("d_year").alias(PERIOD_COLUMN),
        )
        return (
            rows.join(years, FACT_DATE_COLUMN[table], "left").select(
                *rows.columns, PERIOD_COLUMN
            ),
            PERIOD_COLUMN,
        )

    def with_tables(self, **frames: DataFrame) -> World:
        """Return a copy with tables added or replaced by the given DataFrames."""
        return replace(self, location=None, frames={**self.frames, **frames})

    def refreshed(self) -> World:
        """Return a copy with all cached metadata about the source files invalidated."""
        published_paths = {
            part.path
            for parts in self.parts.values()
            for part in parts
            if part.is_published
        }
        scans = {
            parts: scan
            for parts, scan in self._scans.items()
            if all(part.is_published for part in parts)
        }
        sizes = {
            path: self._sizes[path] for path in published_paths & self._sizes.keys()
        }
        return replace(self, _scans=scans, _sizes=sizes, _findings={})

    def until_refreshed[T](self, cache_key: Hashable, compute: Callable[[], T]) -> T:
        """Cache a value derived from the source files, so that all lookups in a run or batch are consistent."""
        if cache_key not in self._findings:
            self._findings[cache_key] = compute()
        return self._findings[cache_key]

    def after(self, records: Iterable[StepRecord], location: str) -> World:
        """Return the catalog after replaying the given step records of the workspace at ``location``."""
        parts = dict(self.parts)
        frames = dict(self.frames)
        marks = dict(self.marks)
        for record in records:
            for table, new_parts in record.replaced.items():
                parts[table] = new_parts
                frames.pop(table, None)
            for table, new_parts in record.appended.items():
                if table in frames:
                    frames[table] = frames[table].unionByName(
                        read_parts(self.spark, new_parts).drop(PERIOD_COLUMN)
                    )
                else:
                    parts[table] = parts.get(table, []) + new_parts
            marks.update(record.marks)
        scans = {
            key: self._scans[key]
            for key in map(tuple, parts.values())
            if key in self._scans
        }
        return World(
            self.spark,
            location,
            parts,
            frames,
            marks,
            scans,
            self._sizes,
            self._findings,
        )

    @property
    def calendar(self) -> DataFrame:
        """The ``date_dim`` table, with a broadcast hint if it is small enough."""
        return self.broadcast_if_small(self["date_dim"], "date_dim")

    def master(self, kind: str) -> DataFrame:
        """Return the master data rows of one kind, with a broadcast hint if the table is small enough."""
        return self.broadcast_if_small(
            self["master_data"].where(F.col("kind") == kind), "master_data"
        )

    def dated(self, fact_table: str, how: str = "inner") -> DataFrame:
        """Join a fact table to the date dimension. By default, rows with a null or unknown date are dropped.

        If the table is partitioned by year, the year is also a join key, so that calendar filters prune partitions.
        """
        same_day = F.col(FACT_DATE_COLUMN[fact_table]) == F.col("d_date_sk")
        if not self._has_periods(fact_table, all):
            return self[fact_table].join(self.calendar, same_day, how)
        return (
            self._stored(fact_table)
            .join(
                self.calendar, same_day & (F.col(PERIOD_COLUMN) == F.col("d_year")), how
            )
            .drop(PERIOD_COLUMN)
        )

    def during(self, fact_table: str, days: Column) -> DataFrame:
        """Return the :meth:`dated` rows of a fact table that match the calendar predicate ``days``.

        The join alone would only prune partitions. An explicit date key range is also pushed down to the Parquet
        reader, which skips the row groups outside it.
        """
        key_range = (
            self["date_dim"]
            .where(days)
            .coalesce(1)
            .agg(F.min("d_date_sk"), F.max("d_date_sk"))
        )
        min_key, max_key = key_range.collect()[0]
        return self.dated(fact_table).where(
            F.col(FACT_DATE_COLUMN[fact_table]).between(F.lit(min_key), F.lit(max_key))
            & days
        )

    def broadcast_if_small(
        self, df: DataFrame, table: str, narrow: bool = False
    ) -> DataFrame:
        """Add a broadcast hint to ``df`` if the size of ``table`` on disk is known and within the threshold.

        Otherwise ``df`` is returned unchanged, and Spark is free to shuffle it. ``df`` must be no larger than
        ``table``. Set ``narrow`` to raise the threshold for a projection of only a few columns.
        """
        size = self.stored_bytes(table)
        threshold = SMALL_TABLE_BYTES * (NARROW_SHARE if narrow else 1)
        return F.broadcast(df) if size is not None and size <= threshold else df

    def stored_bytes(self, table: str) -> int | None:
        """Return a table's size on disk, or ``None`` if it is missing or backed by an arbitrary DataFrame."""
        if table in self.frames or table not in self.parts:
            return None
        for part in self.parts[table]:
            if part.path not in self._sizes:
                self._sizes[part.path] = FileSystemClient(self.spark).size(part.path)
        return sum(self._sizes[part.path] for part in self.parts[table])

    def create_views(self, tables: Iterable[str], prefix: str = "") -> None:
        """Expose tables to ``spark.sql`` as temporary views."""
        for table in tables:
            self[table].createOrReplaceTempView(prefix + table)

    def _stored(self, table: str) -> DataFrame:
        if table in self.frames:
            return self.frames[table]
        if table not in self.parts:
            raise KeyError(f"the world has no table {table!r}")
        cache_key = tuple(self.parts[table])
        if cache_key not in self._scans:
            self._scans[cache_key] = read_parts(self.spark, cache_key)
        return self._scans[cache_key]

    def _moved(self, table: str, rows: DataFrame) -> DataFrame:
        transition_log = TRANSITION_LOGS.get(table)
        return (
            transition_log.applied(rows, self[transition_log.table])
            if transition_log and transition_log.table in self
            else rows
        )

    def _has_periods(
        self, table: str, quantifier: Callable[[Iterable[bool]], bool]
    ) -> bool:
        return table not in self.frames and quantifier(
            part.partition_by == PERIOD_COLUMN for part in self.parts[table]
        )


Source = str | PathLike | World
Target = str | PathLike | None
