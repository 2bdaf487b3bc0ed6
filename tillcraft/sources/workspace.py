"""A job's target folder, where tables are published in atomic steps.

A step writes each table to a new folder and then commits one record to the step log. Readers resolve tables through
the log, so they see all of a step's tables or none. A failed step leaves the previous state readable, and a retried
job skips steps that are already committed. A workspace expects one writer at a time.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future
from os import fspath
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.errors import Refused
from tillcraft.sources.background import BackgroundJobs
from tillcraft.sources.csv_files import read_csv, write_ordered_csv
from tillcraft.sources.files import FileSystemClient
from tillcraft.sources.moves import TRANSITION_LOGS
from tillcraft.sources.parts import (
    WRITE_ID,
    BucketedTable,
    Part,
    read_parts,
    write_part,
)
from tillcraft.sources.scratch import new_temp_output_folder
from tillcraft.sources.step_log import (
    StepRecord,
    to_logged_value,
    read_log,
    get_records_since_reset,
    write_record,
)
from tillcraft.sources.world import Source, Target, World

logger = logging.getLogger(__name__)


class Workspace:
    """A read-only source world and the steps published on top of it. ``world`` holds the current state.

    Without a target, the job is a trial run that writes to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, source: Source, target: Target = None):
        self.spark = spark
        self.files = FileSystemClient(spark)
        self.root = self.files.qualified(
            fspath(target) if target is not None else new_temp_output_folder(spark)
        )
        self._log = read_log(self.files, self.root)
        self.origin = self._find_origin(World.open(spark, source))
        self._finished = {
            name: step
            for record in self.steps
            for name, step in record.stands_for().items()
        }
        self.world = self.origin.after(self.steps, self.root)

    @property
    def steps(self) -> list[StepRecord]:
        """The steps completed since the latest reset, oldest first."""
        return get_records_since_reset(self._log)

    @property
    def written(self) -> set[str]:
        """The names of the tables written by completed steps."""
        return {
            table
            for record in self.steps
            for table in (*record.replaced, *record.appended)
        }

    @property
    def resets(self) -> int:
        """The number of times the workspace has been reset."""
        return sum(record.resets for record in self._log)

    def finished(self, name: str) -> StepRecord | None:
        """Return the latest completed step with the given name, if any."""
        return self._finished.get(name)

    def step(self, name: str, **parameters: Any) -> Step:
        """Begin a step that may run any number of times."""
        return Step(
            self, StepRecord(name, self.origin.location, to_logged_value(parameters))
        )

    def once(self, name: str, **parameters: Any) -> Step | None:
        """Begin a step unless it has already completed. Raise ``Refused`` if it ran with different parameters."""
        previous_run = self.finished(name)
        if previous_run is None:
            return self.step(name, **parameters)
        if previous_run.parameters != to_logged_value(parameters):
            raise Refused(
                f"{name} already ran with {previous_run.parameters}; reset {self.root} or choose another target"
            )
        return None

    def unless_current(self, name: str, **parameters: Any) -> Step | None:
        """Begin a step unless its latest run used the same parameters. The new run supersedes the previous one."""
        previous_run = self.finished(name)
        return (
            None
            if previous_run and previous_run.parameters == to_logged_value(parameters)
            else self.step(name, **parameters)
        )

    def staging(self) -> Workspace:
        """Return a staging workspace for a long job's intermediate steps, whose result is published here in one step.

        A retry after a crash reuses it, provided this workspace has committed nothing since, including a reset.
        """
        return Workspace(
            self.spark, self.world, f"{self.root}/staging/{len(self._log) + 1:09d}"
        )

    def refresh(self) -> None:
        """Refresh ``world`` and ``origin`` to pick up source files added since the tables were first read."""
        self.origin, self.world = self.origin.refreshed(), self.world.refreshed()

    def reset(self) -> None:
        """Invalidate all steps, reverting the workspace to its source. No files are deleted."""
        self.commit(StepRecord("reset", self.origin.location, resets=True))

    def export_folder(self, name: str) -> str:
        """Return the folder containing an export's current CSV files."""
        return self._exports()[name].path

    def exported(self, name: str) -> DataFrame:
        """Read the current version of an export."""
        part = self._exports()[name]
        return read_csv(self.spark, [part.path], part.schema, line_breaks=True)

    def commit(self, record: StepRecord) -> None:
        """Append a record to the log and update ``world``. Jobs call this through :meth:`Step.publish`."""
        record = write_record(self.files, self.root, len(self._log) + 1, record)
        self._log.append(record)
        row_counts = {
            table: record.rows(table) for table in (*record.replaced, *record.appended)
        }
        logger.info(
            "published %s to %s: rows %s, report %s",
            record.name,
            self.root,
            row_counts,
            record.report,
        )
        if record.resets:
            self._finished, self.world = {}, self.origin.after([], self.root)
        else:
            self._finished |= record.stands_for()
            self.world = self.world.after([record], self.root)

    def _exports(self) -> dict[str, Part]:
        return {
            name: part
            for record in self.steps
            for name, part in record.exported.items()
        }

    def _find_origin(self, source: World) -> World:
        if not self._log or source.location == self._log[0].source:
            return source
        if source.location == self.root:
            return World.origin_of(self.spark, self.root, self._log[0])
        raise Refused(
            f"{self.root} was built from {self._log[0].source}, not from {source.location}"
        )


class Step:
    """A set of writes that stay invisible to readers until :meth:`publish`.

    Writes start immediately and run concurrently, so small tables can use executors left idle by the last tasks of
    large ones. Reading a table back blocks only on the writes to that table.
    """

    def __init__(self, workspace: Workspace, record: StepRecord):
        self._workspace = workspace
        self._record = record
        self._writes = BackgroundJobs(workspace.spark)
        self._writes_to: dict[str, list[Future[list[Part]]]] = defaultdict(list)

    def replace(
        self,
        table: str,
        rows: DataFrame | BucketedTable,
        partition_by: str | None = None,
    ) -> None:
        """Replace a table's contents with ``rows``, discarding any earlier appends to it in this step.

        As with :meth:`append`, a fact table partitioned by year keeps that partitioning by default.
        """
        self._record.appended.pop(table, None)
        path = self._new_folder("tables", table)
        parts = self._record.replaced[table] = []
        if isinstance(rows, BucketedTable):
            self._write(table, parts, lambda: rows.write(path))
            return
        if partition_by is None:
            rows, partition_by = self._workspace.world.by_period(table, rows)
        self._write(table, parts, lambda: [write_part(rows, path, partition_by)])

    def append(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append ``rows`` to a table, creating it if it does not exist."""
        if partition_by is None:
            rows, partition_by = self._workspace.world.by_period(table, rows)
        path = self._new_folder("tables", table)
        self._write(
            table,
            self._record.appended.setdefault(table, []),
            lambda: [write_part(rows, path, partition_by)],
        )

    def supersede(self, table: str, rows: DataFrame, version_column: str) -> None:
        """Append ``rows`` with a ``version_column`` value greater than that of any existing row in the table."""
        committed_count = sum(
            part.rows for part in self._workspace.world.parts.get(table, [])
        )
        pending_count = self.rows(table) if table in self._record.appended else 0
        self.append(
            table,
            rows.withColumn(
                version_column, F.lit(committed_count + pending_count).cast("bigint")
            ),
        )

    def move(self, world: World, table: str, rows: DataFrame) -> None:
        """Log state transitions (key, new values and ``as_of``) along with the source values observed in ``world``."""
        self.supersede(
            TRANSITION_LOGS[table].table,
            TRANSITION_LOGS[table].with_seen(rows, world.unmoved(table)),
            "move_no",
        )

    def export(self, name: str, rows: DataFrame, order_by: Sequence[str]) -> None:
        """Write ``rows`` as sorted CSV, superseding any earlier export with the same name."""
        path = self._new_folder("exports", name)
        self._writes.start(
            lambda: self._record.exported.update(
                {name: write_ordered_csv(rows, path, order_by)}
            )
        )

    def adopt(self, world: World, tables: Iterable[str]) -> None:
        """Include another world's stored tables and metadata in this step without copying any data."""
        self._record.replaced.update({table: world.parts[table] for table in tables})
        self._record.marks.update(world.marks)

    def succeed(self, other: Workspace) -> None:
        """Inherit another workspace's completed steps, excluding micro-batches."""
        parameters_by_step = {
            name: record.parameters for name, record in other._finished.items()
        }
        self._record.inherited = {
            name: parameters
            for name, parameters in parameters_by_step.items()
            if not parameters.get("micro_batch")
        }

    def mark(self, **marks: Any) -> None:
        """Record persistent metadata about the world, which derived worlds inherit."""
        self._record.marks.update(to_logged_value(marks))

    @property
    def world(self) -> World:
        """The world including this step's uncommitted writes, for validation and for deriving further tables."""
        self.flush()
        return self._workspace.world.after([self._record], self._workspace.root)

    def added(self, table: str) -> DataFrame:
        """Read back the rows from this step's latest write to a table."""
        self._wait_for(table)
        return read_parts(self._workspace.spark, self._writes_to[table][-1].result())

    def rows(self, table: str) -> int:
        """Return the number of rows this step wrote to a table."""
        self._wait_for(table)
        return self._record.rows(table)

    def flush(self) -> None:
        """Wait for all pending writes and raise the error from the first one that failed."""
        self._writes.wait()

    def publish(self, **report: Any) -> None:
        """Wait for all writes, then commit the step with its row counts and the metrics in ``report``."""
        self.flush()
        self._record.report.update(report)
        self._workspace.commit(self._record)

    def _write(
        self, table: str, parts: list[Part], write_fn: Callable[[], list[Part]]
    ) -> None:
        def run_write() -> list[Part]:
            parts.extend(written_parts := write_fn())
            return written_parts

        self._writes_to[table].append(self._writes.start(run_write))

    def _wait_for(self, table: str) -> None:
        # On failure, wait for all other writes so that none is still running when the error aborts the step.
        if any(future.exception() for future in self._writes_to[table]):
            self.flush()

    def _new_folder(self, subfolder: str, name: str) -> str:
        return f"{self._workspace.root}/{subfolder}/{name}/{WRITE_ID}={uuid4()}"
