"""Verdict history: deduplicate retries, read the current state, compare verdicts and build notification digests."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.numbers import holds
from tillcraft.operators.ranking import latest_per_group
from tillcraft.operators.stacking import first_true_condition, union_by_name
from tillcraft.plans.ledger.entries import ledger_entries, verdicts
from tillcraft.plans.quality.reconcile import find_mismatches
from tillcraft.sources.manifests import MODIFIED, PATH, SIZE, NewFiles, list_files
from tillcraft.sources.parts import read_parts
from tillcraft.sources.scratch import materialize
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import VERSIONED_TABLES, Source, Target, World

HISTORY_TABLE = "verdict_history"
QUARANTINE_TABLE = "verdict_quarantine"
MANIFEST_TABLE = "merged_ledger_files"
HISTORY_KEY, HISTORY_VERSION = VERSIONED_TABLES[HISTORY_TABLE]

# The role to notify for each route.
RECIPIENTS = {
    "hold_sales": "sales",
    "hold_ar": "ar",
    "damaged": "customer_care",
    "money_overdue": "finance",
    "goods_overdue": "logistics",
}


def record_verdicts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    cutover: datetime = datetime(2026, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Load the ledger's verdicts into ``verdict_history``, which has one row per run, subject and route, and return it.

    Entries written before ``cutover`` form the initial backfill. Each run then loads new and modified ledger files
    regardless of ``written_at``, because entries can arrive arbitrarily late. The ``merged_ledger_files`` manifest
    tracks the files already processed.
    """
    workspace = Workspace(spark, source, target)
    world = workspace.world
    backfill_step = f"verdicts_before/{cutover.isoformat()}"
    if not workspace.finished(backfill_step):
        upsert_verdicts(
            workspace,
            ledger_entries(world, "verdict").where(
                F.col("written_at") < F.lit(cutover)
            ),
            backfill_step,
        )
    if "run_ledger" in world.frames:
        upsert_verdicts(workspace, ledger_entries(world, "verdict"), "recent_verdicts")
        return workspace.world[HISTORY_TABLE]

    parts = world.parts["run_ledger"]
    new_files = NewFiles.find(
        world,
        MANIFEST_TABLE,
        list_files(spark, [part.path for part in parts]),
        (PATH, SIZE, MODIFIED),
    )
    incremental_world = world.with_tables(
        run_ledger=union_by_name(
            new_files.rows_in(read_parts(spark, [part])) for part in parts
        )
    )
    upsert_verdicts(
        workspace,
        ledger_entries(incremental_world, "verdict"),
        "recent_verdicts",
        new_files,
    )
    return workspace.world[HISTORY_TABLE]


def upsert_verdicts(
    workspace: Workspace,
    batch: DataFrame,
    step_name: str,
    new_files: NewFiles | None = None,
) -> None:
    """Upsert verdict entries into the history (last write wins). Entries with a null subject or route are quarantined.

    The merge is idempotent and independent of batch order. Only the batch's ``run_id`` range is scanned. New and
    retried verdicts are appended, and the latest version of each key is resolved on read.
    """
    world = workspace.world
    keys = list(HISTORY_KEY)
    run_id_range = Observation()
    batch = batch.select(*keys, "entry_id", "recipe", "as_of", "written_at", "reason")
    is_valid = F.col("subject").isNotNull() & F.col("route").isNotNull()
    latest = latest_per_group(batch.where(is_valid), keys, HISTORY_VERSION)
    updates = materialize(
        latest.observe(run_id_range, F.min("run_id"), F.max("run_id"))
    )
    min_run_id, max_run_id = run_id_range.get.values()
    rejected = batch.where(~is_valid).distinct()
    if HISTORY_TABLE in world:
        version = F.struct(*HISTORY_VERSION)
        stored = world[HISTORY_TABLE].where(
            F.col("run_id").between(F.lit(min_run_id), F.lit(max_run_id))
        )
        joined = updates.join(
            stored.select(*keys, version.alias("stored")), keys, "left"
        )
        updates = joined.where(~holds(version <= F.col("stored"))).drop("stored")
        rejected = rejected.subtract(world[QUARANTINE_TABLE])

    step = workspace.step(step_name)
    step.append(HISTORY_TABLE, updates)
    step.append(QUARANTINE_TABLE, rejected)
    if new_files:
        step.append(MANIFEST_TABLE, new_files.files)
    step.publish()


def latest_runs(history: DataFrame) -> DataFrame:
    """Return the latest run per recipe and subject, by ``as_of`` and then ``run_id``, with its sorted ``routes``.

    The collected set stays small because it is bounded by the few routes that a recipe defines.
    """
    runs = history.groupBy("recipe", "subject", "run_id")
    runs = runs.agg(
        F.max("as_of").alias("as_of"),
        F.sort_array(F.collect_set("route")).alias("routes"),
    )
    return latest_per_group(runs, ["recipe", "subject"], ["as_of", "run_id"])


def current_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return all routes from the latest run per recipe and subject. Routes from earlier runs don't carry over."""
    return _explode_latest_routes(verdicts(World.open(spark, source)))


def diff_verdicts(
    spark: SparkSession,
    source: Source,
    *,
    since: datetime = datetime(2025, 12, 29, tzinfo=UTC),
) -> DataFrame:
    """Compare the latest verdicts before ``since`` with the latest at or after it; see :func:`compare_routes`."""
    history = verdicts(World.open(spark, source))
    is_earlier = F.col("as_of") < F.lit(since)
    return compare_routes(
        _explode_latest_routes(history.where(is_earlier)),
        _explode_latest_routes(history.where(~is_earlier)),
    )


def compare_routes(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the subjects that are ``missing`` from ``actual``, are ``extra`` in it, or have ``different`` routes."""
    keys = ["recipe", "subject"]
    routes = F.array_join(F.sort_array(F.collect_set("route")), ",")
    left = expected.groupBy(keys).agg(routes.alias("expected_routes"))
    right = actual.groupBy(keys).agg(routes.alias("actual_routes"))
    routes_match = F.col("expected_routes") == F.col("actual_routes")
    return find_mismatches(
        left, right, keys, routes_match, only_left="missing", only_right="extra"
    )


def notification_digest(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Aggregate notifications into one digest per run and recipient role, then publish and return ``outbox_digests``.

    Subjects are stored as rows in ``outbox_digest_subjects``, so large digests are never truncated.
    """
    workspace = Workspace(spark, source, target)
    role = first_true_condition(
        {role: F.col("route") == route for route, role in RECIPIENTS.items()}
    )
    notifications = verdicts(workspace.world).where(F.col("route").isin(*RECIPIENTS))
    subjects = notifications.groupBy("run_id", role.alias("role"), "subject").agg(
        F.max("written_at").alias("written_at")
    )

    step = workspace.step("notification_digest")
    step.replace("outbox_digest_subjects", subjects)
    digests = step.world["outbox_digest_subjects"].groupBy("run_id", "role")
    step.replace(
        "outbox_digests",
        digests.agg(
            F.count("*").alias("notices"), F.max("written_at").alias("closed_at")
        ),
    )
    step.publish()
    return workspace.world["outbox_digests"]


def _explode_latest_routes(history: DataFrame) -> DataFrame:
    return latest_runs(history).select(
        "recipe", "subject", F.explode("routes").alias("route"), "run_id", "as_of"
    )
