"""Ledger readers. ``run_ledger`` holds entries from legacy systems; Tillcraft jobs write to separate tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.functions.subjects import subject_key
from tillcraft.operators.stacking import empty_dataframe, union_by_name
from tillcraft.sources.files import FileSystemClient
from tillcraft.sources.schemas import SCHEMAS
from tillcraft.sources.world import World

ACTIVE_OBLIGATION_STATES = ("open", "overdue", "reopened")
VERDICT_COLUMNS = (
    "run_id",
    "recipe",
    "as_of",
    "subject",
    "route",
    "reason",
    "written_at",
)
OBLIGATION_COLUMNS = ("entry_id", "subject", "kind", "due", "state", "written_at")

# Change log with one row for each obligation that a Tillcraft job opened or ended.
OBLIGATION_CHANGES_TABLE = "obligation_changes"
WINBACK_EMAILS_TABLE = "winback_mails"
REPLIES_TABLE = "task_reply"


def verdict_table(recipe: str) -> str:
    """Return the name of the table that a recipe's runs append their verdicts to."""
    return f"{recipe}_verdicts"


def list_verdict_tables(world: World) -> list[str]:
    """List the verdict tables that recipes have written in ``world``."""
    return [table for table in world.parts if table.endswith(verdict_table(""))]


def ledger_entries(world: World, entry_type: str) -> DataFrame:
    """Return the ledger entries of the given type. May contain duplicate rows."""
    return world["run_ledger"].where(F.col("entry_type") == entry_type)


def verdicts(world: World) -> DataFrame:
    """Return all verdicts with a non-null subject and route from the ledger and recipe tables, including retries."""
    recipe_dfs = [world[table] for table in list_verdict_tables(world)]
    combined = union_by_name(
        df.select(*VERDICT_COLUMNS)
        for df in (ledger_entries(world, "verdict"), *recipe_dfs)
    )
    return combined.where("subject IS NOT NULL AND route IS NOT NULL")


def local_verdicts(world: World, recipes: Sequence[str], key: str) -> DataFrame:
    """Return ``key``, ``recipe``, ``route``, ``as_of`` and ``trigger`` from the given recipes' own verdict tables."""
    empty_df = empty_dataframe(
        world.spark,
        f"{key} bigint, recipe string, route string, as_of timestamp, trigger string",
    )
    histories = [
        world[table].select(empty_df.columns)
        for table in map(verdict_table, recipes)
        if table in world
    ]
    return union_by_name([empty_df, *histories])


def obligations(world: World) -> DataFrame:
    """Return deduplicated obligations in their current state. Those opened by Tillcraft have a null ``entry_id``."""
    return current_obligations(world).distinct()


def current_obligations(world: World) -> DataFrame:
    """Return the ledger's current obligations with the change log applied. May contain duplicate rows."""
    df = ledger_entries(world, "obligation").select(*OBLIGATION_COLUMNS)
    return (
        apply_obligation_changes(df, world[OBLIGATION_CHANGES_TABLE]).drop("change")
        if OBLIGATION_CHANGES_TABLE in world
        else df
    )


def apply_obligation_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to obligations, setting each row's ``change`` to ``kept``, ``ended`` or ``opened``."""
    join_key = F.struct("entry_id", "subject", "kind").alias("identity")
    end_states = (
        changes.where("change = 'ended'")
        .groupBy(join_key)
        .agg(F.max("state").alias("ending"))
    )
    combined = union_by_name(
        [df.withColumn("change", F.lit("kept")), changes.where("change = 'opened'")]
    )
    should_end = F.col("ending").isNotNull() & F.col("state").isin(
        *ACTIVE_OBLIGATION_STATES
    )
    updates = {"state": F.col("ending"), "change": F.lit("ended")}
    return (
        combined.select("*", join_key)
        .join(end_states, "identity", "left")
        .withColumns(
            {
                name: F.when(should_end, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        .select(*OBLIGATION_COLUMNS, "change")
    )


def active_line_obligations(world: World, kinds: Sequence[str]) -> DataFrame:
    """Return active return-line obligations of the given kinds, with ``rl_line_id``. May contain duplicate rows."""
    active = current_obligations(world).where(
        F.col("state").isin(*ACTIVE_OBLIGATION_STATES) & F.col("kind").isin(*kinds)
    )
    return active.withColumn("rl_line_id", subject_key("line_id")).dropna(
        subset="rl_line_id"
    )


def sent_winback_emails(world: World) -> DataFrame:
    """Return ``c_customer_sk`` and ``written_at`` for each win-back email sent."""
    legacy = ledger_entries(world, "mail").select(
        subject_key("customer_sk").alias("c_customer_sk"), "written_at"
    )
    return (
        legacy.unionByName(world[WINBACK_EMAILS_TABLE].select(legacy.columns))
        if WINBACK_EMAILS_TABLE in world
        else legacy
    )


def has_replies_table(world: World) -> bool:
    """Check whether the task replies table exists. It is optional in a source."""
    fs = FileSystemClient(world.spark)
    return REPLIES_TABLE in world.frames or any(
        fs.exists(part.path) for part in world.parts.get(REPLIES_TABLE, [])
    )


def task_replies(world: World, task_name: str) -> DataFrame:
    """Return the deduplicated replies to tasks of the given type."""
    replies = (
        world[REPLIES_TABLE]
        if has_replies_table(world)
        else empty_dataframe(world.spark, SCHEMAS[REPLIES_TABLE])
    )
    return replies.where(F.col("task") == task_name).distinct()
