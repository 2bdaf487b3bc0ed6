"""Run a decision job for a table of keys and report the status of each key."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.errors import Refused
from tillcraft.operators.stacking import first_true_condition
from tillcraft.plans.decisions.daily import DAILY_JOBS
from tillcraft.plans.decisions.dockets import WorkList
from tillcraft.plans.decisions.focus import prune_to_keys
from tillcraft.plans.model.terms import Policy
from tillcraft.settings import BUSINESS_DATE
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target

KEYED_JOBS = {job: recipe for job, recipe in DAILY_JOBS.items() if recipe.moves}


def decide_keys(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    job: str,
    keys: str | DataFrame,
    as_of: date = BUSINESS_DATE,
    policy: Policy = Policy(),
) -> DataFrame:
    """Run an order or return job for ``keys``, a single-column DataFrame or Parquet table of any size.

    The keys only limit which records are evaluated and updated. Debts, return rates and request values are still
    computed over all rows, so each key gets the same routes as in a full run. Passing the same keys again, regardless
    of order or duplicates, retries the same run. Returns one row per key and route with ``status`` set to ``routed``.
    Every other key gets one row with a null route: ``unknown`` if the order or line does not exist, else ``no_route``.
    """
    if job not in KEYED_JOBS:
        raise Refused(f"unknown job {job!r}; choose from {list(KEYED_JOBS)}")
    workspace = Workspace(spark, source, target)
    recipe = KEYED_JOBS[job]
    work_list = WorkList.of(
        spark, keys if isinstance(keys, DataFrame) else spark.read.parquet(keys)
    )
    routes = recipe.run(workspace, as_of, policy, work_list).select(recipe.key, "route")

    stored_rows = prune_to_keys(
        workspace.world, work_list.keys, recipe.moves, recipe.key
    ).unmoved(recipe.moves)
    existing_keys = stored_rows.select(recipe.key, F.lit(True).alias("known"))
    status = first_true_condition(
        {"routed": F.col("route").isNotNull(), "no_route": F.col("known")},
        otherwise="unknown",
    )
    return (
        work_list.keys.toDF(recipe.key)
        .join(existing_keys, recipe.key, "left")
        .join(routes, recipe.key, "left")
        .select(
            F.lit(job).alias("job"),
            F.col(recipe.key).alias("subject_key"),
            "route",
            status.alias("status"),
        )
    )
