"""Dry-run the rules without recording verdicts or modifying tables, to test thresholds and catch regressions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.errors import Refused
from tillcraft.operators.stacking import union_with_label
from tillcraft.plans.decisions.inbound import MONITOR_INBOUND
from tillcraft.plans.decisions.release import RELEASE_ORDER
from tillcraft.plans.decisions.reorder import REORDER
from tillcraft.plans.decisions.returns import DECIDE_RETURN
from tillcraft.plans.decisions.settlement import SETTLE
from tillcraft.plans.decisions.winback import WINBACK
from tillcraft.plans.ledger.history import compare_routes
from tillcraft.plans.model.terms import POLICIES, Policy
from tillcraft.settings import BUSINESS_DATE
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World

RECIPES = {
    recipe.name: recipe
    for recipe in (
        RELEASE_ORDER,
        DECIDE_RETURN,
        MONITOR_INBOUND,
        SETTLE,
        REORDER,
        WINBACK,
    )
}


def policy_impact(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = BUSINESS_DATE,
    current: str = "us",
    policy: Policy = POLICIES["cz"],
    recipes: Sequence[str] = (RELEASE_ORDER.name, DECIDE_RETURN.name),
) -> DataFrame:
    """Return the subjects whose routes differ between ``policy`` and the policy named by ``current``."""
    world = World.open(spark, source)
    policy_routes = [
        union_with_label("recipe", _execute_dry_runs(world, recipes, as_of, variant))
        for variant in (POLICIES[current], policy)
    ]
    return (
        compare_routes(*policy_routes)
        .drop("finding")
        .toDF("recipe", "subject", "current_routes", "proposed_routes")
    )


def export_expected_routes(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = BUSINESS_DATE,
    policy: Policy = Policy(),
    recipes: Sequence[str] = tuple(RECIPES),
) -> DataFrame:
    """Export each recipe's routes and reasons as a sorted CSV baseline for :func:`verify_routes`.

    Returns the subject count per route, as a quick check that every rule still fires.
    """
    workspace = Workspace(spark, source, target)
    step = workspace.step("expected_routes", as_of=as_of, recipes=recipes)
    for name, routes in _execute_dry_runs(
        workspace.world, recipes, as_of, policy
    ).items():
        step.export(name, routes, ["subject", "route"])
    step.publish()
    exported = union_with_label(
        "recipe", {name: workspace.exported(name) for name in recipes}
    )
    return exported.groupBy("recipe", "route").agg(F.count("*").alias("subjects"))


def verify_routes(
    spark: SparkSession, source: Source, *, expected: str, policy: Policy = Policy()
) -> DataFrame:
    """Replay the rules for the as-of date of the baseline in directory ``expected``, and return subjects that differ."""
    baseline = Workspace(spark, expected, expected)
    if not (export := baseline.finished("expected_routes")):
        raise Refused(f"{expected} holds no expected routes")
    recipes = export.parameters["recipes"]
    as_of = date.fromisoformat(export.parameters["as_of"])
    expected_routes = {name: baseline.exported(name) for name in recipes}
    actual_routes = _execute_dry_runs(World.open(spark, source), recipes, as_of, policy)
    return compare_routes(
        union_with_label("recipe", expected_routes),
        union_with_label("recipe", actual_routes),
    )


def _execute_dry_runs(
    world: World, recipes: Sequence[str], as_of: date, policy: Policy
) -> dict[str, DataFrame]:
    if unknown := set(recipes) - set(RECIPES):
        raise Refused(f"unknown recipes {sorted(unknown)}; choose from {list(RECIPES)}")
    results = {
        name: RECIPES[name].decide(world, RECIPES[name].batch(as_of, policy), policy)
        for name in recipes
    }
    return {
        name: result.verdicts.select("subject", "route", "reason")
        for name, result in results.items()
    }
