"""Top-down annual revenue planning from prior-year actuals and per-channel targets."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcraft.errors import CheckFailed, Refused
from tillcraft.functions.numbers import TOTAL_TYPE, money_sum, zero_if_null
from tillcraft.operators.stacking import first_true_condition, union_by_name
from tillcraft.plans.model.terms import filter_facts, with_category
from tillcraft.settings import BUSINESS_DATE, CHANNELS
from tillcraft.sources.scratch import materialize
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World

PLAN = "revenue_plan"
PLAN_CHANGES = "revenue_plan_changes"
CELL_KEY = ("channel", "category", "d_moy")
DEFAULT_TARGETS = {"marketplace": "110.5%"}


def build_revenue_plan(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    year: int = BUSINESS_DATE.year,
    targets: Mapping[str, str] = DEFAULT_TARGETS,
    pinned: str = "d_moy IN (1, 2)",
) -> DataFrame:
    """Build the plan for ``year`` and return each (channel, category, month) cell with its actual and variance.

    Each cell is seeded with its prior-year revenue. A channel's entry in ``targets`` is an amount or a percentage of
    prior-year revenue. Cells that match the SQL predicate ``pinned`` or have no positive revenue keep their seed value.
    The remaining target is allocated pro rata across the channel's other cells, to the cent and with no remainder.

    Validates that the actuals reconcile with each channel's revenue, then publishes the ``actual`` and ``plan``
    versions of ``revenue_plan`` and appends every cell whose plan changed to ``revenue_plan_changes``. Rerunning with
    the same arguments is a no-op; a run with different arguments supersedes that year's plan.
    """
    if unknown_channels := set(targets) - set(CHANNELS):
        raise Refused(
            f"unknown channels {sorted(unknown_channels)}; choose from {CHANNELS}"
        )
    workspace = Workspace(spark, source, target)
    is_plan_year = F.col("plan_year") == year
    if step := workspace.unless_current(
        f"revenue_plan/{year}", targets=targets, pinned=pinned
    ):
        world = workspace.world
        cells = materialize(
            allocate_targets(
                _aggregate_actuals(world, year - 1), targets, F.expr(pinned)
            )
        )
        versions = cells.unpivot(
            [*CELL_KEY, "basis"], ["actual", "plan"], "version", "revenue"
        )
        other_years = [world[PLAN].where(~is_plan_year)] if PLAN in world else []
        step.replace(
            PLAN,
            union_by_name(
                [versions.withColumn("plan_year", F.lit(year)), *other_years]
            ),
        )
        _validate_actuals(step.world[PLAN].where(is_plan_year), world, year - 1)

        plan_exists = PLAN in world and not world[PLAN].where(is_plan_year).isEmpty()
        old_plan = (
            _with_variance(world[PLAN].where(is_plan_year))
            if plan_exists
            else cells.withColumn("plan", F.col("actual"))
        )
        step.supersede(
            PLAN_CHANGES,
            _diff_plans(old_plan, cells).withColumn("plan_year", F.lit(year)),
            "change_no",
        )
        step.publish()
    return _with_variance(workspace.world[PLAN].where(is_plan_year))


def allocate_targets(
    cells: DataFrame, targets: Mapping[str, str], is_pinned: Column
) -> DataFrame:
    """Allocate targets pro rata to ``actual``, adding ``plan`` and its ``basis``: seed, pinned, zero_base or spread.

    The cumulative allocation is truncated to cents, so each cell is off by less than a cent and the total is exact.
    """
    actual = F.col("actual")
    channel_window = Window.partitionBy("channel")
    basis_conditions = {
        "seed": ~F.col("channel").isin(list(targets)),
        "pinned": is_pinned,
        "zero_base": actual <= 0,
    }
    is_spread = F.col("basis") == "spread"
    weight = _cents(F.when(is_spread, actual).otherwise(0))

    total = F.sum(actual).over(channel_window).cast(TOTAL_TYPE)
    target_amounts = [
        F.when(F.col("channel") == name, _parse_target(str(text), total))
        for name, text in targets.items()
    ]
    allocatable_cents = _cents(F.coalesce(*target_amounts, total) - total) + F.sum(
        weight
    ).over(channel_window)
    cumulative_weight = F.sum(weight).over(
        channel_window.orderBy("d_moy", "category").rowsBetween(
            Window.unboundedPreceding, 0
        )
    )

    def prorate(weights: Column) -> Column:
        return F.call_function(
            "div",
            allocatable_cents * weights,
            F.nullifzero(F.sum(weight).over(channel_window)),
        )

    allocation = (
        prorate(cumulative_weight) - prorate(cumulative_weight - weight)
    ) * F.lit(Decimal("0.01"))
    plan = F.when(is_spread, allocation).otherwise(actual).cast(TOTAL_TYPE)
    return cells.withColumn(
        "basis", first_true_condition(basis_conditions, otherwise="spread")
    ).withColumn("plan", plan)


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(24,0)")


def _parse_target(text: str, total: Column) -> Column:
    return F.round(
        (
            total * F.lit(Decimal(text[:-1]) / 100)
            if text.endswith("%")
            else F.lit(Decimal(text))
        ),
        2,
    )


def _aggregate_actuals(world: World, year: int) -> DataFrame:
    per_item = filter_facts(world, "sales_fact", years=[year]).groupBy(
        "channel", "item_sk", "d_moy"
    )
    per_item = per_item.agg(F.sum("ext_sales_price").alias("actual"))
    return (
        with_category(per_item, world, how="left")
        .groupBy(*CELL_KEY)
        .agg(zero_if_null(money_sum("actual")).alias("actual"))
    )


def _validate_actuals(versions: DataFrame, world: World, year: int) -> None:
    negated_sales = filter_facts(world, "sales_fact", years=[year]).select(
        "channel", (-F.col("ext_sales_price")).alias("revenue")
    )
    diffs = (
        union_by_name([versions.where("version = 'actual'"), negated_sales])
        .groupBy("channel")
        .agg(F.sum("revenue").alias("gap"))
    )
    if mismatches := dict(diffs.where("gap <> 0").collect()):
        raise CheckFailed(
            f"the actuals differ from the channels' revenue by {mismatches}"
        )


def _diff_plans(before: DataFrame, after: DataFrame) -> DataFrame:
    plans = before.select(*CELL_KEY, F.col("plan").alias("old_plan")), after.select(
        *CELL_KEY, F.col("plan").alias("new_plan")
    )
    combined = (
        union_by_name(plans)
        .groupBy(*CELL_KEY)
        .agg(*[F.max(name).alias(name) for name in ("old_plan", "new_plan")])
    )
    return combined.where("old_plan IS DISTINCT FROM new_plan")


def _with_variance(versions: DataFrame) -> DataFrame:
    amounts = [
        F.max(F.when(F.col("version") == name, F.col("revenue"))).alias(name)
        for name in ("actual", "plan")
    ]
    cells = versions.groupBy(*CELL_KEY, "basis").agg(*amounts)
    return cells.withColumn(
        "variance", (F.col("plan") - F.col("actual")).cast(TOTAL_TYPE)
    )
