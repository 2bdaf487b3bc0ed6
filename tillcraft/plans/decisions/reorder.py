"""Generate purchase proposals for low-stock items."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.numbers import zero_if_null, rounded_ratio
from tillcraft.operators.ordering import with_global_row_number
from tillcraft.plans.decisions.dockets import CaseBatch
from tillcraft.plans.decisions.recipe import DecisionResult, Recipe
from tillcraft.plans.ledger.actions import APPROVAL_DEADLINE, Action
from tillcraft.plans.model.stock import with_stock
from tillcraft.plans.model.terms import Policy
from tillcraft.settings import BUSINESS_DATE
from tillcraft.sources.workspace import Step, Workspace
from tillcraft.sources.world import Source, Target, World

PROPOSALS_TABLE = "purchase_proposals"
PROPOSAL_COLUMNS = (
    "item_sk",
    "warehouse_sk",
    "on_hand",
    "weekly_demand",
    "proposed_qty",
)


def reorder_proposals(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = BUSINESS_DATE,
    policy: Policy = Policy(),
    run_id: int | None = None,
) -> DataFrame:
    """Propose a purchase wherever stock covers too few weeks of recent demand, and return this run's proposals.

    Publishes verdicts, hand-offs pending buyer approval, and ``purchase_proposals``. Proposal IDs are negative to
    avoid collisions with IDs from the purchasing system.
    """
    proposals = REORDER.run(
        Workspace(spark, source, target),
        as_of,
        policy,
        run_id=run_id,
        result=PROPOSALS_TABLE,
    )
    return proposals.select(*PROPOSAL_COLUMNS, "proposal_id")


def judge_cover(world: World, docket: CaseBatch, policy: Policy) -> DataFrame:
    """Return the item and warehouse pairs to reorder as of the batch date.

    Stock is compared with demand in whole units to avoid rounding.
    """
    _, day = docket.span()
    weeks = policy.demand_weeks
    demand = (
        world["sales_line"]
        .where(F.col("sl_sold_date").between(F.date_sub(day, 7 * weeks), day))
        .groupBy(
            F.col("sl_item_sk").alias("item_sk"),
            F.col("sl_warehouse_sk").alias("warehouse_sk"),
        )
        .agg(F.sum("sl_quantity").alias("units"))
    )
    demand_with_stock = with_stock(
        docket.cases(demand, "item_sk"), world, "item_sk", "warehouse_sk", "on_hand"
    )
    units = F.col("units")
    stock = zero_if_null("on_hand").cast("bigint")
    return demand_with_stock.where(
        stock * weeks < units * policy.cover_weeks
    ).withColumns(
        {
            "route": F.lit("propose"),
            "on_hand": zero_if_null("on_hand"),
            "weekly_demand": rounded_ratio(units, F.lit(weeks), 2, precision=12),
            "proposed_qty": F.ceil(units * policy.order_up_to_weeks / weeks) - stock,
        }
    )


def _append_proposals(step: Step, decided: DecisionResult) -> None:
    existing_count = sum(
        part.rows for part in decided.world.parts.get(PROPOSALS_TABLE, [])
    )
    proposals = decided.verdicts.select(
        "run_id", *PROPOSAL_COLUMNS, F.lit("proposed").alias("state")
    )
    numbered_proposals = with_global_row_number(
        proposals, ["item_sk", "warehouse_sk"], "proposal_id", start=existing_count + 1
    )
    step.append(
        PROPOSALS_TABLE,
        numbered_proposals.withColumn("proposal_id", -F.col("proposal_id")),
    )


REORDER = Recipe(
    name="reorder_proposals",
    subject={"item_sk": "item_sk", "warehouse_sk": "warehouse_sk"},
    judge=judge_cover,
    reasons={
        "propose": "at {weekly_demand} a week, the {on_hand} in stock will not last {cover_weeks} weeks"
    },
    actions=(
        Action(
            ("propose",),
            "handoff",
            "purchasing",
            approver="buyer",
            due=APPROVAL_DEADLINE,
        ),
    ),
    effects=_append_proposals,
)
