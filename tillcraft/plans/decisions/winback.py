"""Select win-back offers for customers who have stopped ordering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.dates import utc_date
from tillcraft.functions.text import email_address
from tillcraft.operators.stacking import first_true_condition
from tillcraft.plans.decisions.dockets import CaseBatch, Keys
from tillcraft.plans.decisions.recipe import DecisionResult, Recipe
from tillcraft.plans.ledger.actions import Action
from tillcraft.plans.ledger.entries import WINBACK_EMAILS_TABLE, sent_winback_emails
from tillcraft.plans.model.terms import Policy
from tillcraft.settings import BUSINESS_DATE
from tillcraft.sources.workspace import Step, Workspace
from tillcraft.sources.world import Source, Target, World

CUSTOMER_KEY = "c_customer_sk"
ACTIVE_MONTHS = 12
PREMIUM_BANDS = 2


def winback_offers(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = BUSINESS_DATE,
    policy: Policy = Policy(),
    keys: Keys = None,
    run_id: int | None = None,
) -> DataFrame:
    """Choose an offer for each lapsed customer not emailed recently. The top income bands get the premium offer.

    Publishes verdicts, the outbox emails, and ``winback_mails`` with one record per customer and quarter, which
    prevents later runs from sending duplicate emails.
    """
    verdicts = WINBACK.run(
        Workspace(spark, source, target), as_of, policy, keys, run_id
    )
    return verdicts.select(
        CUSTOMER_KEY, "orders_before", F.col("route").alias("offer"), "mail_quarter"
    )


def judge_lapsed(world: World, docket: CaseBatch, policy: Policy) -> DataFrame:
    """Route customers with enough orders in the year before the inactivity period and none during it.

    The boundary date is in both periods. No customer is emailed twice in a quarter, even if the policy's email window
    is shorter.
    """
    _, as_of = docket.span()
    placed_date = F.col("so_placed_date")
    inactivity_start = F.add_months(as_of, -policy.quiet_months)
    lapsed = (
        world["sales_order"]
        .where(
            placed_date.between(
                F.add_months(as_of, -policy.quiet_months - ACTIVE_MONTHS), as_of
            )
        )
        .groupBy(F.col("so_customer_sk").alias(CUSTOMER_KEY))
        .agg(
            F.count("*").alias("orders_before"), F.max(placed_date).alias("last_order")
        )
        .where(
            (F.col("orders_before") >= policy.active_orders)
            & (F.col("last_order") < inactivity_start)
        )
    )
    suppression_start = F.least(
        F.date_sub(as_of, policy.mail_window_days), F.trunc(as_of, "quarter")
    )
    recent_emails = sent_winback_emails(world).where(
        utc_date("written_at") >= suppression_start
    )
    customers = docket.cases(
        world["customer_dim"].select(CUSTOMER_KEY, "ib_lower_bound"), CUSTOMER_KEY
    )
    eligible = lapsed.join(
        recent_emails.select(CUSTOMER_KEY).distinct(), CUSTOMER_KEY, "left_anti"
    ).join(customers, CUSTOMER_KEY)

    income_bands = world["customer_dim"].select("ib_lower_bound").dropna().distinct()
    premium_threshold = (
        income_bands.orderBy(F.desc("ib_lower_bound"))
        .limit(PREMIUM_BANDS)
        .agg(F.min("ib_lower_bound"))
        .scalar()
    )
    offer = first_true_condition(
        {"premium": F.col("ib_lower_bound") >= premium_threshold}, otherwise="standard"
    )
    quarter = F.format_string("%d-Q%d", F.year(as_of), F.quarter(as_of))
    return eligible.withColumns({"route": offer, "mail_quarter": quarter})


def _record_emails(step: Step, decided: DecisionResult) -> None:
    records = decided.verdicts.select(
        CUSTOMER_KEY,
        "mail_quarter",
        F.col("route").alias("offer"),
        email_address(CUSTOMER_KEY).alias("address"),
        "run_id",
        F.col("as_of").alias("written_at"),
    )
    step.append(WINBACK_EMAILS_TABLE, records)


WINBACK = Recipe(
    name="winback",
    subject={"customer_sk": CUSTOMER_KEY},
    customer=CUSTOMER_KEY,
    judge=judge_lapsed,
    reasons={
        "premium": "{orders_before} orders up to {last_order} and none since; income from {ib_lower_bound}",
        "standard": "{orders_before} orders up to {last_order} and none since",
    },
    actions=(
        Action(("premium",), "emit", "premium"),
        Action(("standard",), "emit", "standard"),
    ),
    effects=_record_emails,
)
