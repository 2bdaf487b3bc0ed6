"""Release open orders, or hold them for Sales (stock, price) or for accounts receivable (overdue invoices)."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcraft.functions.numbers import TOTAL_TYPE, zero_if_null
from tillcraft.functions.subjects import subject_key
from tillcraft.operators.joins import lookup
from tillcraft.operators.ranking import top_per_group
from tillcraft.operators.stacking import (
    explode_true_conditions,
    first_true_condition,
    union_by_name,
)
from tillcraft.operators.transitions import is_effective_outcome, transition_outcome
from tillcraft.plans.decisions.dockets import BatchRun, CaseBatch, Keys, WorkList
from tillcraft.plans.decisions.focus import prune_to_cases
from tillcraft.plans.decisions.recipe import DecisionResult, Recipe
from tillcraft.plans.documents.invoices import INVOICE_REGISTER_TABLE
from tillcraft.plans.ledger.actions import APPROVAL_DEADLINE, Action
from tillcraft.plans.ledger.history import latest_runs
from tillcraft.plans.ledger.tasks import CONFIRMATION
from tillcraft.plans.model.prices import is_price_mismatch, priced_lines
from tillcraft.plans.model.stock import (
    in_outage,
    resolve_stock_table,
    with_outages,
    with_stock,
)
from tillcraft.plans.model.terms import PENDING_STATES, Policy, open_amount
from tillcraft.settings import BUSINESS_DATE
from tillcraft.sources.moves import ORDER_TRANSITION_LOG
from tillcraft.sources.scratch import materialize
from tillcraft.sources.workspace import Step, Workspace
from tillcraft.sources.world import Source, Target, World

ORDER = ORDER_TRANSITION_LOG.key
TRANSITIONS_TABLE = "order_transitions"
MAX_EVIDENCE_ROWS = 5


def release_orders(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = BUSINESS_DATE,
    policy: Policy = Policy(),
    keys: Keys = None,
    run_id: int | None = None,
) -> DataFrame:
    """Evaluate placed and held orders, or those in ``keys``, and return one row per order and route.

    An order can be held for both departments. An order that passes all checks but exceeds the confirmation threshold
    keeps its state until its release is approved; approval is requested once, and ``morning_release`` processes the
    response. Publishes verdicts, the evidence for each hold, actions and order state transitions.
    """
    verdicts = RELEASE_ORDER.run(
        Workspace(spark, source, target), as_of, policy, keys, run_id
    )
    return verdicts.select(ORDER, "route", "n_short", "n_price", "n_due")


def hold_evidence(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = BUSINESS_DATE,
    policy: Policy = Policy(),
    keys: Keys = None,
    run_id: int | None = None,
    rows: int = MAX_EVIDENCE_ROWS,
) -> DataFrame:
    """Report why orders would be held, without holding them: the first ``rows`` findings of each type and their total.

    The results are appended to ``hold_evidence`` under the run's ID.
    """
    workspace = Workspace(spark, source, target)
    batch = RELEASE_ORDER.batch(as_of, policy, WorkList.of(spark, keys), run_id)
    if step := workspace.once(f"hold_evidence/{batch.run_id}", as_of=as_of, rows=rows):
        step.append(
            "hold_evidence",
            build_evidence(
                with_suspect_lines(workspace.world, batch, policy), batch, rows
            ),
        )
        step.publish()
    return (
        workspace.world["hold_evidence"]
        .where(F.col("run_id") == batch.run_id)
        .drop("run_id", "as_of", "trigger")
    )


def with_suspect_lines(world: World, docket: CaseBatch, policy: Policy) -> World:
    """Add ``suspect_lines`` to the world: the batch's order lines with a shortfall, price issue or possible outage.

    This small table holds everything that verdicts and evidence need from the line, stock and price tables. The
    world's large tables are pruned to the rows that the batch's orders reference.
    """
    orders = docket.narrow(
        docket.candidates(world, "sales_order", PENDING_STATES), ORDER
    )
    pruned_world = _prune_to_orders(world, orders)
    return pruned_world.with_tables(
        suspect_lines=suspect_lines(pruned_world, orders, *docket.span(), policy)
    )


def suspect_lines(
    world: World,
    orders: DataFrame,
    start_date: Column,
    end_date: Column,
    policy: Policy,
) -> DataFrame:
    """Materialize the table for :func:`with_suspect_lines`, for the given orders and inclusive date range."""
    lines = priced_lines(world["sales_line"], orders, world)
    wrong_price = F.array_max(
        F.filter(
            "prices", lambda price: is_price_mismatch(price, policy.price_tolerance)
        )
    )
    lines = lines.withColumns(
        {"wrong_price": wrong_price, "unpriced": F.col("prices").isNull()}
    )
    lines = with_outages(
        with_stock(lines, world, "sl_item_sk", "sl_warehouse_sk", "on_hand"),
        world,
        "sl_warehouse_sk",
    )

    overlapping_outages = F.filter(
        "outages",
        lambda outage: (outage["valid_from"] <= end_date)
        & (F.ifnull(outage["valid_to"], end_date) >= start_date),
    )
    checked_lines = lines.select(
        F.col("sl_order_number").alias(ORDER),
        "sl_line_no",
        (F.col("sl_quantity").cast("bigint") - zero_if_null("on_hand")).alias(
            "missing"
        ),
        (F.col("unpriced") | F.col("wrong_price").isNotNull()).alias("mispriced"),
        "wrong_price",
        overlapping_outages.alias("outages"),
    )
    return materialize(
        checked_lines.where("missing > 0 OR mispriced OR size(outages) > 0")
    )


def judge_orders(world: World, docket: CaseBatch, policy: Policy) -> DataFrame:
    """Assign routes to the batch's orders. ``world`` must have been prepared by :func:`with_suspect_lines`."""
    # Pre-aggregate lines with the same outages before joining them to their order's evaluation dates.
    line_counts = world["suspect_lines"].groupBy(ORDER, "outages")
    line_counts = line_counts.agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("missing") > 0).alias("short"),
        F.count_if("mispriced").alias("mispriced"),
    )
    shortfall_count = F.when(in_outage(F.col("day")), F.col("lines")).otherwise(
        F.col("short")
    )
    findings = docket.cases(line_counts, ORDER).groupBy(ORDER, "day")
    findings = findings.agg(
        F.sum(shortfall_count).alias("n_short"), F.sum("mispriced").alias("n_price")
    )

    orders = docket.cases(pending_orders(world), ORDER).select(
        ORDER, "so_customer_sk", "so_value", "day"
    )
    invoices = open_invoices(world).select(
        "so_customer_sk", "inv_due", F.lit(1).alias("n_due")
    )
    orders = docket.totals_before(orders, invoices, "so_customer_sk", "inv_due")
    orders = orders.join(findings, [ORDER, "day"], "left").fillna(
        0, ["n_short", "n_price", "n_due"]
    )

    hold_sales = F.col("n_short") + F.col("n_price") > 0
    hold_ar = F.col("n_due") > 0
    passes_checks = ~hold_sales & ~hold_ar
    needs_approval = F.col("so_value") > F.lit(policy.confirmation_threshold)
    route_conditions = {
        "hold_sales": hold_sales,
        "hold_ar": hold_ar,
        "release_confirmed": passes_checks & needs_approval,
        "release": passes_checks & ~needs_approval,
    }
    return orders.withColumn("route", explode_true_conditions(route_conditions))


def build_evidence(world: World, batch: BatchRun, rows: int) -> DataFrame:
    """Return the first ``rows`` findings per order and context, with the ``total`` count before truncation.

    Overdue invoices are ranked and limited per customer before the join to orders, which avoids a join explosion for
    customers with many of both.
    """
    day, _ = batch.span()
    context_conditions = {
        "shortfall": (F.col("missing") > 0) | in_outage(day),
        "price_differences": F.col("mispriced"),
    }
    amount = F.when(F.col("context") == "shortfall", F.col("missing")).otherwise(
        F.col("wrong_price")
    )
    lines = world["suspect_lines"].withColumn(
        "context", explode_true_conditions(context_conditions)
    )
    lines = lines.select(
        ORDER, "context", F.col("sl_line_no").alias("ref"), amount.alias("amount")
    )
    line_findings = _top_findings(lines, [ORDER, "context"], rows).withColumn(
        "route", F.lit("hold_sales")
    )

    overdue_invoices = (
        open_invoices(world)
        .where(F.col("inv_due") < day)
        .withColumnRenamed(ORDER, "ref")
    )
    orders = batch.narrow(pending_orders(world), ORDER).select(ORDER, "so_customer_sk")
    invoice_findings = lookup(
        orders,
        _top_findings(overdue_invoices, ["so_customer_sk"], rows),
        "so_customer_sk",
        "inner",
    )
    invoice_findings = invoice_findings.withColumns(
        {"context": F.lit("overdue"), "route": F.lit("hold_ar")}
    )

    findings = union_by_name([line_findings, invoice_findings])
    findings = findings.select(
        ORDER,
        "context",
        "row_no",
        "route",
        "ref",
        F.col("amount").cast(TOTAL_TYPE),
        "total",
    )
    return batch.stamp(findings.withColumn("truncated", F.col("total") > rows), ORDER)


def latest_order_decisions(verdicts: DataFrame) -> DataFrame:
    """Return the ``run_id`` and ``routes`` of each subject's latest release run, with its order number if present."""
    return latest_runs(verdicts).withColumn(ORDER, subject_key("order_number"))


def transition_orders(
    step: Step, world: World, decisions: DataFrame, only_pending: bool = True
) -> DataFrame:
    """Add the decisions' transitions to a step, and append those that change state to ``order_transitions``.

    Each decision has an order number, ``run_id``, ``as_of``, ``routes`` and optionally ``approved_by``. If an order has
    several decisions, all but the last must be holds. Returns the decisions (only for pending orders if
    ``only_pending``) with the target state ``wanted``, ``outcome``, ``new_state`` and ``held_for``.
    """
    orders = pending_orders(world) if only_pending else world["sales_order"]
    approver = (
        F.col("approved_by")
        if "approved_by" in decisions.columns
        else F.lit(None).cast("string")
    )
    has_route = {
        route: F.array_contains("routes", route) for route in RELEASE_ORDER.reasons
    }
    is_held = has_route["hold_sales"] | has_route["hold_ar"]
    departments = {
        "both": has_route["hold_sales"] & has_route["hold_ar"],
        "Sales": has_route["hold_sales"],
        "AR": has_route["hold_ar"],
    }
    needs_approval = has_route["release_confirmed"] & ~is_held

    def update_if_effective(column: str, new_value: Column) -> Column:
        return F.when(is_effective_outcome(F.col("outcome")), new_value).otherwise(
            F.col(column)
        )

    transitions = (
        orders.select(ORDER, *ORDER_TRANSITION_LOG.columns)
        .join(decisions, ORDER)
        .withColumn(
            "held_before",
            F.lag(is_held).over(Window.partitionBy(ORDER).orderBy("as_of")),
        )
        .withColumn(
            "old_state",
            F.when(F.col("held_before"), "held").otherwise(F.col("so_state")),
        )
        .withColumn("wanted", F.when(is_held, "held").otherwise("released"))
        .withColumn(
            "outcome",
            transition_outcome(
                ORDER_TRANSITION_LOG.machine,
                F.col("old_state"),
                F.col("wanted"),
                needs_approval,
            ),
        )
        .withColumn("new_state", update_if_effective("old_state", F.col("wanted")))
        .withColumn(
            "held_for",
            update_if_effective("so_held_for", first_true_condition(departments)),
        )
    )
    updates = transitions.where(is_effective_outcome(F.col("outcome")))
    updates = updates.where(
        "outcome = 'applied' OR held_before OR held_for IS DISTINCT FROM so_held_for"
    )
    updates = updates.select(
        ORDER, "new_state", "held_for", "run_id", "as_of", approver
    )
    step.move(
        world,
        "sales_order",
        updates.toDF(
            ORDER, *ORDER_TRANSITION_LOG.columns, "run_id", "as_of", "approved_by"
        ),
    )
    step.append(
        TRANSITIONS_TABLE,
        transitions.where("outcome = 'applied'")[
            ORDER, "run_id", "old_state", "new_state", "held_for"
        ],
    )
    return transitions


def pending_orders(world: World) -> DataFrame:
    """Return the orders that are still awaiting release."""
    return world.in_states("sales_order", PENDING_STATES)


def open_invoices(world: World) -> DataFrame:
    """Return the order, customer, ``inv_due`` and outstanding ``amount`` of each unpaid invoice.

    An invoice issued by this pipeline counts as unpaid until it appears in the order system.
    """
    orders = world.unmoved("sales_order")
    unpaid_orders = orders.where("inv_status = 'open'")
    source_invoices = unpaid_orders.select(
        ORDER, "so_customer_sk", "inv_due", open_amount().alias("amount")
    )
    if INVOICE_REGISTER_TABLE not in world:
        return source_invoices
    unsynced_invoices = world[INVOICE_REGISTER_TABLE].join(
        orders.where("inv_invoice_id IS NULL AND inv_status IS NULL"),
        ORDER,
        "left_semi",
    )
    return source_invoices.union(
        unsynced_invoices.select(ORDER, "customer_sk", "due", "amount")
    )


def _prune_to_orders(world: World, orders: DataFrame) -> World:
    """Prune the world to the given orders' lines, items and customers, keeping all of those customers' invoices."""
    order_join_keys = {
        "sales_order": {ORDER: [ORDER], "so_customer_sk": ["so_customer_sk"]},
        "sales_line": {"sl_order_number": [ORDER]},
        "customer_dim": {"c_customer_sk": ["so_customer_sk"]},
        INVOICE_REGISTER_TABLE: {"customer_sk": ["so_customer_sk"]},
    }
    pruned_world = prune_to_cases(world, orders, order_join_keys)
    lines = lookup(
        pruned_world["sales_line"].withColumnRenamed("sl_order_number", ORDER),
        orders,
        ORDER,
        "left_semi",
    )
    line_join_keys = {
        "item_dim": {"i_item_sk": ["sl_item_sk"]},
        resolve_stock_table(world): {"inv_item_sk": ["sl_item_sk"]},
    }
    return prune_to_cases(
        pruned_world, lines.select("sl_item_sk").distinct(), line_join_keys
    )


def _top_findings(findings: DataFrame, group_cols: list[str], rows: int) -> DataFrame:
    totals = findings.groupBy(group_cols).agg(F.count("*").alias("total"))
    return top_per_group(findings, group_cols, ["ref"], rows, "row_no").join(
        totals, group_cols
    )


def _apply_effects(step: Step, decided: DecisionResult) -> None:
    if isinstance(decided.docket, BatchRun):
        step.append(
            "release_order_details",
            build_evidence(decided.world, decided.docket, MAX_EVIDENCE_ROWS),
        )
    decisions = decided.verdicts.groupBy(ORDER, "run_id", "as_of").agg(
        F.collect_set("route").alias("routes")
    )
    transition_orders(step, decided.world, decisions)


RELEASE_ORDER = Recipe(
    name="release_order",
    subject={"order_number": ORDER},
    moves="sales_order",
    task=CONFIRMATION,
    prepare=with_suspect_lines,
    judge=judge_orders,
    reasons={
        "hold_sales": "{n_short} lines cannot ship and {n_price} are not at the valid price",
        "hold_ar": "the customer has {n_due} invoices past due",
        "release_confirmed": "no findings, but {so_value} is more than {confirmation_threshold} and needs approval",
        "release": "no findings",
    },
    actions=(
        Action(("release",), "release"),
        Action(
            ("release_confirmed",),
            "release_confirmed",
            approver="sales_manager",
            due=APPROVAL_DEADLINE,
        ),
        Action(("hold_sales",), "hold", "Sales"),
        Action(("hold_sales",), "notify", "sales"),
        Action(("hold_ar",), "hold", "AR"),
        Action(("hold_ar",), "notify", "ar"),
    ),
    effects=_apply_effects,
)
