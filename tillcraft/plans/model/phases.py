"""Non-null business status flags for orders, order lines, customers and return lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.dates import within_last_days
from tillcraft.functions.numbers import (
    holds,
    money_sum,
    zero_if_null,
    ratio,
    ratio_exceeds,
)
from tillcraft.operators.joins import lookup
from tillcraft.operators.stacking import union_by_name
from tillcraft.plans.model.prices import (
    applicable_price,
    is_price_mismatch,
    priced_lines,
)
from tillcraft.plans.model.stock import (
    in_outage,
    with_outages,
    with_stock,
    with_stock_history,
)
from tillcraft.plans.model.terms import (
    Policy,
    is_late,
    is_overdue,
    is_pending,
    return_line_value,
    open_amount,
)
from tillcraft.settings import BUSINESS_DATE
from tillcraft.sources.world import Source, World


def order_phases(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = BUSINESS_DATE,
    policy: Policy = Policy()
) -> DataFrame:
    """Return status flags for each order and its invoice. An order is open from placement until delivery."""
    as_of_date = F.lit(as_of)
    paid_amount = F.col("inv_paid")
    delivered_date = F.col("so_delivered_date")
    return World.open(spark, source)["sales_order"].select(
        "so_order_number",
        holds(F.col("so_state") == "placed").alias("is_placed"),
        holds(F.col("so_state") == "held").alias("is_held"),
        holds(is_pending()).alias("is_pending"),
        holds(
            (F.col("so_placed_date") <= as_of_date)
            & (delivered_date.isNull() | (delivered_date > as_of_date))
        ).alias("is_open"),
        holds(F.col("so_value") > F.lit(policy.large_order)).alias("is_large"),
        open_amount().alias("open_amount"),
        holds(F.col("inv_status") == "open").alias("invoice_open"),
        holds(F.col("inv_status") == "paid").alias("invoice_paid"),
        holds(is_overdue(as_of_date)).alias("invoice_overdue"),
        holds((paid_amount > 0) & (paid_amount < F.col("inv_amount"))).alias(
            "invoice_partly_paid"
        ),
    )


def order_line_phases(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = BUSINESS_DATE,
    policy: Policy = Policy()
) -> DataFrame:
    """Return each order line's current stock, stock as of the sale date, warehouse outage flag and applicable price.

    A line is short if its warehouse has an outage or insufficient stock. It is mispriced if no price applies or its
    unit price differs from the applicable price by more than the tolerance. Missing stock is treated as 0.
    """
    world = World.open(spark, source)
    lines = with_stock_history(
        world["sales_line"], world, "sl_item_sk", "sl_warehouse_sk", "sl_sold_date"
    )
    lines = priced_lines(lines, world["sales_order"], world, "left")
    lines = with_outages(lines, world, "sl_warehouse_sk").withColumns(
        {
            "on_hand": zero_if_null("on_hand"),
            "outage": in_outage(F.lit(as_of)),
            "applicable_price": applicable_price(),
        }
    )
    return lines.select(
        "sl_order_number",
        F.col("sl_line_no").cast("int"),
        "on_hand",
        zero_if_null("on_hand_then").alias("on_hand_when_sold"),
        "outage",
        (F.col("outage") | (F.col("on_hand") < F.col("sl_quantity"))).alias("is_short"),
        "applicable_price",
        F.coalesce(
            is_price_mismatch(F.col("applicable_price"), policy.price_tolerance),
            F.lit(True),
        ).alias("is_mispriced"),
    )


def customer_phases(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = BUSINESS_DATE,
    policy: Policy = Policy()
) -> DataFrame:
    """Return each customer's overdue debt flag and return rate by value over the policy's lookback window."""
    world = World.open(spark, source)
    overdue_orders = world["sales_order"].where(is_overdue(F.lit(as_of)))
    returns = world["return_request_line"].where(
        within_last_days(F.col("rr_requested_date"), policy.share_window_days, as_of)
        & (F.col("rl_state") != "rejected")
    )
    purchases = world["sales_line"].where(
        within_last_days(F.col("sl_sold_date"), policy.share_window_days, as_of)
    )
    activity = union_by_name(
        [
            overdue_orders.select(
                F.col("so_customer_sk").alias("c_customer_sk"),
                F.lit(True).alias("owes"),
            ),
            returns.select(
                F.col("rl_customer_sk").alias("c_customer_sk"),
                return_line_value().alias("returned"),
            ),
            purchases.select("sl_customer_sk", "sl_ext_sales_price").toDF(
                "c_customer_sk", "bought"
            ),
        ]
    )
    totals = activity.groupBy("c_customer_sk").agg(
        F.bool_or("owes").alias("owes"),
        money_sum("returned").alias("returned"),
        money_sum("bought").alias("bought"),
    )
    returned_amount = F.col("returned")
    purchased_amount = F.col("bought")
    return (
        world["customer_dim"]
        .join(totals, "c_customer_sk", "left")
        .select(
            "c_customer_sk",
            holds("owes").alias("is_debtor"),
            returned_amount,
            purchased_amount,
            ratio(returned_amount, purchased_amount).alias("return_share"),
            holds(
                ratio_exceeds(returned_amount, purchased_amount, policy.abuse_share)
            ).alias("is_abusive"),
        )
    )


def return_line_phases(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = BUSINESS_DATE,
    policy: Policy = Policy()
) -> DataFrame:
    """Return status flags for each return line. Lines of unknown or undelivered orders are never flagged as late."""
    world = World.open(spark, source)
    lines = with_stock(
        with_purchase_details(world["return_request_line"], world),
        world,
        "rl_item_sk",
        "c_center_sk",
        "stock",
    )
    return lines.select(
        "rl_line_id",
        return_line_value().alias("line_amount"),
        holds(F.col("rl_state") == "received").alias("is_received"),
        "bought_here",
        holds(is_late(F.lit(as_of), policy)).alias("is_late"),
        holds(return_line_value() < F.lit(policy.small_value)).alias("small_value"),
        holds(F.col("stock") >= F.col("rl_quantity")).alias("in_stock"),
    )


def with_purchase_details(lines: DataFrame, world: World) -> DataFrame:
    """Enrich return lines with the order's customer and delivery date, an item-on-order flag and the home warehouse."""
    orders = world["sales_order"].select(
        F.col("so_order_number").alias("rr_order_number"),
        "so_customer_sk",
        "so_delivered_date",
    )
    ordered_items = (
        world["sales_line"].select("sl_order_number", "sl_item_sk").distinct()
    )
    ordered_items = ordered_items.toDF("rr_order_number", "rl_item_sk").withColumn(
        "bought_here", F.lit(True)
    )
    home_warehouses = world["customer_dim"].select(
        F.col("c_customer_sk").alias("rl_customer_sk"), "c_center_sk"
    )

    lines = lookup(lines, orders, "rr_order_number")
    lines = lookup(lines, ordered_items, ["rr_order_number", "rl_item_sk"]).withColumn(
        "bought_here", holds("bought_here")
    )
    return lookup(lines, home_warehouses, "rl_customer_sk")
