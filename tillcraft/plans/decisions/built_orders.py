"""Build the order tables from the sales facts and run the release rules on them."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.numbers import holds
from tillcraft.plans.decisions.release import ORDER, RELEASE_ORDER
from tillcraft.plans.documents.build import run_derivations
from tillcraft.plans.documents.invoices import PAYMENT_TERM_DAYS, invoices_for
from tillcraft.plans.documents.orders import build_order_headers, order_lines
from tillcraft.plans.documents.prices import (
    PRICE_YEAR,
    RECENT_DAYS,
    VALUE_CAP,
    Repricing,
    price_list,
)
from tillcraft.plans.model.terms import Policy
from tillcraft.settings import BUSINESS_DATE
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World


def release_built_orders(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = BUSINESS_DATE,
    paid_before: date = BUSINESS_DATE - timedelta(days=14),
    reprice_days: int = RECENT_DAYS,
    policy: Policy = Policy(),
) -> DataFrame:
    """Derive orders, lines, list prices and invoices from the sales facts, then evaluate undelivered orders for release.

    The results are published as ``sales_order``, ``sales_line`` and the items' ``list_prices`` for all decision jobs to
    read. Undelivered orders from the last ``reprice_days`` days are repriced, and delivered orders are invoiced. The
    facts contain no payments, so invoices due before ``paid_before`` are treated as paid. An interrupted run can be
    resumed. Returns one row per order and route.
    """
    workspace = Workspace(spark, source, target)
    params = {"as_of": as_of, "paid_before": paid_before, "reprice_days": reprice_days}
    if step := workspace.once("order_system", **params):
        stages = [
            {"orders": lambda world: {"orders": build_order_headers(world, as_of)}},
            {"order_lines": lambda world: {"order_lines": order_lines(world)}},
            {
                "price_list": lambda world: {
                    "price_list": price_list(world["order_lines"], PRICE_YEAR)
                }
            },
            {"items": lambda world: {"item_dim": _items_with_list_prices(world)}},
            {"order_tables": lambda world: _build_order_tables(world, **params)},
        ]
        derived = run_derivations(workspace.staging(), stages, **params)
        step.adopt(derived, ["price_list", "item_dim", "sales_order", "sales_line"])
        step.publish()

    verdicts = RELEASE_ORDER.run(workspace, as_of, policy)
    return verdicts.select(
        F.when(F.col(ORDER) % 2 == 0, "marketplace").otherwise("web").alias("channel"),
        F.shiftright(ORDER, 1).alias("document_number"),
        "route",
        F.col("so_value").alias("order_value"),
        "n_short",
        "n_price",
        "n_due",
    )


def _order_number() -> Column:
    """Build an order number with the channel in its lowest bit, as document numbers can repeat across channels."""
    return 2 * F.col("document_number") + (F.col("channel") == "web").cast("bigint")


def _items_with_list_prices(world: World) -> DataFrame:
    """Join the derived list prices to ``item_dim``, adding any sold items it lacks so that their prices apply."""
    price_entries = F.sort_array(
        F.collect_list(F.struct("channel", "valid_from", "valid_to", "price"))
    )
    item_prices = (
        world["price_list"]
        .groupBy(F.col("item_sk").alias("i_item_sk"))
        .agg(price_entries.alias("list_prices"))
    )
    items = world["item_dim"].drop("list_prices").join(item_prices, "i_item_sk", "full")
    return items.withColumn(
        "i_item_id",
        F.coalesce("i_item_id", F.format_string("unlisted-%d", "i_item_sk")),
    )


def _build_order_tables(
    world: World, as_of: date, paid_before: date, reprice_days: int
) -> dict[str, DataFrame]:
    is_delivered = F.col("delivered_date") <= F.lit(as_of)
    is_paid = F.col("due") < F.lit(paid_before)
    headers = world["orders"].withColumn(ORDER, _order_number())
    invoices = invoices_for(
        headers.where(is_delivered), [ORDER], 1, PAYMENT_TERM_DAYS
    ).drop("customer_sk")
    orders = headers.join(invoices, ORDER, "left").select(
        ORDER,
        *[
            F.col(name).alias(f"so_{name}")
            for name in ("channel", "customer_sk", "placed_date")
        ],
        F.when(is_delivered, F.col("delivered_date")).alias("so_delivered_date"),
        F.col("order_warehouse_sk").alias("so_warehouse_sk"),
        F.col("order_value").alias("so_value"),
        F.when(is_delivered, "released").otherwise("placed").alias("so_state"),
        F.lit(None).cast("string").alias("so_held_for"),
        *[
            F.col(name).alias(f"inv_{name}")
            for name in ("invoice_id", "issued", "due", "amount")
        ],
        F.when(is_paid, F.col("amount")).when(~is_paid, 0).alias("inv_paid"),
        F.when(is_paid, "paid").when(~is_paid, "open").alias("inv_status"),
    )
    lines = world["order_lines"].select(
        _order_number().alias("sl_order_number"),
        F.col("line_no").cast("bigint").alias("sl_line_no"),
        *[
            F.col(name).alias(f"sl_{name}")
            for name in ("item_sk", "quantity", "unit_price")
        ],
        F.col("amount").alias("sl_ext_sales_price"),
        *[
            F.col(name).alias(f"sl_{name}")
            for name in ("warehouse_sk", "sold_date", "customer_sk", "channel")
        ],
    )
    to_reprice = headers.where(
        ~holds(is_delivered) & (F.datediff(F.lit(as_of), "placed_date") < reprice_days)
    )
    to_reprice = to_reprice.withColumnsRenamed(
        {name: f"so_{name}" for name in ("channel", "customer_sk", "placed_date")}
    )
    return Repricing(
        world.with_tables(sales_order=orders, sales_line=lines), to_reprice, VALUE_CAP
    ).tables()
