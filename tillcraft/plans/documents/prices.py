"""Derive list prices and apply prices to orders."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.numbers import PRICE_TYPE, holds, money_sum
from tillcraft.operators.joins import lookup, apply_updates
from tillcraft.operators.ranking import discrete_median
from tillcraft.operators.stacking import union_by_name
from tillcraft.plans.model.prices import applicable_price, priced_lines
from tillcraft.settings import BUSINESS_DATE
from tillcraft.sources.scratch import materialize
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World

PRICE_YEAR = 2024
PRIOR_YEAR_PRICE_FACTOR = Decimal("0.97")
RECENT_DAYS = 28
VALUE_CAP = Decimal(40_000)
LINE_KEY = ("sl_order_number", "sl_line_no")


def build_price_list(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    year: int = PRICE_YEAR,
) -> DataFrame:
    """Publish and return the ``price_list`` derived from the order lines; see :func:`price_list`."""
    workspace = Workspace(spark, source, target)
    step = workspace.step("price_list", year=year)
    lines = workspace.world["sales_line"].select(
        "sl_item_sk", "sl_channel", "sl_unit_price", "sl_sold_date"
    )
    step.replace(
        "price_list",
        price_list(lines.toDF("item_sk", "channel", "unit_price", "sold_date"), year),
    )
    step.publish()
    return workspace.world["price_list"]


def price_list(lines: DataFrame, year: int) -> DataFrame:
    """Return two prices per item and channel: the median paid, valid from ``year``, and 97% of it for the prior year.

    The median uses the positive prices of that year, or of all years if the item did not sell in it. Lines are
    pre-aggregated to a count per price, so even a best-selling item has only one row per distinct price.
    """
    product_key = ["item_sk", "channel"]
    is_in_year = holds(F.year("sold_date") == year)
    # Products can have a null item or channel, so wrap the key in a struct to make the join null-safe.
    paid_lines = lines.where(F.col("unit_price") > 0).withColumn(
        "product", F.struct(*product_key)
    )
    unsold_products = (
        paid_lines.groupBy(*product_key)
        .agg(F.bool_or(is_in_year).alias("sold"))
        .where("NOT sold")
    )
    fallback_lines = lookup(
        paid_lines,
        materialize(unsold_products.select(F.struct(*product_key).alias("product"))),
        "product",
        "left_semi",
    )
    histogram = (
        union_by_name([paid_lines.where(is_in_year), fallback_lines])
        .groupBy(*product_key, "unit_price")
        .count()
    )
    prices = discrete_median(
        histogram, product_key, "unit_price", "count"
    ).withColumnRenamed("unit_price", "median")

    periods = [
        (date(year, 1, 1), None, Decimal(1)),
        (date(year - 1, 1, 1), date(year - 1, 12, 31), PRIOR_YEAR_PRICE_FACTOR),
    ]
    versions = [
        F.struct(
            F.lit(valid_from).alias("valid_from"),
            F.lit(valid_to).cast("date").alias("valid_to"),
            (F.col("median") * F.lit(factor)).cast(PRICE_TYPE).alias("price"),
        )
        for valid_from, valid_to, factor in periods
    ]
    return prices.select(*product_key, F.inline(F.array(*versions)))


def reprice_recent_orders(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    placed_after: date = BUSINESS_DATE - timedelta(days=RECENT_DAYS),
    value_cap: Decimal = VALUE_CAP,
) -> DataFrame:
    """Reprice recent orders at the prices that were valid when they were placed, and recompute their values.

    Repricing is all-or-nothing per order: every line needs a price, and the new value must not exceed the cap.
    Publishes the merged line and order tables, and returns the repriced orders.
    """
    workspace = Workspace(spark, source, target)
    recent_orders = workspace.world["sales_order"].where(
        F.col("so_placed_date") > F.lit(placed_after)
    )
    repricing = Repricing(workspace.world, recent_orders, value_cap)
    step = workspace.step("reprice", placed_after=placed_after, value_cap=value_cap)
    for table, df in repricing.tables().items():
        step.replace(table, df)
    step.publish()
    return recent_orders.join(
        repricing.orders, F.col("so_order_number") == F.col("sl_order_number")
    ).select(
        "so_order_number",
        F.col("so_value").alias("old_value"),
        "new_value",
        "line_count",
        "changed_lines",
    )


class Repricing:
    """New prices for the ``candidate_orders`` that are eligible for repricing; ``orders`` holds their new values."""

    def __init__(self, world: World, candidate_orders: DataFrame, value_cap: Decimal):
        lines = priced_lines(world["sales_line"], candidate_orders, world).withColumn(
            "price", applicable_price()
        )
        amount = (F.col("price") * F.col("sl_quantity")).alias("amount")
        self._world = world
        self._lines = materialize(
            lines.select(*LINE_KEY, "sl_unit_price", "price", amount)
        )
        self.orders = materialize(
            self._lines.groupBy("sl_order_number")
            .agg(
                money_sum("amount").alias("new_value"),
                F.count("*").alias("line_count"),
                F.count("price").alias("priced_lines"),
                F.count_if(F.col("price") != F.col("sl_unit_price")).alias(
                    "changed_lines"
                ),
            )
            .where(
                (F.col("priced_lines") == F.col("line_count"))
                & (F.col("new_value") <= F.lit(value_cap))
            )
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the line and order tables with the new prices and values merged in."""
        line_updates = lookup(
            self._lines, self.orders, "sl_order_number", "left_semi"
        ).select(*LINE_KEY, "price", "amount")
        line_updates = line_updates.toDF(
            *LINE_KEY, "sl_unit_price", "sl_ext_sales_price"
        )
        order_updates = self.orders.select("sl_order_number", "new_value").toDF(
            "so_order_number", "so_value"
        )
        return {
            "sales_line": apply_updates(
                self._world["sales_line"], line_updates, LINE_KEY
            ),
            "sales_order": apply_updates(
                self._world.unmoved("sales_order"), order_updates, "so_order_number"
            ),
        }
