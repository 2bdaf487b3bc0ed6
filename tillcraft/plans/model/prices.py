"""Price resolution for order lines."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.functions.dates import period_contains
from tillcraft.operators.joins import lookup
from tillcraft.sources.world import World

ORDER_PRICING_COLUMNS = ("so_customer_sk", "so_channel", "so_placed_date")


def priced_lines(
    lines: DataFrame, orders: DataFrame, world: World, how: str = "inner"
) -> DataFrame:
    """Join order lines to ``orders`` and add ``prices``, an array of prices valid on the order date, or null if none.

    The customer's agreed prices take precedence over the channel's list prices. Validity periods may overlap, so
    several prices can apply. Prices are filtered as arrays, so a long price history never causes join fan-out.
    """
    headers = orders.select(
        F.col("so_order_number").alias("sl_order_number"), *ORDER_PRICING_COLUMNS
    )
    # Each group is a subset of one customer's array, so collect_list is bounded by the size of an existing row.
    agreed_prices = (
        world["customer_dim"]
        .select(
            F.col("c_customer_sk").alias("so_customer_sk"), F.inline("agreed_prices")
        )
        .groupBy("so_customer_sk", F.col("item_sk").alias("sl_item_sk"))
        .agg(
            F.collect_list(F.struct("valid_from", "valid_to", "price")).alias("prices")
        )
    )
    list_prices = world["item_dim"].select(
        F.col("i_item_sk").alias("sl_item_sk"), "list_prices"
    )

    lines = lookup(lines, headers, "sl_order_number", how)
    lines = lookup(lines, agreed_prices, ["so_customer_sk", "sl_item_sk"]).withColumn(
        "prices", _valid_prices(F.col("prices"))
    )
    channel_prices = F.filter(
        "list_prices", lambda entry: entry["channel"] == F.col("so_channel")
    )
    lines = lookup(lines, list_prices, "sl_item_sk").withColumn(
        "list_prices", _valid_prices(channel_prices)
    )
    prices = F.when(F.size("prices") > 0, F.col("prices")).when(
        F.size("list_prices") > 0, F.col("list_prices")
    )
    return lines.withColumn("prices", prices).drop("list_prices")


def applicable_price() -> Column:
    """Return a priced line's applicable price, the highest of its valid ``prices``."""
    return F.array_max("prices")


def is_price_mismatch(price: Column, tolerance: Decimal) -> Column:
    """Check whether ``price`` differs from the line's unit price by more than ``tolerance``."""
    return F.abs(price - F.col("sl_unit_price")) > F.lit(tolerance)


def _valid_prices(entries: Column) -> Column:
    order_date = F.col("so_placed_date")
    return F.filter(
        entries,
        lambda entry: period_contains(
            entry["valid_from"], entry["valid_to"], order_date
        )
        & entry["price"].isNotNull(),
    )["price"]
