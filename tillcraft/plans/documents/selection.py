"""Order selection for audits and campaigns."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.numbers import TOTAL_TYPE
from tillcraft.operators.ordering import take_until_target
from tillcraft.operators.ranking import exact_sample
from tillcraft.sources.world import Source, World


def sample_orders(
    spark: SparkSession, source: Source, *, n: int = 150, salt: str = "audit"
) -> DataFrame:
    """Return a deterministic, uniform sample of exactly ``n`` orders. A smaller sample is a prefix of a larger one."""
    orders = World.open(spark, source)["sales_order"].select(
        "so_order_number", "so_state", "so_value"
    )
    sampled = exact_sample(orders, ["so_order_number"], n, salt)
    return sampled.select("so_order_number", "draw_no", "so_state", "so_value")


def orders_until_target(
    spark: SparkSession, source: Source, *, share: Decimal = Decimal("0.5")
) -> DataFrame:
    """Select each customer's latest delivered orders until they reach ``share`` of that customer's delivered value."""
    orders = World.open(spark, source)["sales_order"].where(
        "so_state = 'released' AND so_delivered_date IS NOT NULL"
    )
    orders = orders.select(
        "so_order_number", "so_customer_sk", "so_delivered_date", "so_value"
    )
    target = F.col("group_value") * F.lit(share)
    newest_first = [F.col("so_delivered_date").desc(), "so_order_number"]
    return take_until_target(
        orders, ["so_customer_sk"], newest_first, "so_value", target
    ).select(
        "so_order_number",
        "so_customer_sk",
        "position",
        F.col("running_value").cast(TOTAL_TYPE),
    )
