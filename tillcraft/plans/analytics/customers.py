"""Customer analytics: revenue, channel usage and demographics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcraft.functions.dates import in_relative_period
from tillcraft.functions.numbers import TOTAL_TYPE, ratio
from tillcraft.operators.joins import lookup
from tillcraft.plans.analytics.revenue import aggregate_revenue
from tillcraft.plans.model.summaries import line_weight, use_summary
from tillcraft.plans.model.terms import filter_facts, with_customer
from tillcraft.settings import BUSINESS_DATE, CHANNELS
from tillcraft.sources.world import Source, World


def revenue_per_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return lifetime revenue per known customer across all channels, including undated sales."""
    world = World.open(spark, source)
    customer_revenue = aggregate_revenue(
        world["sales_fact"], F.col("customer_sk").alias("c_customer_sk")
    )
    return (
        world["customer_dim"]
        .select("c_customer_sk", "c_customer_id", "c_birth_year")
        .join(customer_revenue, "c_customer_sk")
    )


def avg_customer_revenue(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = BUSINESS_DATE,
    period: str = "last_12_months",
) -> DataFrame:
    """Return mean revenue per purchasing customer by household buying potential. Customers are weighted equally."""
    world = World.open(spark, source)
    sales = world.during(
        "sales_fact", in_relative_period(F.col("d_date"), period, as_of)
    )
    customer_revenue = aggregate_revenue(
        sales.where(F.col("ext_sales_price").isNotNull()), "customer_sk"
    )
    return (
        with_customer(
            customer_revenue, world, F.rtrim("hd_buy_potential").alias("buy_potential")
        )
        .where(F.col("buy_potential").isNotNull())
        .groupBy("buy_potential")
        .agg(
            F.count("*").alias("customers"),
            ratio(F.sum("revenue"), F.count("*")).alias("avg_revenue"),
        )
    )


def customer_channel_overlap(
    spark: SparkSession, source: Source, *, years: Sequence[int] | None = None
) -> DataFrame:
    """Count customers per year by the combination of channels they purchased in.

    Each year's sales with a null customer key count as one anonymous customer, excluded from ``known_customers``.
    """
    sales = filter_facts(
        use_summary(World.open(spark, source), "buyer"), "sales_fact", years=years
    )
    channel_flags = {
        f"bought_{channel}": F.bool_or(F.col("channel") == channel)
        for channel in CHANNELS
    }
    return (
        sales.groupBy("d_year", "customer_sk")
        .agg(*[flag.alias(name) for name, flag in channel_flags.items()])
        .groupBy("d_year", *channel_flags)
        .agg(
            F.count("*").alias("customers"),
            F.count("customer_sk").alias("known_customers"),
        )
    )


def buyer_age_profile(
    spark: SparkSession,
    source: Source,
    *,
    channel: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Count sales lines by channel, year and the buyer's age in that year."""
    return (
        count_lines_per_customer(World.open(spark, source), channel, years)
        .groupBy(
            "channel",
            "d_year",
            (F.col("d_year") - F.col("c_birth_year")).alias("buyer_age"),
        )
        .agg(F.sum("lines").alias("order_lines"))
    )


def customer_running_total(
    spark: SparkSession, source: Source, *, channel: str = "store"
) -> DataFrame:
    """Return each known customer's cumulative revenue for every sales line. Lines on the same day share a total.

    Revenue is pre-aggregated by day, so even the largest customer has at most one row per day in the window.
    """
    world = World.open(spark, source)
    sales = filter_facts(world, "sales_fact", channel).where(
        F.col("customer_sk").isNotNull()
    )
    running_window = Window.partitionBy("customer_sk").orderBy("d_date")
    running_totals = aggregate_revenue(sales, "customer_sk", "d_date").select(
        "customer_sk",
        "d_date",
        F.sum("revenue").over(running_window).cast(TOTAL_TYPE).alias("running_total"),
    )
    return lookup(
        sales,
        with_customer(running_totals, world, "c_customer_id"),
        ["customer_sk", "d_date"],
        "inner",
    ).select("order_number", "item_sk", "c_customer_id", "d_date", "running_total")


def count_lines_per_customer(
    world: World, channel: str | None = None, years: Sequence[int] | None = None
) -> DataFrame:
    """Count sales ``lines`` by channel, year and customer, for customers with a non-null ``c_birth_year``."""
    sales = filter_facts(use_summary(world, "buyer"), "sales_fact", channel, years)
    line_counts = sales.groupBy("channel", "d_year", "customer_sk").agg(
        F.sum(line_weight(sales)).alias("lines")
    )
    return with_customer(line_counts, world, "c_birth_year").where(
        F.col("c_birth_year").isNotNull()
    )
