"""Revenue reports by channel, period, product and location."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcraft.functions.numbers import money_sum, zero_if_null, percent_change, ratio
from tillcraft.operators.joins import lookup
from tillcraft.operators.ranking import top_per_group
from tillcraft.operators.stacking import union_by_name
from tillcraft.plans.model.labels import current_versions, with_label
from tillcraft.plans.model.summaries import use_summary
from tillcraft.plans.model.terms import filter_facts, with_category, with_name
from tillcraft.settings import CHANNELS, REPORT_YEAR
from tillcraft.sources.world import Source, World


def aggregate_revenue(sales: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Group sales lines by ``group_cols`` and sum their ``revenue``."""
    return sales.groupBy(*group_cols).agg(money_sum("ext_sales_price").alias("revenue"))


def channel_revenue_monthly(
    spark: SparkSession,
    source: Source,
    *,
    channel: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return monthly revenue per channel. Months without sales are omitted."""
    sales = filter_facts(World.open(spark, source), "sales_fact", channel, years)
    return aggregate_revenue(sales, "channel", "d_year", "d_moy")


def channel_revenue_yoy(
    spark: SparkSession,
    source: Source,
    *,
    year: int = REPORT_YEAR,
    prior_year: int | None = None,
) -> DataFrame:
    """Compare each channel's revenue in ``year`` with ``prior_year`` and compute its share of the total.

    ``prior_year`` defaults to the previous year. Every channel has a row, even if it has no sales.
    """
    prior_year = prior_year or year - 1
    sales = filter_facts(
        World.open(spark, source), "sales_fact", years=(year, prior_year)
    )
    amounts = {
        "revenue_current": _revenue_in_year(year),
        "revenue_prior": _revenue_in_year(prior_year),
    }
    current = F.col("revenue_current")
    return _aggregate_by_channel(
        sales, amounts, money_sum(_revenue_in_year(year)).alias("total")
    ).select(
        "channel",
        *amounts,
        percent_change(current, F.col("revenue_prior")).alias("yoy_pct"),
        ratio(current, F.col("total")).alias("share"),
    )


def channel_revenue_monthly_yoy(
    spark: SparkSession,
    source: Source,
    *,
    channel: str | None = None,
    year: int = REPORT_YEAR,
    prior_year: int | None = None,
) -> DataFrame:
    """Compare each channel's monthly revenue with the same month of a prior year, ranked by steepest decline."""
    prior_year = prior_year or year - 1
    sales = filter_facts(
        World.open(spark, source), "sales_fact", channel, (year, prior_year)
    )
    rank_window = Window.partitionBy("channel").orderBy(
        F.col("yoy_pct").asc_nulls_last(), "month_of_year"
    )
    return (
        sales.groupBy("channel", F.col("d_moy").alias("month_of_year"))
        .agg(*revenue_comparison_aggregates(year, prior_year))
        .withColumn(
            "yoy_pct", percent_change(F.col("revenue_current"), F.col("revenue_prior"))
        )
        .withColumn("decline_rank", F.row_number().over(rank_window))
    )


def returns_rate_by_channel(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute returned amount as a percentage of revenue per channel, filtering each fact table by its own date."""
    world = World.open(spark, source)
    sales = filter_facts(world, "sales_fact", years=[year]).select(
        "channel", "ext_sales_price"
    )
    returns = filter_facts(world, "returns_fact", years=[year]).select(
        "channel", "return_amt"
    )
    amounts = {"revenue": F.col("ext_sales_price"), "return_amt": F.col("return_amt")}
    return _aggregate_by_channel(union_by_name([sales, returns]), amounts).withColumn(
        "return_rate_pct", ratio(F.col("return_amt"), F.col("revenue")) * 100
    )


def category_revenue(
    spark: SparkSession,
    source: Source,
    *,
    channel: str | None = None,
    years: Sequence[int] | None = None,
    locale: str = "cs",
) -> DataFrame:
    """Return revenue per channel, year and item category, with localized category labels. Null categories are kept."""
    world = use_summary(World.open(spark, source), "item")
    per_item = aggregate_revenue(
        filter_facts(world, "sales_fact", channel, years),
        "channel",
        "d_year",
        "item_sk",
    )
    group_cols = ("channel", "d_year", "category")
    per_category = (
        with_category(per_item, world)
        .groupBy(*group_cols)
        .agg(money_sum("revenue").alias("revenue"))
    )
    return with_label(per_category, world, "category", "category", locale).select(
        *group_cols, f"label_{locale}", "revenue"
    )


def top_items_by_revenue(
    spark: SparkSession,
    source: Source,
    *,
    channel: str | None = None,
    years: Sequence[int] | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the top products by revenue per channel and year, combining versions of an item that share a name."""
    world = World.open(spark, source)
    per_item = aggregate_revenue(
        filter_facts(world, "sales_fact", channel, years),
        "channel",
        "d_year",
        "item_sk",
    )
    items = world["item_dim"].select(
        F.col("i_item_sk").alias("item_sk"),
        "i_item_id",
        F.rtrim("i_product_name").alias("product_name"),
    )
    products = (
        lookup(per_item, items, "item_sk", "inner")
        .groupBy("channel", "d_year", "i_item_id", "product_name")
        .agg(money_sum("revenue").alias("revenue"))
    )
    sort_order = [
        F.col("revenue").desc_nulls_last(),
        "i_item_id",
        F.col("product_name").asc_nulls_last(),
    ]
    return top_per_group(products, ["channel", "d_year"], sort_order, limit).select(
        "channel", "d_year", "position", "i_item_id", "product_name", "revenue"
    )


def revenue_by_store(
    spark: SparkSession, source: Source, *, years: Sequence[int] | None = None
) -> DataFrame:
    """Return yearly revenue per store, combining all versions of a store under its current name."""
    world = World.open(spark, source)
    stores = world.master("store")
    per_version = aggregate_revenue(
        filter_facts(world, "sales_fact", "store", years), "store_sk", "d_year"
    )
    per_store = (
        per_version.join(stores, F.col("store_sk") == F.col("sk"))
        .groupBy(F.col("code").alias("store_code"), "d_year")
        .agg(F.count("*").alias("versions"), money_sum("revenue").alias("revenue"))
    )
    current_names = current_versions(stores).select(
        "code", F.col("name").alias("current_name")
    )
    return per_store.join(
        current_names, F.col("store_code").eqNullSafe(F.col("code")), "left"
    ).select("store_code", "d_year", "current_name", "versions", "revenue")


def marketplace_revenue_by_warehouse(
    spark: SparkSession, source: Source, *, years: Sequence[int] | None = None
) -> DataFrame:
    """Return yearly marketplace revenue by shipping warehouse name."""
    world = World.open(spark, source)
    sales = with_name(
        filter_facts(world, "sales_fact", "marketplace", years),
        world,
        "warehouse",
        "warehouse_sk",
    )
    return aggregate_revenue(sales, "warehouse", "d_year")


def revenue_by_customer_state(
    spark: SparkSession,
    source: Source,
    *,
    channel: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return revenue per channel, year and billing state, excluding sales with a null billing state."""
    sales = filter_facts(
        World.open(spark, source), "sales_fact", channel, years
    ).dropna(subset="bill_state")
    return aggregate_revenue(
        sales, "channel", "d_year", F.rtrim("bill_state").alias("state")
    )


def promo_share(
    spark: SparkSession,
    source: Source,
    *,
    channel: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return the promotional share of yearly revenue, per channel and for ``all`` channels combined."""
    sales = filter_facts(World.open(spark, source), "sales_fact", channel, years)
    per_channel = aggregate_revenue(
        sales, "channel", "d_year", F.col("promo_sk").isNotNull().alias("promoted")
    )
    return (
        per_channel.withColumn("channel", F.explode(F.array("channel", F.lit("all"))))
        .groupBy("channel", "d_year")
        .agg(
            money_sum(F.when(F.col("promoted"), F.col("revenue")).otherwise(0)).alias(
                "promo_revenue"
            ),
            money_sum("revenue").alias("total_revenue"),
        )
        .withColumn(
            "promo_share_pct",
            ratio(F.col("promo_revenue"), F.col("total_revenue")) * 100,
        )
    )


def revenue_comparison_aggregates(year: int, prior_year: int) -> list[Column]:
    """Return the ``revenue_current`` and ``revenue_prior`` aggregates for sales with ``d_year``, defaulting to 0."""
    return [
        zero_if_null(money_sum(_revenue_in_year(year))).alias("revenue_current"),
        zero_if_null(money_sum(_revenue_in_year(prior_year))).alias("revenue_prior"),
    ]


def _revenue_in_year(year: int) -> Column:
    return F.when(F.col("d_year") == year, F.col("ext_sales_price"))


def _aggregate_by_channel(
    facts: DataFrame, amounts: Mapping[str, Column], *global_aggs: Column
) -> DataFrame:
    """Sum amounts per channel in one global aggregation, yielding a row for every channel with cross-channel totals."""

    def build_channel_struct(channel: str) -> Column:
        sums = [
            money_sum(F.when(F.col("channel") == channel, amount)).alias(name)
            for name, amount in amounts.items()
        ]
        return F.struct(F.lit(channel).alias("channel"), *sums)

    totals = facts.agg(
        F.array(*map(build_channel_struct, CHANNELS)).alias("channels"), *global_aggs
    )
    return totals.select(F.inline("channels"), "*").drop("channels")
