"""Profiling reports. Amounts are rounded to whole units and percentages to two decimals, always after aggregation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.numbers import (
    zero_if_null,
    rounded_percent,
    rounded_ratio,
    round_to_whole_units,
)
from tillcraft.operators.stacking import (
    union_by_name,
    union_with_label,
    summarize_frames,
)
from tillcraft.plans.analytics.customers import count_lines_per_customer
from tillcraft.plans.analytics.revenue import aggregate_revenue
from tillcraft.plans.analytics.stock import position_counts
from tillcraft.plans.model.summaries import line_weight, use_summary
from tillcraft.plans.model.terms import with_customer, with_name
from tillcraft.settings import (
    BUSINESS_DATE,
    CHANNELS,
    NULL_MEMBER_LABEL,
    SHIPPED_CHANNELS,
)
from tillcraft.sources.schemas import STAR_TABLES
from tillcraft.sources.world import Source, World


def recon_rowcounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each fact and dimension table."""
    world = World.open(spark, source)
    return summarize_frames(
        "table_name", {table: world[table].select() for table in STAR_TABLES}
    )


def recon_channel_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales volume, profit, promotion share and holiday share per channel and year."""
    amount = F.col("ext_sales_price")
    revenue = F.sum(amount)
    return (
        World.open(spark, source)
        .dated("sales_fact")
        .groupBy("channel", "d_year")
        .agg(
            F.count("*").alias("line_items"),
            F.count_distinct("order_number").alias("orders"),
            F.sum("quantity").alias("qty"),
            round_to_whole_units(revenue).alias("revenue"),
            round_to_whole_units(F.sum("net_profit")).alias("net_profit"),
            rounded_percent(F.count("promo_sk"), F.count("*")).alias("promo_line_pct"),
            rounded_percent(
                F.sum(F.when(F.col("promo_sk").isNotNull(), amount)), revenue
            ).alias("promo_rev_pct"),
            rounded_percent(
                F.sum(F.when(F.col("d_holiday") == "Y", amount)), revenue
            ).alias("holiday_rev_pct"),
        )
    )


def recon_channel_month(
    spark: SparkSession, source: Source, *, since_year: int | None = None
) -> DataFrame:
    """Join each channel's monthly sales to the returns dated in that month. Months with only returns are excluded."""
    world = World.open(spark, source)
    month_keys = ["channel", "d_year", "d_moy"]
    sales = world.dated("sales_fact").groupBy(month_keys)
    sales = sales.agg(
        F.count("*").alias("line_items"),
        F.count_distinct("order_number").alias("orders"),
        round_to_whole_units(F.sum("ext_sales_price")).alias("revenue"),
    )
    returns = world.dated("returns_fact").groupBy(month_keys).agg(*_return_totals())
    monthly_totals = sales.join(returns, month_keys, "left").withColumns(
        {
            name: zero_if_null(name)
            for name in ("return_lines", "return_amt", "net_loss")
        }
    )
    return (
        monthly_totals
        if since_year is None
        else monthly_totals.where(F.col("d_year") >= since_year)
    )


def recon_returns_year(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate return lines, returned amount and net loss per channel and year."""
    return (
        World.open(spark, source)
        .dated("returns_fact")
        .groupBy("channel", "d_year")
        .agg(*_return_totals())
    )


def recon_reason_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate return lines, returned amount and net loss per channel and reason text, across all dates."""
    world = World.open(spark, source)
    returns = with_name(world["returns_fact"], world, "reason", "reason_sk")
    return returns.groupBy("channel", F.rtrim("reason").alias("reason")).agg(
        *_return_totals()
    )


def recon_geography(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly revenue by state, attributed separately by store, current customer address and billing address."""
    world = World.open(spark, source)
    site_sales, buyer_sales = (
        use_summary(world, grain).dated("sales_fact") for grain in ("site", "buyer")
    )
    stores = world.master("store").select(F.col("sk").alias("store_sk"), "state")
    store_revenue = aggregate_revenue(
        site_sales.where(F.col("channel") == "store"), "channel", "d_year", "store_sk"
    )
    buyer_revenue = aggregate_revenue(
        buyer_sales.where(F.col("channel").isin(*SHIPPED_CHANNELS)),
        "channel",
        "d_year",
        "customer_sk",
    )
    billed_sales = site_sales.where(F.col("bill_state").isNotNull())
    breakdowns = {
        "store": store_revenue.join(stores, "store_sk"),
        "customer": with_customer(
            buyer_revenue, world, F.col("ca_state").alias("state")
        ),
        "billing": aggregate_revenue(
            billed_sales, "channel", "d_year", F.col("bill_state").alias("state")
        ),
    }
    return (
        union_with_label("lens", breakdowns)
        .groupBy("lens", "channel", F.rtrim("state").alias("state"), "d_year")
        .agg(
            round_to_whole_units(F.sum("revenue")).alias("revenue"),
            F.nullifzero(F.count("store_sk")).alias("stores"),
        )
    )


def recon_buyer_age(
    spark: SparkSession, source: Source, *, age_in: int = BUSINESS_DATE.year
) -> DataFrame:
    """Count distinct buyers per channel and year, with their mean age in year ``age_in`` weighted by line count."""
    weighted_age_sum = F.sum(F.col("lines") * (age_in - F.col("c_birth_year")))
    return (
        count_lines_per_customer(World.open(spark, source))
        .groupBy("channel", "d_year")
        .agg(
            F.count("*").alias("buyers"),
            rounded_ratio(weighted_age_sum, F.sum("lines"), 1, precision=12).alias(
                "avg_age"
            ),
        )
    )


def recon_income_band_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct web and marketplace buyers per income band, across all dates."""
    world = use_summary(World.open(spark, source), "buyer")
    band_columns = ("ib_lower_bound", "ib_upper_bound")
    buyers = (
        world["sales_fact"]
        .where(F.col("channel").isin(*SHIPPED_CHANNELS))
        .select("channel", "customer_sk")
    )
    return (
        with_customer(buyers.distinct(), world, *band_columns)
        .where(F.col("ib_lower_bound").isNotNull())
        .groupBy("channel", *band_columns)
        .agg(F.count("*").alias("buyers"))
    )


def recon_stock_zeroes(spark: SparkSession, source: Source) -> DataFrame:
    """Count out-of-stock snapshots per year and warehouse. Rows with a null warehouse hold the yearly totals."""
    positions = (
        World.open(spark, source)
        .dated("inventory")
        .groupBy("d_year", "inv_warehouse_sk", "inv_item_sk")
        .agg(*position_counts())
    )
    return (
        positions.withColumn(
            "warehouse_sk", F.explode(F.array("inv_warehouse_sk", F.lit(None)))
        )
        .groupBy("d_year", "warehouse_sk")
        .agg(
            F.sum("total_rows").alias("snapshot_rows"),
            F.sum("zero_rows").alias("zero_rows"),
            F.count_distinct(
                F.when(F.col("zero_rows") > 0, F.col("inv_item_sk"))
            ).alias("items_with_zero"),
        )
        .withColumn(
            "zero_pct", rounded_percent(F.col("zero_rows"), F.col("snapshot_rows"))
        )
    )


def recon_warehouse_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return web and marketplace line counts and revenue per warehouse name and year, including unknown warehouses."""
    world = use_summary(World.open(spark, source), "site")
    sales = world.dated("sales_fact").where(F.col("channel").isin(*SHIPPED_CHANNELS))
    return (
        with_name(sales, world, "warehouse", "warehouse_sk", "left")
        .groupBy(
            "channel",
            F.coalesce("warehouse", F.lit(NULL_MEMBER_LABEL)).alias("warehouse"),
            "d_year",
        )
        .agg(
            F.sum(line_weight(sales)).alias("line_items"),
            round_to_whole_units(F.sum("ext_sales_price")).alias("revenue"),
        )
    )


def recon_hygiene(spark: SparkSession, source: Source) -> DataFrame:
    """Return date ranges, null rates and label cardinalities as ``metric``/``value`` rows, scanning each table once."""
    world = World.open(spark, source)
    sales = use_summary(world, "day").dated("sales_fact", "left")
    store_lines = F.when(F.col("channel") == "store", line_weight(sales))

    def null_rate(column: str) -> Column:
        return rounded_percent(
            F.sum(store_lines * F.isnull(column).cast("int")), F.sum(store_lines)
        )

    sales_metrics = {
        **{
            f"{name}_sales_dates": _format_date_range(
                F.when(F.col("channel") == name, F.col("d_date"))
            )
            for name in CHANNELS
        },
        "store_sold_date_null_pct": null_rate("sold_date_sk"),
        "store_customer_null_pct": null_rate("customer_sk"),
    }
    categories = F.array_join(F.array_sort(F.collect_set(F.rtrim("i_category"))), " | ")
    item_metrics = {
        "categories": F.when(F.count("i_category") > 0, categories),
        "n_classes": F.count_distinct(F.rtrim("i_class")),
        "n_brands": F.count_distinct(F.rtrim("i_brand")),
    }
    return union_by_name(
        [
            _compute_metrics(sales, sales_metrics),
            _compute_metrics(
                world.dated("inventory"),
                {"inventory_dates": _format_date_range(F.col("d_date"))},
            ),
            _compute_metrics(world["item_dim"], item_metrics),
        ]
    )


def _return_totals() -> list[Column]:
    money_totals = [
        round_to_whole_units(F.sum(name)).alias(name)
        for name in ("return_amt", "net_loss")
    ]
    return [F.count("*").alias("return_lines"), *money_totals]


def _format_date_range(date_col: Column) -> Column:
    return F.concat(
        F.min(date_col).cast("string"), F.lit(" .. "), F.max(date_col).cast("string")
    )


def _compute_metrics(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    metrics = df.agg(
        *[expr.cast("string").alias(name) for name, expr in aggregates.items()]
    )
    return metrics.unpivot([], list(aggregates), "metric", "value")
