"""Fulfilment incident detection and root cause analysis."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcraft.functions.numbers import (
    TOTAL_TYPE,
    money_sum,
    zero_if_null,
    percent_change,
    ratio,
)
from tillcraft.operators.stacking import explode_true_conditions, union_by_name
from tillcraft.plans.analytics.revenue import (
    revenue_comparison_aggregates,
    aggregate_revenue,
)
from tillcraft.plans.analytics.stock import is_stockout, position_counts
from tillcraft.plans.model.terms import (
    filter_facts,
    week_number,
    with_category,
    with_customer,
    with_name,
)
from tillcraft.settings import LATE_DELIVERY_REASON, NULL_MEMBER_LABEL, REPORT_YEAR
from tillcraft.sources.world import Source, World

# Inclusive (first month, last month) range of each season.
SEASONS = {"h1": (1, 6), "h2": (7, 12), "nov": (11, 11)}


def baseline_deviation(
    spark: SparkSession,
    source: Source,
    *,
    year: int = REPORT_YEAR,
    baseline_years: int = 4,
) -> DataFrame:
    """Return the percentage deviation of each channel's seasonal revenue from that season's mean in prior years."""
    sales = filter_facts(
        World.open(spark, source),
        "sales_fact",
        years=range(year - baseline_years, year + 1),
    )
    return _seasonal_deviations(sales, "channel", year, SEASONS)


def reason_share_by_dc(
    spark: SparkSession, source: Source, *, reason_sk: int = LATE_DELIVERY_REASON
) -> DataFrame:
    """Compute the percentage of marketplace return lines with the given reason, per warehouse name and half-year."""
    world = World.open(spark, source)
    returns = with_name(
        filter_facts(world, "returns_fact", "marketplace"),
        world,
        "warehouse",
        "warehouse_sk",
    )
    return (
        returns.groupBy(
            "warehouse",
            "d_year",
            F.when(F.col("d_moy") <= 6, 1).otherwise(2).alias("half"),
        )
        .agg(
            F.count("*").alias("return_lines"),
            F.count_if(F.col("reason_sk") == reason_sk).alias("reason_lines"),
        )
        .withColumn(
            "reason_pct", ratio(F.col("reason_lines"), F.col("return_lines")) * 100
        )
    )


def incident_signals(
    spark: SparkSession,
    source: Source,
    *,
    year: int = REPORT_YEAR,
    baseline_years: int = 4,
    return_weeks: Sequence[int] = (33, 49),
) -> DataFrame:
    """Compute marketplace fulfilment incident signals for every warehouse.

    The signals are second-half and November revenue deviation from the baseline, the number of stock-out weeks, the
    share of returns in ``return_weeks`` (inclusive range) that cite late delivery, and the number of customer states.
    """
    world = World.open(spark, source)
    sales = filter_facts(
        world, "sales_fact", "marketplace", range(year - baseline_years, year + 1)
    )
    seasons = {name: SEASONS[name] for name in ("h2", "nov")}
    season_cols = {
        f"{name}_pct": F.when(F.col("season") == name, F.col("deviation_pct"))
        for name in seasons
    }
    deviations = _seasonal_deviations(sales, "warehouse_sk", year, seasons).withColumns(
        season_cols
    )
    weekly_stock = (
        filter_facts(world, "inventory", years=[year])
        .groupBy(F.col("inv_warehouse_sk").alias("warehouse_sk"), "d_week_seq")
        .agg(*position_counts())
    )
    returns = (
        world.during("returns_fact", week_number(world, year).between(*return_weeks))
        .where(F.col("channel") == "marketplace")
        .select(
            "warehouse_sk",
            F.col("reason_sk")
            .eqNullSafe(LATE_DELIVERY_REASON)
            .alias("blames_delivery"),
        )
    )
    customers = (
        sales.where(F.col("d_year") == year)
        .select("warehouse_sk", "customer_sk")
        .distinct()
    )
    states = (
        with_customer(customers, world, F.rtrim("ca_state").alias("region"))
        .drop("customer_sk")
        .distinct()
    )
    warehouses = (
        world["master_data"]
        .where(F.col("kind") == "warehouse")
        .select(F.col("sk").alias("warehouse_sk"), "kind")
    )

    signals = union_by_name(
        [warehouses, deviations, weekly_stock, returns, states]
    ).groupBy("warehouse_sk")
    return (
        signals.agg(
            F.count("kind").alias("known"),
            F.max("h2_pct").alias("h2_pct"),
            F.max("nov_pct").alias("nov_pct"),
            F.count_if(is_stockout()).alias("stockout_weeks"),
            (
                ratio(F.count_if("blames_delivery"), F.count("blames_delivery")) * 100
            ).alias("late_reason_pct"),
            F.count("region").alias("regions"),
        )
        .where("known > 0")
        .drop("known")
    )


def revenue_drop_drivers(
    spark: SparkSession,
    source: Source,
    *,
    year: int = REPORT_YEAR,
    months: Sequence[int] = SEASONS["h2"],
) -> DataFrame:
    """Break down each channel's year-over-year revenue change in ``months`` (inclusive range) by five dimensions.

    Every sale belongs to one member of each dimension, so each dimension's changes sum to the channel's total change.
    Members are ranked with the largest loss first.
    """
    world = World.open(spark, source)
    sales = world.during(
        "sales_fact",
        F.col("d_year").isin(year, year - 1) & F.col("d_moy").between(*months),
    )
    revenue_aggs = revenue_comparison_aggregates(year, year - 1)

    promoted = (
        F.when(F.col("promo_sk").isNotNull(), "yes").otherwise("no").alias("promoted")
    )
    per_sale_attrs = sales.groupBy(
        "channel", "warehouse_sk", "bill_state", promoted
    ).agg(*revenue_aggs)
    unpivot_expr = F.expr(
        "stack(3, 'warehouse', string(warehouse_sk), 'state', bill_state, 'promotion', promoted)"
    )
    per_item = with_category(
        sales.groupBy("channel", "item_sk").agg(*revenue_aggs), world, how="left"
    )
    per_customer = with_customer(
        sales.groupBy("channel", "customer_sk").agg(*revenue_aggs),
        world,
        "c_birth_year",
        how="left",
    )
    birth_decade = (F.floor(F.col("c_birth_year") / 10) * 10).cast("string")
    members = union_by_name(
        [
            per_sale_attrs.select("*", unpivot_expr.alias("dimension", "member")),
            per_item.withColumns(
                {"dimension": F.lit("category"), "member": F.col("category")}
            ),
            per_customer.withColumns(
                {"dimension": F.lit("cohort"), "member": birth_decade}
            ),
        ]
    )

    current = F.col("revenue_current")
    prior = F.col("revenue_prior")
    rank_window = Window.partitionBy("channel", "dimension").orderBy("change", "member")
    return (
        members.groupBy(
            "channel",
            "dimension",
            F.coalesce("member", F.lit(NULL_MEMBER_LABEL)).alias("member"),
        )
        .agg(
            *[
                zero_if_null(money_sum(name)).alias(name)
                for name in ("revenue_current", "revenue_prior")
            ]
        )
        .withColumns(
            {
                "change": (current - prior).cast(TOTAL_TYPE),
                "change_pct": percent_change(current, prior),
            }
        )
        .withColumn("drop_rank", F.row_number().over(rank_window))
    )


def _seasonal_deviations(
    sales: DataFrame, group_col: str, year: int, seasons: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Compare revenue per ``group_col`` and season with its mean in prior years, excluding years without a value."""
    monthly = aggregate_revenue(sales, group_col, "d_year", "d_moy")
    season = explode_true_conditions(
        {name: F.col("d_moy").between(*months) for name, months in seasons.items()}
    )
    yearly = (
        monthly.withColumn("season", season)
        .groupBy(group_col, "season", "d_year")
        .agg(F.sum("revenue").alias("revenue"))
    )
    prior_revenue = F.when(F.col("d_year") < year, F.col("revenue"))
    return (
        yearly.groupBy(group_col, "season")
        .agg(
            money_sum(F.when(F.col("d_year") == year, F.col("revenue"))).alias(
                "revenue"
            ),
            ratio(F.sum(prior_revenue), F.count(prior_revenue)).alias("baseline"),
        )
        .withColumn(
            "deviation_pct",
            percent_change(F.col("revenue").cast("double"), F.col("baseline")),
        )
    )
