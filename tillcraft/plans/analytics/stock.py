"""Stock levels and stock-outs. A position is out of stock only if its quantity is exactly 0; null means unknown."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcraft.functions.dates import period_start
from tillcraft.functions.numbers import holds
from tillcraft.plans.model.stock import PAIR
from tillcraft.plans.model.terms import (
    filter_facts,
    week_number,
    with_category,
    with_name,
)
from tillcraft.settings import REPORT_YEAR
from tillcraft.sources.world import Source, World

SNAPSHOT_INTERVAL_DAYS = 7


def position_counts() -> list[Column]:
    """Return the ``zero_rows`` and ``total_rows`` aggregates for inventory snapshots."""
    return [
        F.count_if(F.col("inv_quantity_on_hand") == 0).alias("zero_rows"),
        F.count("*").alias("total_rows"),
    ]


def is_stockout() -> Column:
    """Return whether at least half of the counted positions are out of stock."""
    return F.col("zero_rows") * 2 >= F.col("total_rows")


def warehouse_stock_weeks(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return weekly stock on hand and out-of-stock position counts per warehouse name."""
    return (
        _load_snapshots(World.open(spark, source), warehouse, years)
        .groupBy("warehouse", "d_year", "d_week_seq")
        .agg(*position_counts(), F.sum("inv_quantity_on_hand").alias("on_hand_qty"))
    )


def warehouse_stockout_week_count(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Count stock-out weeks, consecutive or not, per warehouse and year, with the first and last week numbers."""
    world = World.open(spark, source)
    weekly_stock = _load_snapshots(world, warehouse, years).groupBy(
        "warehouse", "d_year", "d_week_seq"
    )
    weekly_stock = weekly_stock.agg(*position_counts())
    stockout_week = F.when(is_stockout(), week_number(world, F.col("d_year")))
    return weekly_stock.groupBy("warehouse", "d_year").agg(
        F.count(stockout_week).alias("stockout_weeks"),
        F.min(stockout_week).alias("first_week"),
        F.max(stockout_week).alias("last_week"),
    )


def stockouts_monthly_dc(
    spark: SparkSession,
    source: Source,
    *,
    years: Sequence[int] | None = None,
    grain: str = "month",
) -> DataFrame:
    """Count stock-out weeks per warehouse and month (or other ``grain``). Each snapshot date counts as one week."""
    per_snapshot = (
        _load_snapshots(World.open(spark, source), None, years)
        .groupBy("inv_warehouse_sk", "warehouse", "d_date")
        .agg(*position_counts())
    )
    return per_snapshot.groupBy(
        F.col("inv_warehouse_sk").alias("warehouse_sk"),
        period_start(F.col("d_date"), grain).alias(f"{grain}_start"),
        F.col("warehouse").alias("warehouse_name"),
    ).agg(
        F.count_if(is_stockout()).alias("stockout_weeks"),
        F.count("*").alias("weeks"),
        F.sum("zero_rows").alias("zero_rows"),
        F.sum("total_rows").alias("total_rows"),
    )


def stock_on_hand_by_month(
    spark: SparkSession, source: Source, *, as_of: date = date(REPORT_YEAR, 12, 31)
) -> DataFrame:
    """Sum stock on hand per month, warehouse and category, using each item's latest snapshot in the month."""
    world = World.open(spark, source)
    month_end_stock = (
        world.during("inventory", F.col("d_date") <= F.lit(as_of))
        .groupBy(*PAIR, F.trunc("d_date", "month").alias("month_start"))
        .agg(F.max_by("inv_quantity_on_hand", "d_date").alias("on_hand"))
    )
    return (
        with_category(month_end_stock, world, "inv_item_sk")
        .groupBy(
            "month_start", F.col("inv_warehouse_sk").alias("warehouse_sk"), "category"
        )
        .agg(F.sum("on_hand").alias("on_hand_qty"), F.count("*").alias("item_count"))
    )


def item_stockout_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the start and end dates of each stock-out streak per item and warehouse.

    A missing week or a nonzero or null quantity ends a streak. Each item-warehouse pair has at most one snapshot per
    calendar day, which bounds the window partition size.
    """
    position_window = Window.partitionBy(*PAIR).orderBy("d_date")
    is_out_of_stock = holds(F.col("inv_quantity_on_hand") == 0)
    previous_stockout_date = F.lag(F.when(is_out_of_stock, F.col("d_date"))).over(
        position_window
    )
    continues_streak = holds(
        F.datediff("d_date", previous_stockout_date) <= SNAPSHOT_INTERVAL_DAYS
    )
    return (
        World.open(spark, source)
        .dated("inventory")
        .withColumns(
            {
                "continues": continues_streak,
                "is_newest": F.lead("d_date").over(position_window).isNull(),
            }
        )
        .where(is_out_of_stock)
        .withColumn(
            "first_date",
            F.max(F.when(~F.col("continues"), F.col("d_date"))).over(position_window),
        )
        .groupBy(*PAIR, "first_date")
        .agg(
            F.max("d_date").alias("last_date"),
            F.count("*").alias("weeks"),
            F.bool_or("is_newest").alias("ongoing"),
        )
        .withColumnsRenamed(
            {"inv_item_sk": "item_sk", "inv_warehouse_sk": "warehouse_sk"}
        )
    )


def _load_snapshots(
    world: World, warehouse: str | None, years: Sequence[int] | None
) -> DataFrame:
    snapshots = with_name(
        filter_facts(world, "inventory", years=years),
        world,
        "warehouse",
        "inv_warehouse_sk",
    )
    return (
        snapshots
        if warehouse is None
        else snapshots.where(F.col("warehouse") == warehouse)
    )
