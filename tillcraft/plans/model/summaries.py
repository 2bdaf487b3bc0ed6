"""Sales pre-aggregated at several grains, so that many reports can share one scan of the fact table.

Summaries use the fact table's column names, so a report can run on either. Each summary row stores its source row
count in ``lines`` and its group's minimum date key in ``sold_date_sk``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.operators.stacking import first_true_condition
from tillcraft.sources.scratch import materialize_partitioned
from tillcraft.sources.world import World

# Grouping keys for each summary, in addition to channel and year.
GRAINS = {
    "buyer": ("customer_sk",),
    "item": ("item_sk",),
    "site": ("store_sk", "warehouse_sk", "bill_state"),
    "day": ("day_sk", "some_customer"),
}


def with_summaries(world: World) -> World:
    """Materialize all summaries in a single scan of the sales fact and return ``world`` with them added."""
    sales = world.dated("sales_fact", "left").withColumns(
        {"day_sk": F.col("sold_date_sk"), "some_customer": F.col("customer_sk") * 0}
    )
    grouping_sets = [["channel", "d_year", *keys] for keys in GRAINS.values()]
    summaries = sales.groupingSets(
        grouping_sets, *dict.fromkeys(key for keys in grouping_sets for key in keys)
    ).agg(
        first_true_condition(
            {grain: F.grouping(keys[0]) == 0 for grain, keys in GRAINS.items()}
        ).alias("grain"),
        F.min("sold_date_sk").alias("sold_date_sk"),
        F.count("*").alias("lines"),
        F.sum("ext_sales_price").alias("ext_sales_price"),
    )
    # In the daily summary, customer_sk only indicates whether the lines have a customer (0) or not (null).
    summaries = summaries.withColumn(
        "customer_sk", F.coalesce("customer_sk", "some_customer")
    )
    summaries = materialize_partitioned(summaries.drop("d_year"), "grain")
    return world.with_tables(
        **{
            f"sales_by_{grain}": summaries.where(F.col("grain") == grain)
            for grain in GRAINS
        }
    )


def use_summary(world: World, grain: str) -> World:
    """Return ``world`` with ``sales_fact`` replaced by the summary at ``grain``, or unchanged if there is none."""
    table = f"sales_by_{grain}"
    return world.with_tables(sales_fact=world[table]) if table in world else world


def line_weight(sales: DataFrame) -> Column:
    """Return the number of sales lines each row represents."""
    return F.col("lines") if "lines" in sales.columns else F.lit(1)
