"""Build order headers and lines from web and marketplace sales.

Both tables are bucketed and sorted by order, so each takes one shuffle of the sales to build and none to join. Lines
of orders too large for a bucket are numbered in ranges and stored separately, so they can be split across tasks.
"""

from datetime import date
from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcraft.functions.numbers import PRICE_TYPE, money_sum
from tillcraft.operators.joins import lookup
from tillcraft.operators.ordering import large_groups, with_group_row_number
from tillcraft.operators.ranking import mode_per_group
from tillcraft.operators.stacking import union_by_name
from tillcraft.settings import BUSINESS_DATE, SHIPPED_CHANNELS
from tillcraft.sources.parts import BucketedTable, read_parts
from tillcraft.sources.scratch import materialize_with_count
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World

# Offset added to web order numbers. Large datasets can exceed any offset, so the channel remains part of the key.
WEB_NUMBER_OFFSET = 20_000_000

# The number comes first because Spark sorts fastest when the leading column decides most comparisons.
SALES_ORDER_KEY = ("order_number", "channel")
DOCUMENT_KEY = ("document_number", "channel")

# Target stored bytes of sales per bucket, with the bucket count capped at Spark's default maximum. A single task
# aggregates and sorts each bucket, which takes over ten times its stored size in memory.
BUCKET_BYTES = 16 << 20
MAX_BUCKETS = 100_000
# Lines of orders above this line count are stored outside the buckets.
LONG_ORDER_LINES = 10_000


def build_order_documents(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Publish ``orders`` and their numbered, priced ``order_lines``, and return the lines with their headers."""
    workspace = Workspace(spark, source, target)
    if step := workspace.once("order_documents", as_of=as_of):
        step.replace("orders", build_order_headers(workspace.world, as_of))
        step.replace("order_lines", order_lines(step.world))
        step.publish()
    header_columns = ("placed_date", "order_warehouse_sk", "order_value")
    line_columns = (
        "line_no",
        "item_sk",
        "quantity",
        "unit_price",
        "sold_date",
        "customer_sk",
    )
    return lines_with_headers(workspace.world, *header_columns).select(
        "channel", "document_number", *line_columns, *header_columns
    )


def build_order_headers(world: World, as_of: date) -> BucketedTable:
    """Build one row per order that has a complete line and a customer and was placed by ``as_of``.

    An order's lines may have conflicting or null values, so the header uses the most frequent customer and warehouse,
    the earliest sale date as the placement date, and the latest delivery date.
    """
    sales = with_calendar_date(
        with_calendar_date(shipped_sales(world), world, "sold_date"),
        world,
        "delivered_date",
    ).select(
        document_number().alias("document_number"),
        "channel",
        "item_sk",
        "customer_sk",
        "sold_date",
        "delivered_date",
        F.when(is_complete_sale(), F.col("warehouse_sk")).alias("order_warehouse_sk"),
        F.when(is_complete_sale(), F.col("ext_sales_price")).alias("amount"),
    )
    mode_columns = {name: F.col(name) for name in ("customer_sk", "order_warehouse_sk")}
    aggregations = {
        "placed_date": (F.min, F.col("sold_date")),
        "delivered_date": (F.max, F.col("delivered_date")),
        "order_value": (money_sum, F.col("amount")),
        "line_count": (F.sum, F.col("amount").isNotNull().cast("bigint")),
    }
    sales_bytes = world.stored_bytes("sales_fact") or 0
    parallelism = world.spark.sparkContext.defaultParallelism
    num_buckets = min(max(ceil(sales_bytes / BUCKET_BYTES), parallelism), MAX_BUCKETS)

    # Regular orders are aggregated after repartitioning into buckets. Long orders are pre-aggregated to avoid skew.
    long_orders, num_long_orders = materialize_with_count(
        large_groups(sales, DOCUMENT_KEY, "item_sk")
    )
    regular_sales = (
        lookup(sales, long_orders, DOCUMENT_KEY, "left_anti")
        if num_long_orders
        else sales
    )
    sales_subsets = [regular_sales.repartition(num_buckets, *DOCUMENT_KEY)]
    if num_long_orders:
        sales_subsets.append(lookup(sales, long_orders, DOCUMENT_KEY, "left_semi"))
    orders = union_by_name(
        mode_per_group(df, DOCUMENT_KEY, mode_columns, aggregations)
        for df in sales_subsets
    )
    valid_orders = orders.dropna(subset=list(mode_columns)).where(
        F.col("placed_date") <= F.lit(as_of)
    )
    return BucketedTable(valid_orders, DOCUMENT_KEY, num_buckets)


def order_lines(world: World) -> BucketedTable:
    """Build the lines of ``orders`` from complete sales, numbered by item. Null sale dates default to the order date."""
    sales = (
        shipped_sales(world)
        .where(is_complete_sale())
        .withColumn("document_number", document_number())
    )
    sales = sales.select(
        *DOCUMENT_KEY,
        "item_sk",
        "quantity",
        "ext_sales_price",
        "warehouse_sk",
        "sold_date_sk",
    )
    headers = world["orders"].select(*DOCUMENT_KEY, "customer_sk", "placed_date")
    num_buckets = world.parts["orders"][0].buckets

    def select_output_columns(numbered_lines: DataFrame) -> DataFrame:
        return with_calendar_date(numbered_lines, world, "sold_date").select(
            *DOCUMENT_KEY,
            F.col("line_no").cast("int"),
            "item_sk",
            "quantity",
            unit_price().alias("unit_price"),
            F.col("ext_sales_price").alias("amount"),
            "warehouse_sk",
            F.coalesce("sold_date", "placed_date").alias("sold_date"),
            "customer_sk",
        )

    long_orders = (
        world["orders"]
        .where(F.col("line_count") > LONG_ORDER_LINES)
        .select(headers.columns)
    )
    overflow = None
    long_orders, num_long_orders = materialize_with_count(long_orders)
    if num_long_orders:
        overflow = lookup(sales, long_orders, DOCUMENT_KEY, "inner")
        overflow = select_output_columns(
            with_group_row_number(overflow, DOCUMENT_KEY, ["item_sk"], "line_no")
        )
        sales = lookup(sales, long_orders, DOCUMENT_KEY, "left_anti")
    line_no = F.row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy("item_sk"))
    numbered_lines = sales.repartition(num_buckets, *DOCUMENT_KEY).withColumn(
        "line_no", line_no
    )
    return BucketedTable(
        select_output_columns(numbered_lines.join(headers, list(DOCUMENT_KEY))),
        DOCUMENT_KEY,
        num_buckets,
        overflow,
    )


def lines_with_headers(world: World, *columns: str) -> DataFrame:
    """Join the stored ``order_lines`` to the given ``orders`` columns. Only lines of long orders may be shuffled."""
    headers = world["orders"].select(*DOCUMENT_KEY, *columns)
    joined_parts = []
    for part in world.parts["order_lines"]:
        lines = read_parts(world.spark, [part])
        if part.buckets:
            joined_parts.append(lines.join(headers, list(DOCUMENT_KEY)))
        else:
            long_orders = (
                world["orders"]
                .where(F.col("line_count") > LONG_ORDER_LINES)
                .select(headers.columns)
            )
            joined_parts.append(lookup(lines, long_orders, DOCUMENT_KEY, "inner"))
    return union_by_name(joined_parts)


def shipped_sales(world: World) -> DataFrame:
    """Return the sales from channels that ship orders."""
    return world["sales_fact"].where(F.col("channel").isin(*SHIPPED_CHANNELS))


def is_complete_sale() -> Column:
    """Check that a sale has the values an order line requires: a positive quantity, a price and a warehouse."""
    return (
        (F.col("quantity") > 0)
        & F.col("ext_sales_price").isNotNull()
        & F.col("warehouse_sk").isNotNull()
    )


def unit_price() -> Column:
    """Return the unit price of a complete sale, rounded to the cent."""
    # Spark divides decimals to 39 places, which is slow. Integer division in thousandths is enough to round correctly.
    thousandths = F.call_function(
        "div",
        (F.col("ext_sales_price") * 1000).cast("bigint"),
        F.nullifzero("quantity"),
    )
    return (thousandths * F.lit(Decimal("0.001"))).cast(PRICE_TYPE)


def with_calendar_date(facts: DataFrame, world: World, name: str) -> DataFrame:
    """Add the date column ``name`` for the date key ``<name>_sk``; null if the key is not in the calendar."""
    return facts.join(
        world.calendar.select("d_date_sk", "d_date").toDF(f"{name}_sk", name),
        f"{name}_sk",
        "left",
    )


def document_number() -> Column:
    """Return a sale's document number: its order number, offset for the web channel."""
    return F.col("order_number") + F.when(
        F.col("channel") == "web", WEB_NUMBER_OFFSET
    ).otherwise(0)
