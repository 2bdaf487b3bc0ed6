"""Aggregate measures by any attribute, and drill down through the product and calendar hierarchies."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from tillcraft.functions.dates import (
    GRAINS,
    RELATIVE_PERIODS,
    in_relative_period,
    period_start,
)
from tillcraft.functions.numbers import (
    TOTAL_TYPE,
    holds,
    money_sum,
    zero_if_null,
    ratio,
)
from tillcraft.functions.text import text_matches
from tillcraft.operators.bitmaps import (
    bitmap_bit_mask,
    bitmap_bucket,
    bitmap_cardinality,
)
from tillcraft.operators.hierarchies import rollup_with_distinct
from tillcraft.operators.joins import lookup
from tillcraft.operators.ordering import large_groups
from tillcraft.operators.stacking import (
    explode_true_conditions,
    first_true_condition,
    union_by_name,
)
from tillcraft.plans.model.entities import (
    ENTITIES,
    load_entity,
    join_related,
    scope_to_warehouses,
)
from tillcraft.plans.model.terms import with_category
from tillcraft.sources.world import Source, World

GROWING_DIMENSIONS = ("item", "customer")
DIMENSIONS = ("calendar_day", "store", "warehouse", "reason", *GROWING_DIMENSIONS)
PRODUCT_HIERARCHY = ("category", "item_class", "brand", "manufacturer", "item_id")

MEASURES = {
    "sale": ("revenue", "quantity", "line_count", "order_count"),
    "sale_return": ("return_amount", "quantity", "line_count", "order_count"),
    "snapshot": ("on_hand_qty", "item_count"),
}


def query_cube(
    world: World,
    fact: str,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Mapping[str, object | Callable[[Column], Column]] | None = None,
    subtotals: bool = False,
) -> DataFrame:
    """Aggregate a fact's measures by fact or dimension attributes, joining only the referenced dimensions.

    Rows with a null or unmatched dimension key are grouped under a null member, so totals are the same for any ``by``.
    ``where`` maps an attribute to a value or to a predicate on its column. Stock is semi-additive: within a group,
    only the latest snapshot of each item and warehouse counts. With ``subtotals``, sales and returns are also rolled up
    by every prefix of ``by``, with the prefix length in ``depth``.

    Distinct orders are tracked as mergeable bitmaps. This allows pre-aggregating the fact before a shuffle join with a
    large dimension, and lets subtotals count distinct orders without another pass over the fact.
    """
    if unknown := {*measures} - {*MEASURES[fact]}:
        raise ValueError(
            f"{fact} has no measures {sorted(unknown)}; choose from {MEASURES[fact]}"
        )
    if subtotals and fact == "snapshot":
        raise ValueError("stock has no subtotals, as it does not add up over time")
    where = where or {}
    dim_attributes = {*by, *where} - {*ENTITIES[fact].attributes}
    used_dims = [
        name for name in DIMENSIONS if dim_attributes & {*ENTITIES[name].attributes}
    ]
    growing_dims = [name for name in used_dims if name in GROWING_DIMENSIONS]
    df = join_related(
        world, fact, [name for name in used_dims if name not in growing_dims], "left"
    )
    df = _apply_filters(
        df, {name: condition for name, condition in where.items() if name in df.columns}
    )
    # Order numbers are only unique within a channel, so bitmap buckets are also keyed by channel.
    bitmap_keys = ["channel", "_block"] if "order_count" in measures else []

    def grain_columns(remaining_dims: Sequence[str]) -> list[str]:
        return [
            *[name for name in by if name in df.columns],
            *[ENTITIES[name].key for name in remaining_dims],
        ]

    if fact == "snapshot":
        df = df.groupBy(
            *dict.fromkeys([*grain_columns(growing_dims), "item_sk", "warehouse_sk"])
        )
        df = df.agg(F.max_by("on_hand", "date_sk").alias("on_hand"))
    else:
        # Sum integer cents, because decimal sums take three times as much space in a shuffle.
        sums = {
            "_quantity": F.col("quantity"),
            "_cents": (F.col("amount") * 100).cast("bigint"),
            "_lines": F.lit(1),
        }
        df = df.withColumns(
            {
                **sums,
                "_block": bitmap_bucket("sale_number"),
                "_orders": bitmap_bit_mask("sale_number"),
            }
        )
    for index, name in enumerate(growing_dims):
        dimension = ENTITIES[name]
        dim_df = load_entity(world, name).select(
            dimension.key, *sorted(dim_attributes & {*dimension.attributes})
        )
        lookup_df = world.broadcast_if_small(dim_df, dimension.table, narrow=True)
        # Each item appears once per order, so pre-aggregating by order and item would not reduce the row count.
        if (
            fact != "snapshot"
            and lookup_df is dim_df
            and not (bitmap_keys and name == "item")
        ):
            df = _merge_partial_aggregates(
                df.groupBy(
                    *dict.fromkeys([*grain_columns(growing_dims[index:]), *bitmap_keys])
                )
            )
        dim_filters = {
            attribute: where[attribute]
            for attribute in dim_attributes & {*where} & {*dim_df.columns}
        }
        df = _apply_filters(lookup(df, lookup_df, dimension.key), dim_filters)

    if bitmap_keys or subtotals:
        df = _merge_partial_aggregates(df.groupBy(*dict.fromkeys([*by, *bitmap_keys])))
    if subtotals:
        # Copy the bitmap keys so that orders from different channels stay distinct when channel is rolled up.
        key_copies = {f"_of_{name}": F.col(name) for name in bitmap_keys}
        by, levels = ["depth", *by], [
            [*key_copies, *by[:depth]] for depth in range(len(by) + 1)
        ]
        depth = (len(levels) - 1 - F.bit_count(F.grouping_id())).alias("depth")
        df = _merge_partial_aggregates(
            df.withColumns(key_copies).groupingSets(levels, *levels[-1]), depth
        )
    return df.groupBy(*by).agg(*[_measure_expr(name).alias(name) for name in measures])


def _merge_partial_aggregates(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("_quantity", "_cents", "_lines")]
    return grouped.agg(*sums, F.bit_or("_orders").alias("_orders"), *extra_aggs)


def _measure_expr(name: str) -> Column:
    return {
        **dict.fromkeys(
            ("revenue", "return_amount"),
            (F.sum("_cents") * F.lit(Decimal("0.01"))).cast(TOTAL_TYPE),
        ),
        "quantity": F.sum("_quantity"),
        "line_count": zero_if_null(F.sum("_lines")),
        "order_count": bitmap_cardinality("_orders"),
        "on_hand_qty": F.sum("on_hand"),
        "item_count": F.count("*"),
    }[name]


def _apply_filters(
    df: DataFrame, where: Mapping[str, object | Callable[[Column], Column]]
) -> DataFrame:
    for attribute, condition in where.items():
        df = df.where(
            condition(F.col(attribute))
            if callable(condition)
            else F.col(attribute) == condition
        )
    return df


def sales_cube(
    spark: SparkSession,
    source: Source,
    *,
    by: Sequence[str] = ("channel", "year", "quarter", "category", "buy_potential"),
    measures: Sequence[str] = MEASURES["sale"],
) -> DataFrame:
    """Aggregate sales by any combination of calendar, item, customer, store and warehouse attributes."""
    return query_cube(World.open(spark, source), "sale", measures, by)


def sales_subtotals(
    spark: SparkSession,
    source: Source,
    *,
    by: Sequence[str] = ("year", "category", "buy_potential"),
    measures: Sequence[str] = MEASURES["sale"],
) -> DataFrame:
    """Roll up sales along the ``by`` attributes, with exact order counts and the grand total at depth 0."""
    return query_cube(World.open(spark, source), "sale", measures, by, subtotals=True)


def returns_cube(
    spark: SparkSession,
    source: Source,
    *,
    by: Sequence[str] = ("channel", "year", "category", "reason"),
    measures: Sequence[str] = MEASURES["sale_return"],
) -> DataFrame:
    """Aggregate returns by any combination of calendar, item, customer, store, warehouse and reason attributes."""
    return query_cube(World.open(spark, source), "sale_return", measures, by)


def stock_cube(
    spark: SparkSession,
    source: Source,
    *,
    by: Sequence[str] = ("year", "quarter", "warehouse", "item_class"),
) -> DataFrame:
    """Aggregate closing stock and position counts by any combination of calendar, item and warehouse attributes."""
    return query_cube(World.open(spark, source), "snapshot", MEASURES["snapshot"], by)


def product_drill(
    spark: SparkSession, source: Source, *, under: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sales and returns at every node of the category, class, brand, manufacturer and item hierarchy.

    Nodes are identified by their full path, so a brand under two classes is two nodes. ``under`` is the starting node's
    path and defaults to the grand total at depth 0. Order counts are non-additive, so they are computed per node.
    """
    world = World.open(spark, source)
    items = load_entity(world, "item").select("item_sk", *PRODUCT_HIERARCHY)
    for level, member in zip(PRODUCT_HIERARCHY, under):
        items = items.where(F.col(level) == member)
    sales = world["sales_fact"]
    returns = (
        world["returns_fact"]
        .groupBy("item_sk")
        .agg(F.sum("return_amt").alias("return_amt"))
    )
    sums = {
        "revenue": F.col("ext_sales_price"),
        "quantity": F.col("quantity"),
        "line_count": F.col("order_number").isNotNull().cast("int"),
        "return_amount": F.col("return_amt"),
    }
    large_orders = large_groups(sales, ["order_number", "channel"], "item_sk")
    nodes = rollup_with_distinct(
        union_by_name([sales, returns]), items, sums, "order_count", large_orders
    )
    return (
        nodes.where(F.col("depth") >= len(under))
        .withColumns(
            {
                name: F.col(name).cast(TOTAL_TYPE)
                for name in ("revenue", "return_amount")
            }
        )
        .select(
            "depth",
            *PRODUCT_HIERARCHY,
            "revenue",
            "quantity",
            "line_count",
            "order_count",
            "return_amount",
        )
    )


def calendar_drill(
    spark: SparkSession, source: Source, *, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Compute sales measures and average order value per channel by day, week, month, quarter and year.

    An order is counted only on its first day in each period. This makes order counts additive across days, so every
    grain can be rolled up from daily rows. Each order's window partition has at most one row per calendar day.
    """
    day = F.col("d_date")
    measures = ("revenue", "quantity", "line_count")
    order_days = (
        World.open(spark, source)
        .dated("sales_fact")
        .groupBy("channel", "order_number", day)
        .agg(F.sum("ext_sales_price"), F.sum("quantity"), F.count("*"))
        .toDF("channel", "order_number", "d_date", *measures)
        .withColumn(
            "previous",
            F.lag(day).over(Window.partitionBy("order_number", "channel").orderBy(day)),
        )
    )

    def period_struct(grain: str) -> Column:
        start = period_start(day, grain)
        new_orders = F.count_if(~holds(F.col("previous") >= start))
        return F.struct(
            F.lit(grain).alias("grain"),
            start.alias("period_start"),
            new_orders.alias("order_count"),
        )

    daily = order_days.groupBy("channel", day).agg(
        *[F.sum(name).alias(name) for name in measures],
        F.array(*map(period_struct, grains)).alias("periods"),
    )
    return (
        daily.select("*", F.inline("periods"))
        .groupBy("channel", "grain", "period_start")
        .agg(
            money_sum("revenue").alias("revenue"),
            *[
                F.sum(name).alias(name)
                for name in ("quantity", "line_count", "order_count")
            ],
        )
        .withColumn("avg_order_value", ratio(F.col("revenue"), F.col("order_count")))
    )


def approx_buyers_cube(
    spark: SparkSession, source: Source, *, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct buyers and orders for every subset of channel, year and category.

    A single pass builds HyperLogLog sketches at the finest grain, which are merged for coarser grains. Sales are thus
    shuffled only if the item category lookup is too large to broadcast. 14 bits give 16 KiB per sketch and a standard
    error below 1%. ``rolled_up`` is a bitmask of the rolled-up columns: 4 for channel, 2 for year and 1 for category.
    """
    world = World.open(spark, source)
    group_cols = ("channel", "d_year", "category")
    sketches = (
        with_category(world.dated("sales_fact"), world)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_sk", precision_bits).alias("buyers"),
            F.hll_sketch_agg(
                F.xxhash64("channel", "order_number"), precision_bits
            ).alias("orders"),
        )
    )
    estimates = [
        zero_if_null(F.hll_sketch_estimate(F.hll_union_agg(name))).alias(name)
        for name in ("buyers", "orders")
    ]
    return (
        sketches.cube(*group_cols)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("line_count").alias("line_count"),
            *estimates,
        )
        .select("rolled_up", *group_cols, "line_count", "buyers", "orders")
    )


def scoped_revenue_slice(
    spark: SparkSession,
    source: Source,
    *,
    warehouses: Sequence[int] = (1, 4),
    as_of: date = date(2025, 12, 15),
    periods: Sequence[str] = RELATIVE_PERIODS,
    prefix: str | None = "Quor",
    contains: str | None = "avix",
    equals: str | None = None,
) -> DataFrame:
    """Aggregate line count and revenue for ``warehouses`` by relative period, product-name filter, channel and category.

    The ``none`` filter is always reported, along with whichever of ``prefix``, ``contains`` and ``equals`` are set. A
    sale counts in every period and filter that it matches, so a single scan covers all combinations.
    """
    world = scope_to_warehouses(World.open(spark, source), warehouses)
    period_filters = {
        name: in_relative_period(F.col("d_date"), name, as_of) for name in periods
    }
    item_totals = (
        world.during("sales_fact", first_true_condition(period_filters).isNotNull())
        .select(
            "channel",
            "item_sk",
            "ext_sales_price",
            explode_true_conditions(period_filters).alias("period"),
        )
        .groupBy("period", "channel", "item_sk")
        .agg(
            F.count("*").alias("line_count"), F.sum("ext_sales_price").alias("revenue")
        )
    )
    search_terms = {"prefix": prefix, "contains": contains, "equals": equals}
    text_filters = {
        mode: text_matches(F.col("i_product_name"), mode, term)
        for mode, term in search_terms.items()
        if term
    }
    items = world["item_dim"].select(
        F.col("i_item_sk").alias("item_sk"), "i_product_name", "i_category"
    )
    return (
        lookup(item_totals, items, "item_sk", "inner")
        .withColumn(
            "text_filter",
            explode_true_conditions({"none": F.lit(True), **text_filters}),
        )
        .groupBy(
            "period", "text_filter", "channel", F.rtrim("i_category").alias("category")
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            money_sum("revenue").alias("revenue"),
        )
    )
