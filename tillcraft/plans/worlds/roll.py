"""Roll a currency-converted world and its documents forward to a later date."""

from datetime import date
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.errors import CheckFailed, Refused
from tillcraft.operators.joins import lookup
from tillcraft.operators.stacking import summarize_frames
from tillcraft.plans.documents.build import DOCUMENT_TABLES, build_documents
from tillcraft.plans.documents.orders import DOCUMENT_KEY, document_number
from tillcraft.plans.documents.prices import PRICE_YEAR
from tillcraft.plans.worlds.currency import (
    CONVERTED_TABLES,
    DEFAULT_RATE,
    convert_currency,
    get_money_columns,
    round_to_price_point,
)
from tillcraft.plans.worlds.extension import get_copied_sales, extend_facts
from tillcraft.settings import SHIPPED_CHANNELS
from tillcraft.sources.schemas import FACT_AMOUNT_COLUMN, FACT_TABLES
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World


def roll_world_forward(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    until: date = date(2026, 10, 31),
    as_of: date = date(2026, 11, 2),
    rate: Decimal | None = DEFAULT_RATE,
) -> DataFrame:
    """Extend the facts through the week of ``until`` and rebuild all order documents as of ``as_of``.

    An unconverted world is first converted at ``rate``, unless ``rate`` is ``None``. In a converted world, copied
    amounts are rounded to price points. Work is staged so an interrupted run can resume. Once keys and price points
    are validated, the new facts and documents are published together, replacing those built for any other date.
    Returns the order lines of the copied sales.
    """
    workspace = Workspace(spark, source, target)
    params = {"until": until, "as_of": as_of, "rate": rate and Decimal(rate)}
    if step := workspace.unless_current("roll_forward", **params):
        staging = workspace.staging()
        existing_rate = staging.origin.marks.get("currency_rate")
        if existing_rate and rate and Decimal(existing_rate) != rate:
            raise Refused(f"the world has already been converted at {existing_rate}")
        if rate and not existing_rate:
            convert_currency(staging, rate)
        is_converted = "currency_rate" in staging.world.marks
        extend_facts(
            spark,
            staging.origin,
            staging.root,
            until=until,
            rounding="price_points" if is_converted else "cents",
        )

        staging = workspace.staging()
        if is_converted:
            require_price_points(staging.world)
        staged = build_documents(staging, as_of, PRICE_YEAR)
        step.adopt(
            staged,
            {
                *FACT_TABLES,
                *CONVERTED_TABLES,
                "base_ends",
                "week_ledger",
                *DOCUMENT_TABLES,
            }
            & staging.written,
        )
        step.publish()
    return _get_copied_lines(workspace.world)


def require_price_points(world: World) -> None:
    """Fail if any money of the facts is no price point."""
    invalid_dfs = {}
    for fact in FACT_AMOUNT_COLUMN:
        amounts = [F.col(field.name) for field in get_money_columns(world[fact])]
        invalid_dfs[fact] = (
            world[fact]
            .where(reduce(or_, [col != round_to_price_point(col) for col in amounts]))
            .select()
        )
    if invalid_counts := dict(
        summarize_frames("fact", invalid_dfs).where("row_count > 0").collect()
    ):
        raise CheckFailed(f"rows with money that is no price point: {invalid_counts}")


def _get_copied_lines(world: World) -> DataFrame:
    line_key = [*DOCUMENT_KEY, "item_sk"]
    copied_sales = get_copied_sales(world).where(
        F.col("channel").isin(*SHIPPED_CHANNELS)
    )
    # An order line has the same date as its sale, so filter out lines before the first copy to reduce the shuffle.
    recent_lines = world["order_lines"].where(
        F.col("sold_date") >= F.lit(copied_sales.agg(F.min("d_date")).first()[0])
    )
    copied_sales = copied_sales.withColumn("document_number", document_number()).select(
        line_key
    )
    order_dates = world["orders"].select(*DOCUMENT_KEY, "placed_date")
    lines = lookup(
        recent_lines.join(copied_sales, line_key, "left_semi"),
        order_dates,
        DOCUMENT_KEY,
        "inner",
    )
    detail_columns = (
        "line_no",
        "item_sk",
        "sold_date",
        "customer_sk",
        "placed_date",
        "quantity",
        "amount",
    )
    return lines.select("channel", "document_number", *detail_columns)
