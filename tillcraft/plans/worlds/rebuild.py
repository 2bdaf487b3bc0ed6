"""Rebuild a localized world from the raw tables in a single restartable run."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.errors import CheckFailed
from tillcraft.functions.numbers import money_sum
from tillcraft.operators.stacking import union_by_name
from tillcraft.plans.model.terms import with_customer
from tillcraft.plans.quality.fingerprints import fingerprints
from tillcraft.plans.worlds import (
    calendar,
    catalog,
    currency,
    geography,
    labels,
    redate,
)
from tillcraft.sources.schemas import SALE_KEY, STAR_TABLES
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World

# Key columns that no step may change. The snapshot date is part of the inventory key, but is shifted on purpose.
STABLE_KEYS = {
    "sales_fact": SALE_KEY,
    "returns_fact": SALE_KEY,
    "inventory": ("inv_item_sk", "inv_warehouse_sk"),
    "date_dim": ("d_date_sk", "d_date"),
    "item_dim": ("i_item_sk",),
    "customer_dim": ("c_customer_sk",),
    "master_data": ("kind", "sk"),
}


def rebuild_world(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    years: int = redate.DEFAULT_YEARS,
    rate: Decimal = currency.DEFAULT_RATE,
    country: str = "cz",
    locale: str = "cs",
) -> DataFrame:
    """Shift dates, convert currency, relocate addresses, repair the calendar, trim labels and enrich the catalog.

    The steps run in a staging directory, so a restarted job resumes at the first incomplete step. The new world is
    published to the target only if every table's row count and keys match the source. Returns its line item count
    and revenue per channel, quarter and customer region.
    """
    workspace = Workspace(spark, source, target)
    if step := workspace.once(
        "rebuild", years=years, rate=Decimal(rate), country=country, locale=locale
    ):
        staging = workspace.staging()
        redate.redate(staging, years)
        currency.convert_currency(staging, rate)
        geography.relocate_addresses(staging, locale)
        calendar.repair_calendars(staging, {country: "date_dim"})
        labels.trim(staging, labels.LABEL_COLUMNS)
        catalog.enrich(staging, {locale: "item_dim"})
        require_same_keys(staging.origin, staging.world)
        step.adopt(
            staging.world, [*STAR_TABLES, "catalog_quarantine", "folded_classes"]
        )
        step.publish()
    return _aggregate_by_quarter_and_region(workspace.world)


def require_same_keys(before: World, after: World) -> None:
    """Fail if any key was added, removed or changed. Comparing fingerprints takes one narrow scan and no join."""
    key_tables = [
        {table: world[table].select(*key) for table, key in STABLE_KEYS.items()}
        for world in (before, after)
    ]
    fingerprint_rows = union_by_name(map(fingerprints, key_tables)).collect()
    if changed_tables := sorted(
        {row.table_name for row in fingerprint_rows if fingerprint_rows.count(row) != 2}
    ):
        raise CheckFailed(f"rows or keys changed in {changed_tables}")


def _aggregate_by_quarter_and_region(world: World) -> DataFrame:
    group_keys = ("channel", "d_year", "d_qoy")
    customer_sales = world.dated("sales_fact").groupBy(*group_keys, "customer_sk")
    customer_sales = customer_sales.agg(
        F.count("*").alias("line_items"), F.sum("ext_sales_price").alias("revenue")
    )
    return (
        with_customer(
            customer_sales, world, F.col("ca_state").alias("region"), how="left"
        )
        .groupBy(*group_keys, "region")
        .agg(
            F.sum("line_items").alias("line_items"),
            money_sum("revenue").alias("revenue"),
        )
    )
