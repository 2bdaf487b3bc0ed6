"""Localize a dataset's addresses and site names for another country."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcraft.errors import Refused
from tillcraft.functions.hashing import bucket
from tillcraft.functions.text import is_blank
from tillcraft.plans.model.labels import localized_name_column
from tillcraft.settings import NULL_MEMBER_LABEL
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World

LOCALIZED_KINDS = ("warehouse", "reason", "store")


def localize_geography(
    spark: SparkSession, source: Source, target: Target = None, *, locale: str = "cs"
) -> DataFrame:
    """Remap customer addresses using the master data's state mapping, and localize store, warehouse and reason names.

    Returns every customer's address and whether it was localized.
    """
    workspace = Workspace(spark, source, target)
    relocate_addresses(workspace, locale)
    customers = workspace.world["customer_dim"]
    return customers.select(
        "c_customer_sk", "localized", "ca_state", "ca_city", "zip_prefix", "ca_zip"
    )


def relocate_addresses(workspace: Workspace, locale: str) -> None:
    """Run the relocation step and report the number of unmapped addresses."""
    localized_name_col = localized_name_column(locale)
    if not (step := workspace.once("geography", locale=locale)):
        return
    world = workspace.world
    if "relocated_to" in world.marks:
        raise Refused(
            f"the world's addresses have already been moved to locale {world.marks['relocated_to']}"
        )

    observation = Observation()
    unmapped_count = F.count_if(~F.col("localized")).alias("unmapped_addresses")
    customers = localize_customers(world).observe(observation, unmapped_count)
    should_localize = F.col("kind").isin(*LOCALIZED_KINDS) & ~is_blank(
        localized_name_col
    )
    name = F.when(should_localize, F.col(localized_name_col)).otherwise(F.col("name"))
    step.replace("customer_dim", customers)
    step.replace("master_data", world["master_data"].withColumn("name", name))
    step.mark(relocated_to=locale)
    step.flush()
    step.publish(**observation.get)


def localize_customers(world: World) -> DataFrame:
    """Remap customer addresses and add ``localized`` and ``zip_prefix``. Unmapped addresses are unchanged."""
    geo_lookup = world["master_data"].where(F.col("kind") == "geo").groupBy("code")
    geo_lookup = geo_lookup.agg(
        F.min_by(F.struct("state", "name", "zip_prefix"), "sk").alias("place")
    )
    join_key = F.coalesce(F.trim("ca_state"), F.lit(NULL_MEMBER_LABEL))
    geo_lookup = world.broadcast_if_small(geo_lookup, "master_data")
    customers = world["customer_dim"].join(
        geo_lookup, join_key == F.col("code"), "left"
    )

    is_mapped = F.col("place").isNotNull()
    address_columns = {
        "ca_state": F.col("place.state"),
        "ca_city": F.col("place.name"),
        "ca_zip": F.concat(
            "place.zip_prefix",
            F.format_string(" %02d", bucket(100, "postcode", "c_customer_sk")),
        ),
    }
    updates = {
        name: F.when(is_mapped, value).otherwise(F.col(name))
        for name, value in address_columns.items()
    }
    updates |= {"localized": is_mapped, "zip_prefix": F.col("place.zip_prefix")}
    return customers.withColumns(updates).drop("code", "place")
