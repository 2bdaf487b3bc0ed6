"""Resolve user search phrases to dimension members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.operators.matching import find_mentions, match_phrases
from tillcraft.operators.stacking import union_by_name
from tillcraft.sources.world import Source, World


def match_members(spark: SparkSession, source: Source) -> DataFrame:
    """Fuzzy-match search phrases to brands, products, stores and warehouses, ignoring case and accents."""
    world = World.open(spark, source)
    master_data = world["master_data"]
    item_members = world["item_dim"].selectExpr(
        "stack(2, 'brand', i_brand, 'product', i_product_name) AS (kind, name)"
    )
    site_members = master_data.where(F.col("kind").isin("store", "warehouse")).select(
        "kind", "name"
    )
    members = union_by_name([item_members, site_members]).select(
        F.col("kind").alias("attribute"), F.rtrim("name").alias("member")
    )
    return match_phrases(load_search_phrases(world), members.distinct())


def resolve_phrases(
    spark: SparkSession, source: Source, *, aliases: str, phrases: str | None = None
) -> DataFrame:
    """Find aliases in search phrases and resolve them to dimension values.

    ``aliases`` is the path to a Parquet table with an ``alias`` column and any columns that identify its target.
    ``phrases`` is the path to one with ``term_sk`` and ``text``; if omitted, the master data search terms are used.
    """
    phrases_df = (
        spark.read.parquet(phrases)
        if phrases
        else load_search_phrases(World.open(spark, source))
    )
    return find_mentions(phrases_df, spark.read.parquet(aliases))


def load_search_phrases(world: World) -> DataFrame:
    """Load user search phrases from the master data as ``term_sk`` and ``text``."""
    return (
        world["master_data"]
        .where(F.col("kind") == "term")
        .select("sk", "name")
        .toDF("term_sk", "text")
    )
