"""Enrich items with display names from the bilingual taxonomy in the master data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.hashing import digest_modulo, salted_digest
from tillcraft.functions.text import is_blank
from tillcraft.operators.joins import apply_updates
from tillcraft.operators.ranking import top_per_group
from tillcraft.operators.stacking import first_true_condition, union_with_label
from tillcraft.plans.model.labels import LOCALE_COLUMNS, localized_name_column
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World

PRODUCT_NAME_LENGTH = 50
MODEL_CODES = 36**3

# Maps each attribute's hash salt to the kind of taxonomy entry it is selected from.
ATTRIBUTE_KINDS = {
    "brand": "brand",
    "line": "product_line",
    "size": "size",
    "container": "container",
}


def enrich_catalog(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    locales: Sequence[str] = tuple(LOCALE_COLUMNS),
) -> DataFrame:
    """Assign each item a deterministic brand, product name, size and container, and publish ``item_dim_<locale>``.

    All locales use the same taxonomy entries. Returns one row per enriched item and locale.
    """
    workspace = Workspace(spark, source, target)
    enrich(workspace, {locale: f"item_dim_{locale}" for locale in locales})
    localized_items = union_with_label(
        "locale",
        {
            locale: _localize_choices(workspace.world["catalog_choices"], locale)
            for locale in locales
        },
    )
    return localized_items.select(
        "i_item_sk",
        "locale",
        "class_code",
        "folded",
        "brand",
        "product_name",
        "size",
        "container",
    )


def enrich(workspace: Workspace, tables: Mapping[str, str]) -> None:
    """Write each locale's enriched items to ``tables[locale]``.

    Keys, classes, categories and uncategorized items are unchanged. Items that cannot be enriched from the taxonomy
    are also unchanged and are listed in ``catalog_quarantine``. ``folded_classes`` reports remapped unknown classes.
    """
    for locale in tables:
        localized_name_column(locale)
    if not (step := workspace.once("catalog", tables=tables)):
        return
    step.replace("catalog_choices", catalog_choices(workspace.world))
    choices = step.world["catalog_choices"]
    for locale, table in tables.items():
        display_columns = ("product_name", "brand", "size", "container")
        updates = _localize_choices(choices, locale).select(
            "i_item_sk", *[F.col(name).alias(f"i_{name}") for name in display_columns]
        )
        step.replace(
            table, apply_updates(workspace.world["item_dim"], updates, "i_item_sk")
        )
    remapped_classes = choices.where("folded AND problem IS NULL").groupBy(
        "category", "item_class", "class_code"
    )
    step.replace("folded_classes", remapped_classes.agg(F.count("*").alias("items")))
    step.replace(
        "catalog_quarantine",
        choices.dropna(subset="problem").select("i_item_sk", "category", "problem"),
    )
    step.publish()


def catalog_choices(world: World) -> DataFrame:
    """Return the taxonomy entries selected for each categorized item, or the ``problem`` that prevents selection.

    Entries are selected by the SHA-256 hash of the item key. A class missing from the taxonomy is remapped to a class
    in the same category by hashing its name, so all of its items get the same fallback class.
    """
    master_data = world["master_data"]
    categories = top_per_group(
        master_data.where("kind = 'category'"), ["code"], ["sk"], 1
    )
    categories = categories.select(
        F.col("code").alias("category"), F.col("sk").alias("parent_sk")
    )
    categories = categories.join(
        _get_taxonomy_options(master_data, "class", "size", "container"),
        "parent_sk",
        "left",
    )
    classes = _get_taxonomy_options(
        master_data, "brand", "product_line"
    ).withColumnRenamed("parent_sk", "class_sk")

    matched_class = F.get(
        F.filter("class_options", lambda option: option["code"] == F.col("item_class")),
        0,
    )
    items = (
        world["item_dim"]
        .where(~is_blank("i_category"))
        .select(
            "i_item_sk",
            F.trim("i_category").alias("category"),
            F.trim("i_class").alias("item_class"),
        )
        .fillna({"item_class": ""})
        .join(world.broadcast_if_small(categories, "master_data"), "category", "left")
        .withColumns(
            {
                "own_class": matched_class,
                "fold": salted_digest(F.col("item_class"), "fold"),
            }
        )
        .withColumn(
            "class", F.coalesce("own_class", _pick_by_hash("class_options", "fold"))
        )
        .join(
            world.broadcast_if_small(classes, "master_data"),
            F.col("class.sk") == F.col("class_sk"),
            "left",
        )
    )

    hero_brands = F.filter("brand_options", lambda option: option["hero"])
    option_columns = {salt: f"{kind}_options" for salt, kind in ATTRIBUTE_KINDS.items()}
    choices = (
        items.withColumn("brand_options", F.concat("brand_options", hero_brands))
        .withColumns(
            {
                salt: salted_digest(F.col("i_item_sk"), salt)
                for salt in (*option_columns, "model")
            }
        )
        .withColumns(
            {
                salt: _pick_by_hash(options_col, salt)
                for salt, options_col in option_columns.items()
            }
        )
    )
    checks = {
        "unknown_category": F.col("parent_sk").isNull(),
        "empty_list": F.exists(F.array(*option_columns), F.isnull),
    }
    return choices.select(
        "i_item_sk",
        "category",
        "item_class",
        F.col("class.code").alias("class_code"),
        F.col("own_class").isNull().alias("folded"),
        *option_columns,
        F.conv(digest_modulo("model", MODEL_CODES).cast("string"), 10, 36).alias(
            "model"
        ),
        first_true_condition(checks).alias("problem"),
    )


def _get_taxonomy_options(master_data: DataFrame, *kinds: str) -> DataFrame:
    """Collect the taxonomy entries of each kind into a ``<kind>_options`` array per ``parent_sk``, sorted by key."""
    entry = F.struct("sk", "code", "hero", *LOCALE_COLUMNS.values())
    aggregates = {
        f"{kind}_options": F.collect_list(F.when(F.col("kind") == kind, entry))
        for kind in kinds
    }
    grouped_by_parent = master_data.where(F.col("kind").isin(*kinds)).groupBy(
        "parent_sk"
    )
    return grouped_by_parent.agg(
        *[F.sort_array(entries).alias(name) for name, entries in aggregates.items()]
    )


def _pick_by_hash(options_col: str, digest_col: str) -> Column:
    return F.get(
        options_col,
        digest_modulo(digest_col, F.nullifzero(F.array_size(options_col))).cast("int"),
    )


def _localize_choices(choices: DataFrame, locale: str) -> DataFrame:
    """Return the valid choices with display names in the given locale."""
    brand, line, size, container = (
        F.coalesce(F.col(attribute)[localized_name_column(locale)], F.lit(""))
        for attribute in ATTRIBUTE_KINDS
    )
    product_name = F.substring(
        F.format_string("%s %s MX-%s", brand, line, "model"), 1, PRODUCT_NAME_LENGTH
    )
    display_columns = {
        "brand": brand,
        "product_name": product_name,
        "size": size,
        "container": container,
    }
    return choices.where(F.col("problem").isNull()).withColumns(display_columns)
