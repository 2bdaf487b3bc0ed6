"""Constraint checks for unique keys, required fields, allowed values and patterns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.numbers import zero_if_null
from tillcraft.functions.text import is_blank
from tillcraft.operators.stacking import explode_true_conditions, union_by_name
from tillcraft.sources.schemas import SALE_KEY, STOCK_KEY
from tillcraft.sources.world import Source, World

ITEM_DISPLAY_FIELDS = (
    "i_product_name",
    "i_brand",
    "i_manufact",
    "i_size",
    "i_container",
)
LABELLED_KINDS = ("category", "reason", "warehouse", "size", "container")
LANGUAGE_NEUTRAL_KINDS = ("size", "container")


def count_violations(
    df: DataFrame,
    *,
    unique: tuple[str, Sequence[str]] | None = None,
    forbidden: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count constraint violations in one scan, returning ``rule``, ``checked_rows`` and ``violations``.

    ``unique`` is a (rule name, key columns) pair; every row after the first for a key is a violation. ``forbidden``
    maps rule names to conditions; every row matching a condition is a violation.
    """
    counts = {
        "checked_rows": F.count("*"),
        **{
            rule: F.count_if(condition) for rule, condition in (forbidden or {}).items()
        },
    }
    if unique:
        rule, key_columns = unique
        df = df.groupBy(*key_columns).agg(
            *[count.alias(name) for name, count in counts.items()]
        )
        counts = {name: zero_if_null(F.sum(name)) for name in counts} | {
            rule: zero_if_null(F.sum(F.col("checked_rows") - 1))
        }
    totals = df.agg(*[count.alias(name) for name, count in counts.items()])
    return totals.unpivot("checked_rows", None, "rule", "violations").select(
        "rule", "checked_rows", "violations"
    )


def check_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate keys, missing required fields and disallowed or malformed values; one row per rule."""
    world = World.open(spark, source)
    categories = world.master("category").select("code").distinct()
    items = world["item_dim"].join(
        categories, F.trim("i_category") == F.col("code"), "left"
    )
    has_category = F.col("i_category").isNotNull()
    item_rules = {
        "item_fields": has_category & F.concat(*ITEM_DISPLAY_FIELDS).isNull(),
        "item_category": has_category & F.col("code").isNull(),
    }
    address_rules = {
        "customer_state": ~F.col("ca_state").rlike(r"^[A-Z]{2}\z"),
        "customer_zip": ~F.col("ca_zip").rlike(r"^[0-9]{5}\z"),
    }
    sales_rules = {"sales_quantity": F.col("quantity") < 1}
    return union_by_name(
        [
            count_violations(
                world["sales_fact"],
                unique=("sales_key", SALE_KEY),
                forbidden=sales_rules,
            ),
            count_violations(world["inventory"], unique=("stock_key", STOCK_KEY)),
            count_violations(world["run_ledger"], unique=("ledger_key", ["entry_id"])),
            count_violations(
                world["event_feed"], unique=("event_key", ["feed_id", "seq"])
            ),
            count_violations(items, forbidden=item_rules),
            count_violations(world["customer_dim"], forbidden=address_rules),
        ]
    )


def label_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report codes in use that have no label, and blank or untranslated labels, with counts of affected items."""
    world = World.open(spark, source)
    item_attributes = world["item_dim"].select(
        [F.trim(f"i_{kind}").alias(kind) for kind in ("category", "size", "container")]
    )
    item_codes = item_attributes.unpivot([], None, "kind", "code").where(
        F.col("code") != ""
    )
    labels = world["master_data"].where(F.col("kind").isin(*LABELLED_KINDS))

    is_label = F.col("sk").isNotNull()
    has_same_name = (F.rtrim("name") == F.rtrim("name_cs")) & ~is_blank("name")
    problems = {
        "no_label": ~F.bool_or(is_label),
        "empty_en": F.bool_or(is_label & is_blank("name")),
        "empty_cs": F.bool_or(is_label & is_blank("name_cs")),
        "untranslated": F.bool_or(
            has_same_name & ~F.col("kind").isin(*LANGUAGE_NEUTRAL_KINDS)
        ),
    }
    coverage = (
        union_by_name([labels, item_codes])
        .groupBy("kind", "code")
        .agg(
            F.count_if(~is_label).alias("item_count"),
            *[condition.alias(name) for name, condition in problems.items()],
        )
    )
    problem = explode_true_conditions({name: F.col(name) for name in problems})
    return coverage.select("kind", "code", problem.alias("problem"), "item_count")
