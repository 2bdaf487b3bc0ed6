"""Display names: localized labels for stored codes, and the current version of a slowly changing dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.errors import Refused
from tillcraft.operators.ranking import latest_per_group
from tillcraft.sources.world import World

LOCALE_COLUMNS = {"en": "name", "cs": "name_cs"}


def localized_name_column(locale: str) -> str:
    """Return the master data name column for ``locale``."""
    if locale not in LOCALE_COLUMNS:
        raise Refused(
            f"unknown locale {locale!r}; choose from {sorted(LOCALE_COLUMNS)}"
        )
    return LOCALE_COLUMNS[locale]


def with_label(
    df: DataFrame, world: World, kind: str, code_col: str, locale: str
) -> DataFrame:
    """Add ``label_<locale>`` for ``code_col``, falling back to the code. Labels are deduplicated to avoid join fan-out."""
    label_col = f"label_{locale}"
    labels = (
        world.master(kind)
        .groupBy(F.col("code").alias(code_col))
        .agg(F.min_by(localized_name_column(locale), "sk").alias(label_col))
    )
    return df.join(labels, code_col, "left").withColumn(
        label_col, F.coalesce(F.nullif(label_col, F.lit("")), code_col)
    )


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the version of each ``code`` with a null ``valid_to``, breaking ties by highest ``sk``."""
    return latest_per_group(
        versions.where(F.col("valid_to").isNull()), ["code"], ["sk"]
    )
