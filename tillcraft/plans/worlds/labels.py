"""Trim the trailing spaces that fixed-width string columns leave on dimension labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.errors import CheckFailed, Refused
from tillcraft.operators.stacking import union_with_label
from tillcraft.plans.quality.constraints import count_violations
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target

LABEL_COLUMNS = {
    "item_dim": (
        "i_product_name",
        "i_brand",
        "i_class",
        "i_category",
        "i_manufact",
        "i_size",
        "i_container",
    ),
    "customer_dim": ("hd_buy_potential",),
    "date_dim": ("d_day_name",),
    "master_data": ("name",),
}


def trim_labels(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Trim trailing spaces from the dimension label columns and return the item labels as written."""
    workspace = Workspace(spark, source, target)
    trim(workspace, LABEL_COLUMNS)
    return workspace.world["item_dim"].select("i_item_sk", *LABEL_COLUMNS["item_dim"])


def trim(workspace: Workspace, labels: Mapping[str, Sequence[str]]) -> None:
    """Right-trim the given columns of each table, publishing only if no padded values remain."""
    world = workspace.world
    for table, columns in labels.items():
        dtypes = dict(world[table].dtypes)
        if invalid_columns := [
            column for column in columns if dtypes.get(column) != "string"
        ]:
            raise Refused(f"{table} has no text columns named {invalid_columns}")
    if not (step := workspace.once("labels", columns=labels)):
        return

    for table, columns in labels.items():
        trimmed = {
            name: F.when(_is_padded(table, name), F.rtrim(name)).otherwise(F.col(name))
            for name in columns
        }
        step.replace(table, world[table].withColumns(trimmed))
    staged = step.world
    checks = {
        table: count_violations(
            staged[table], forbidden={name: _is_padded(table, name) for name in columns}
        )
        for table, columns in labels.items()
    }
    if (
        violations := union_with_label("table_name", checks)
        .where("violations > 0")
        .collect()
    ):
        raise CheckFailed(
            f"still padded: {[f'{row.table_name}.{row.rule}' for row in violations]}"
        )
    step.publish()


def _is_padded(table: str, column: str) -> Column:
    """Whether a value ends with a space. In ``master_data``, only reasons count, as no other kind is fixed-width."""
    padded = F.col(column).endswith(" ")
    return padded & (F.col("kind") == "reason") if table == "master_data" else padded
