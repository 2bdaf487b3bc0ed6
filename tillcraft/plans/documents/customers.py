"""Derive customer attributes from order history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.text import email_address
from tillcraft.operators.ranking import mode_per_group
from tillcraft.sources.scratch import materialize
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target


def assign_customer_centers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Set each customer's home warehouse to the one that ships most of their lines, and assign a safe email address.

    Publishes the customers with ``c_center_sk`` and ``c_email`` merged in, and returns both values with a flag for
    whether the warehouse changed. A customer without lines has no home warehouse.
    """
    workspace = Workspace(spark, source, target)
    lines = workspace.world["sales_line"].selectExpr(
        "sl_customer_sk customer_sk", "sl_warehouse_sk warehouse_sk"
    )
    customers = workspace.world["customer_dim"].join(
        materialize(home_warehouses(lines)), "c_customer_sk", "left"
    )
    center = F.col("center_sk")
    email = email_address("c_customer_sk")

    step = workspace.step("customer_centers")
    step.replace(
        "customer_dim",
        customers.withColumns({"c_center_sk": center, "c_email": email}).drop(
            "center_sk"
        ),
    )
    step.publish()
    has_changed = ~center.eqNullSafe(F.col("c_center_sk"))
    return customers.select(
        "c_customer_sk", center, has_changed.alias("changed"), email.alias("email")
    )


def home_warehouses(lines: DataFrame) -> DataFrame:
    """Return the most frequent warehouse per customer in ``lines`` as ``center_sk``, breaking ties by lowest key."""
    centers = mode_per_group(
        lines, ["customer_sk"], {"center_sk": F.col("warehouse_sk")}
    )
    return centers.withColumnRenamed("customer_sk", "c_customer_sk")
