"""Generate invoices with gapless sequential numbers, as required by tax law."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.operators.ordering import with_global_row_number
from tillcraft.operators.stacking import union_by_name
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target

PAYMENT_TERM_DAYS = 14
INVOICE_REGISTER_TABLE = "invoice_register"
INVOICE_REGISTER_COLUMNS = (
    "so_order_number",
    "invoice_id",
    "customer_sk",
    "issued",
    "due",
    "amount",
)


def issue_invoices(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    payment_days: int = PAYMENT_TERM_DAYS
) -> DataFrame:
    """Issue and return invoices for released, uninvoiced orders, continuing after the highest invoice number.

    New invoices are appended to ``invoice_register``, which also holds the orders' pre-existing invoices. An order in
    the register is never invoiced again.
    """
    workspace = Workspace(spark, source, target)
    world = workspace.world
    orders, register_dfs = world["sales_order"], []
    if INVOICE_REGISTER_TABLE in world:
        orders = orders.join(
            world[INVOICE_REGISTER_TABLE], "so_order_number", "left_anti"
        )
        register_dfs = [world[INVOICE_REGISTER_TABLE]]

    existing_invoices = (
        orders.where(F.col("inv_invoice_id").isNotNull())
        .select(
            "so_order_number",
            "inv_invoice_id",
            "so_customer_sk",
            "inv_issued",
            "inv_due",
            "inv_amount",
        )
        .toDF(*INVOICE_REGISTER_COLUMNS)
    )
    max_invoice_id = (
        union_by_name([existing_invoices, *register_dfs])
        .agg(F.max("invoice_id"))
        .first()[0]
        or 0
    )
    uninvoiced = (
        orders.where(
            F.col("inv_invoice_id").isNull() & (F.col("so_state") == "released")
        )
        .select(
            "so_order_number",
            "so_customer_sk",
            "so_placed_date",
            "so_delivered_date",
            "so_value",
        )
        .toDF(
            "so_order_number",
            "customer_sk",
            "placed_date",
            "delivered_date",
            "order_value",
        )
    )
    new_invoices = invoices_for(
        uninvoiced, ["so_order_number"], max_invoice_id + 1, payment_days
    )

    step = workspace.step(
        "issue_invoices", first_number=max_invoice_id + 1, payment_days=payment_days
    )
    step.append(
        INVOICE_REGISTER_TABLE, union_by_name([existing_invoices, new_invoices])
    )
    step.publish()
    return new_invoices


def invoices_for(
    orders: DataFrame, key_columns: Sequence[str], first_number: int, payment_days: int
) -> DataFrame:
    """Build one invoice per order, numbered in key order and dated on delivery, or on placement if undelivered."""
    issue_date = F.coalesce("delivered_date", "placed_date")
    invoice_columns = {
        "issued": issue_date,
        "due": F.date_add(issue_date, payment_days),
        "amount": F.col("order_value"),
    }
    invoices = orders.withColumns(invoice_columns).select(
        *key_columns, "customer_sk", *invoice_columns
    )
    return with_global_row_number(
        invoices, key_columns, "invoice_id", first_number
    ).select(*key_columns, "invoice_id", "customer_sk", *invoice_columns)
