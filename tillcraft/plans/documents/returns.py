"""Build return requests and their downstream documents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.hashing import bucket
from tillcraft.functions.numbers import zero_if_null
from tillcraft.operators.joins import lookup
from tillcraft.operators.ordering import with_global_row_number, with_group_row_number
from tillcraft.operators.ranking import mode_per_group
from tillcraft.operators.stacking import first_true_condition, union_with_label
from tillcraft.plans.documents.orders import (
    SALES_ORDER_KEY,
    is_complete_sale,
    shipped_sales,
    unit_price,
    with_calendar_date,
)
from tillcraft.plans.model.terms import (
    Policy,
    is_retailer_fault,
    is_late,
    return_line_value,
    with_request_value,
)
from tillcraft.settings import BUSINESS_DATE, LATE_DELIVERY_REASON
from tillcraft.sources.schemas import SALE_KEY
from tillcraft.sources.scratch import materialize
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World

FIRST_LINE_ID = 1_000_001

# Maps each request reason to its reason keys in the fact table. Unlisted keys map to "other".
REASON_KEYS = {
    "damaged": (1, 2, 5, 15),
    "did_not_arrive": (LATE_DELIVERY_REASON,),
    "wrong_size": (16, 17),
}

# Columns of each kind of return document, in addition to the document number, line ID and date.
DOCUMENT_COLUMNS = {
    "return_receipt": ("item_sk", "quantity", "condition"),
    "credit_note": ("amount",),
    "refund_payment": ("amount",),
    "replacement_shipment": ("item_sk", "quantity"),
}


def build_return_requests(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Publish numbered ``return_requests`` and ``return_lines`` for returns of delivered sales; return the lines."""
    workspace = Workspace(spark, source, target)
    if step := workspace.once("return_lines", as_of=as_of):
        for table, df in build_request_tables(workspace.world, as_of).items():
            step.replace(table, df)
        step.publish()
    return workspace.world["return_lines"]


def build_request_tables(world: World, as_of: date) -> dict[str, DataFrame]:
    """Build the request headers and lines, grouping returns into one request per order and day."""
    request_key = ["requested_date", "channel", "order_number"]
    lines = with_global_row_number(
        _requested_returns(world, as_of),
        [*request_key, "item_sk"],
        "line_id",
        FIRST_LINE_ID,
    )
    headers = lines.groupBy(*request_key, "customer_sk").agg(
        F.min("line_id").alias("first_line")
    )
    headers = with_global_row_number(headers, ["first_line"], "request_number")
    lines = lookup(lines, headers.drop("customer_sk"), request_key, "inner").select(
        *SALE_KEY,
        "line_id",
        "request_number",
        (F.col("line_id") - F.col("first_line") + 1).cast("int").alias("line_no"),
        *("customer_sk", "requested_date", "quantity", "unit_price", "reason"),
    )
    headers = headers.select(
        "request_number", *SALES_ORDER_KEY, "customer_sk", "requested_date"
    )
    return {"return_requests": headers, "return_lines": lines}


def build_return_documents(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish the receipt, credit note, refund and replacement shipment tables, and return all documents.

    Each kind is numbered from 1 in return line order, and each refund includes its ``credit_note_no``.
    """
    workspace = Workspace(spark, source, target)
    common_columns = ("doc_no", "rl_line_id", "doc_date")
    step = workspace.step("return_documents")
    documents = _derive_return_documents(workspace.world["return_request_line"])
    numbered_documents = with_group_row_number(
        documents, ["doc_kind"], ["rl_line_id", "condition"], "doc_no"
    )
    tables = {
        kind: numbered_documents.where(F.col("doc_kind") == kind).select(
            *common_columns, *columns
        )
        for kind, columns in DOCUMENT_COLUMNS.items()
    }
    credit_notes = tables["credit_note"].select(
        "rl_line_id", F.col("doc_no").alias("credit_note_no")
    )
    tables["refund_payment"] = tables["refund_payment"].join(credit_notes, "rl_line_id")
    for kind, df in tables.items():
        step.replace(kind, df)
    step.publish()
    published_documents = union_with_label(
        "doc_kind", {kind: workspace.world[kind] for kind in DOCUMENT_COLUMNS}
    )
    return published_documents.select(
        "doc_kind", *common_columns, "item_sk", "quantity", "condition", "amount"
    )


def classify_return_history(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = BUSINESS_DATE,
    policy: Policy = Policy(),
) -> DataFrame:
    """Classify each historical return line of a delivered order as if evaluated on the day after its request.

    Historical stock levels and return rates are unavailable, so rules that depend on them are skipped.
    """
    world = World.open(spark, source)
    delivered_orders = (
        world["sales_order"]
        .selectExpr("so_order_number AS rr_order_number", "so_delivered_date")
        .dropna()
    )
    lines = world["return_request_line"].where(
        F.col("rr_requested_date") <= F.lit(as_of)
    )
    lines = with_request_value(
        lookup(lines, delivered_orders, "rr_order_number", "inner"), world
    )

    decision_date = F.least(F.date_add("rr_requested_date", 1), F.lit(as_of))
    resolution_rules = {
        "refund_after_return": F.col("request_value") > F.lit(policy.care_threshold),
        "refund_no_return": is_retailer_fault()
        & (return_line_value() < F.lit(policy.small_value)),
        "replacement_no_return": is_retailer_fault(),
        "exchange": (F.col("rl_requested_resolution") == "exchange")
        & F.col("rl_requested_variant_sk").isNotNull(),
    }
    return lines.select(
        "rl_line_id",
        decision_date.alias("decided"),
        "request_value",
        F.when(is_late(decision_date, policy), "rejected")
        .otherwise("closed")
        .alias("state"),
        F.when(
            ~is_late(decision_date, policy),
            first_true_condition(resolution_rules, otherwise="refund_after_return"),
        ).alias("way"),
    )


def pick_exchange_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Deterministically pick a different item of the same class for each exchange request.

    Items are numbered within their class, and each line joins to a position chosen by its hash, skipping its own item.
    This avoids joining a line to all of its candidates, regardless of class size.
    """
    world = World.open(spark, source)
    items = (
        world["item_dim"]
        .select("i_item_sk", F.trim("i_class").alias("item_class"))
        .dropna()
    )
    numbered_items = materialize(
        with_group_row_number(items, ["item_class"], ["i_item_sk"], "place")
    )
    class_sizes = numbered_items.groupBy("item_class").agg(F.count("*").alias("size"))
    item_positions = lookup(
        numbered_items, class_sizes, "item_class"
    ).withColumnRenamed("i_item_sk", "rl_item_sk")

    lines = world["return_request_line"].where(
        F.col("rl_requested_resolution") == "exchange"
    )
    lines = lookup(
        lines.select("rl_line_id", "rl_item_sk"), item_positions, "rl_item_sk"
    )
    num_candidates = zero_if_null(F.col("size") - 1)
    hash_position = bucket(F.nullifzero(num_candidates), "variant", "rl_line_id") + 1
    variant_positions = lines.withColumn(
        "place",
        F.when(hash_position < F.col("place"), hash_position).otherwise(
            hash_position + 1
        ),
    )
    return lookup(variant_positions, numbered_items, ["item_class", "place"]).select(
        "rl_line_id",
        "rl_item_sk",
        num_candidates.alias("candidates"),
        F.col("i_item_sk").alias("variant_sk"),
    )


def _requested_returns(world: World, as_of: date) -> DataFrame:
    """Select returns of complete, delivered sales, clamped so none precedes delivery or exceeds the quantity sold."""
    sales = shipped_sales(world)
    delivered_sales = with_calendar_date(
        sales.where(is_complete_sale()), world, "delivered_date"
    ).dropna(subset="delivered_date")
    returns = world.dated("returns_fact").select(
        *SALE_KEY, "d_date", "return_quantity", "reason_sk"
    )
    reason = first_true_condition(
        {name: F.col("reason_sk").isin(*keys) for name, keys in REASON_KEYS.items()},
        otherwise="other",
    )
    requested_lines = lookup(delivered_sales, returns, SALE_KEY, "inner").select(
        *SALE_KEY,
        F.greatest("d_date", "delivered_date").alias("requested_date"),
        F.least(F.greatest("return_quantity", F.lit(1)), "quantity").alias("quantity"),
        unit_price().alias("unit_price"),
        reason.alias("reason"),
    )
    customers = mode_per_group(
        sales, SALES_ORDER_KEY, {"customer_sk": F.col("customer_sk")}
    )
    return lookup(
        requested_lines.where(F.col("requested_date") <= F.lit(as_of)),
        customers,
        SALES_ORDER_KEY,
        "inner",
    )


def _derive_return_documents(lines: DataFrame) -> DataFrame:
    receipts = (
        lines.select(
            "rl_line_id", F.col("rl_item_sk").alias("item_sk"), F.inline("receipts")
        )
        .where(F.col("condition").isNotNull() & (F.col("quantity") > 0))
        .groupBy("rl_line_id", "item_sk", "condition")
        .agg(
            F.max("received_date").alias("doc_date"),
            F.sum("quantity").alias("quantity"),
        )
    )
    credited_lines = lines.where(F.col("cn_issued_date").isNotNull()).withColumn(
        "amount", return_line_value()
    )
    shipped_item = F.when(
        F.col("rl_way") == "exchange", F.col("rl_requested_variant_sk")
    ).otherwise(F.col("rl_item_sk"))
    shipment_lines = lines.withColumns(
        {"item_sk": shipped_item, "quantity": F.col("rl_quantity").cast("bigint")}
    )

    def select_documents(df: DataFrame, date_column: str, kind: str) -> DataFrame:
        return df.dropna(subset=date_column).select(
            "rl_line_id", F.col(date_column).alias("doc_date"), *DOCUMENT_COLUMNS[kind]
        )

    return union_with_label(
        "doc_kind",
        {
            "return_receipt": receipts,
            "credit_note": select_documents(
                credited_lines, "cn_issued_date", "credit_note"
            ),
            "refund_payment": select_documents(
                credited_lines, "rp_paid_date", "refund_payment"
            ),
            "replacement_shipment": select_documents(
                shipment_lines, "rs_shipped_date", "replacement_shipment"
            ),
        },
    )
