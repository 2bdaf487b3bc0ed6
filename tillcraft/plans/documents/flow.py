"""Trace document flow and lineage. Documents are keyed by kind and ID; equal IDs of different kinds are unrelated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.numbers import money_sum
from tillcraft.operators.graphs import transitive_closure
from tillcraft.operators.stacking import union_by_name, union_with_label
from tillcraft.sources.world import Source, World


def document_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct edges from orders to requests, requests to their documents, and credit notes to refunds."""
    edges = _document_edges(World.open(spark, source)).select("source.*", "target.*")
    return edges.toDF("pred_kind", "pred_id", "succ_kind", "succ_id").distinct()


def document_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document paired with each of its ancestors, with the shortest path length between them."""
    ancestor_pairs = transitive_closure(
        _document_edges(World.open(spark, source))
    ).select("source.*", "target.*", "hops")
    return ancestor_pairs.toDF(
        "ancestor_kind", "ancestor_id", "doc_kind", "doc_id", "hops"
    )


def document_period_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate invoices and refunds by their own quarter and the quarter of the preceding order or credit note."""
    world = World.open(spark, source)
    invoices = (
        world["sales_order"]
        .dropna(subset="inv_invoice_id")
        .select("so_placed_date", "inv_issued", "inv_amount")
    )
    refunds = world["return_request_line"].dropna(
        subset=["cn_credit_note_id", "rp_payment_id"]
    )
    flows = {
        "invoice": invoices,
        "refund": refunds.select("cn_issued_date", "rp_paid_date", "rp_amount"),
    }
    return (
        union_with_label(
            "flow",
            {name: df.toDF("earlier", "later", "amount") for name, df in flows.items()},
        )
        .withColumns(
            {
                "from_quarter": F.trunc("earlier", "quarter"),
                "to_quarter": F.trunc("later", "quarter"),
            }
        )
        .groupBy("flow", "from_quarter", "to_quarter")
        .agg(F.count("*").alias("documents"), money_sum("amount").alias("amount"))
    )


def _document_edges(world: World) -> DataFrame:
    """Return ``source`` to ``target`` document edges, repeated for each return line that links them."""
    lines = world["return_request_line"]
    request = _document_struct("return_request", "rl_request_number")
    credit_note = _document_struct("credit_note", "cn_credit_note_id")
    pairs = [
        (_document_struct("order", "rr_order_number"), request),
        (request, credit_note),
        (request, _document_struct("replacement_shipment", "rs_shipment_id")),
        (credit_note, _document_struct("refund_payment", "rp_payment_id")),
    ]
    line_edges = lines.select(
        F.inline(
            F.array(
                *[
                    F.struct(src.alias("source"), dst.alias("target"))
                    for src, dst in pairs
                ]
            )
        )
    )
    receipts = lines.withColumn("receipt_id", F.explode("receipts.receipt_id"))
    receipts = receipts.select(
        request.alias("source"),
        _document_struct("return_receipt", "receipt_id").alias("target"),
    )
    return union_by_name([line_edges, receipts]).where(
        "source.id IS NOT NULL AND target.id IS NOT NULL"
    )


def _document_struct(kind: str, id_column: str) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.col(id_column).alias("id"))
