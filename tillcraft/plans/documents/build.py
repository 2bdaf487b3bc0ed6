"""Derive all order system tables from the fact tables in one restartable run."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.numbers import money_sum
from tillcraft.operators.stacking import summarize_frames
from tillcraft.plans.documents.customers import home_warehouses
from tillcraft.plans.documents.invoices import PAYMENT_TERM_DAYS, invoices_for
from tillcraft.plans.documents.orders import (
    DOCUMENT_KEY,
    build_order_headers,
    order_lines,
)
from tillcraft.plans.documents.prices import PRICE_YEAR, price_list
from tillcraft.plans.documents.returns import build_request_tables
from tillcraft.plans.quality.fingerprints import fingerprints
from tillcraft.plans.quality.foreign_keys import (
    CUSTOMER_PARENT,
    ForeignKey,
    ParentKey,
    require_no_orphans,
)
from tillcraft.settings import BUSINESS_DATE
from tillcraft.sources.background import BackgroundJobs
from tillcraft.sources.parts import BucketedTable
from tillcraft.sources.workspace import Step, Workspace
from tillcraft.sources.world import Source, Target, World

Derivation = Callable[[World], dict[str, DataFrame | BucketedTable]]

_ORDER_PARENT = ParentKey("orders", DOCUMENT_KEY)
_SOLD_ITEM_PARENT = ParentKey("order_lines", ("channel", "item_sk"), repeats=True)
DOCUMENT_FOREIGN_KEYS = (
    ForeignKey("order_lines", "document_number", _ORDER_PARENT, DOCUMENT_KEY),
    ForeignKey("invoices", "document_number", _ORDER_PARENT, DOCUMENT_KEY),
    ForeignKey("price_list", "item_sk", _SOLD_ITEM_PARENT, _SOLD_ITEM_PARENT.columns),
    ForeignKey("customer_centers", "c_customer_sk", CUSTOMER_PARENT),
    ForeignKey(
        "return_lines",
        "request_number",
        ParentKey("return_requests", ("request_number",)),
    ),
)

# SQL expressions for the amount and date used to summarize each step's table.
SUMMARY_EXPRESSIONS = {
    "orders": ("order_value", "placed_date"),
    "order_lines": ("quantity * unit_price", "sold_date"),
    "price_list": ("price", "valid_from"),
    "invoices": ("amount", "due"),
    "customer_centers": ("NULL", "NULL"),
    "return_lines": ("quantity * unit_price", "requested_date"),
}
DOCUMENT_TABLES = (*SUMMARY_EXPRESSIONS, "return_requests")


def build_document_world(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = BUSINESS_DATE,
    price_year: int = PRICE_YEAR,
) -> DataFrame:
    """Derive orders, lines, list prices, invoices, home warehouses and return requests from the fact tables.

    Steps run in a staging directory, so a restarted job resumes at the first unfinished step. After foreign key
    validation, the tables are published to the target together and their fingerprints are recorded in the step log.
    A run for another date is rejected until the target is reset. Returns each step's row count, amount and latest date.
    """
    workspace = Workspace(spark, source, target)
    if step := workspace.once("document_world", as_of=as_of, price_year=price_year):
        staged_world = build_documents(workspace.staging(), as_of, price_year)
        fingerprint_rows = fingerprints(
            {table: staged_world[table] for table in DOCUMENT_TABLES}
        ).collect()
        step.adopt(staged_world, DOCUMENT_TABLES)
        step.publish(
            fingerprints={row.table_name: row.fingerprint for row in fingerprint_rows}
        )
    return _summarize_documents(workspace.world)


def build_documents(staging: Workspace, as_of: date, price_year: int) -> World:
    """Derive the ``DOCUMENT_TABLES`` in a staging workspace and validate their foreign keys."""
    phases: list[dict[str, Derivation]] = [
        {"orders": lambda world: {"orders": build_order_headers(world, as_of)}},
        {"order_lines": lambda world: {"order_lines": order_lines(world)}},
        {
            "price_list": lambda world: {
                "price_list": price_list(world["order_lines"], price_year)
            },
            "invoices": lambda world: {
                "invoices": invoices_for(
                    world["orders"], DOCUMENT_KEY, 1, PAYMENT_TERM_DAYS
                )
            },
            "customer_centers": lambda world: {
                "customer_centers": _derive_customer_centers(world)
            },
            "return_lines": lambda world: build_request_tables(world, as_of),
        },
    ]
    staged_world = run_derivations(staging, phases, as_of=as_of, price_year=price_year)
    require_no_orphans(staged_world, DOCUMENT_FOREIGN_KEYS)
    return staged_world


def run_derivations(
    workspace: Workspace, phases: Sequence[Mapping[str, Derivation]], **parameters: Any
) -> World:
    """Run the unfinished steps. Steps in a phase are independent, so they run concurrently but are logged in order."""
    for phase in phases:
        jobs = BackgroundJobs(workspace.spark)
        steps = {name: workspace.once(name, **parameters) for name in phase}
        try:
            for future in [
                jobs.start(partial(_write, step, phase[name]))
                for name, step in steps.items()
                if step
            ]:
                future.result().publish()
        finally:
            jobs.wait()
    return workspace.world


def _write(step: Step, derive: Derivation) -> Step:
    for table, rows in derive(step.world).items():
        step.replace(table, rows)
    step.flush()
    return step


def _derive_customer_centers(world: World) -> DataFrame:
    return home_warehouses(world["order_lines"]).join(
        world["customer_dim"], "c_customer_sk", "left_semi"
    )


def _summarize_documents(world: World) -> DataFrame:
    dfs_by_step = {
        table: world[table].selectExpr(
            f"{amount_expr} AS amount", f"{date_expr} AS day"
        )
        for table, (amount_expr, date_expr) in SUMMARY_EXPRESSIONS.items()
    }
    return summarize_frames(
        "step",
        dfs_by_step,
        money_sum("amount").alias("amount"),
        F.max("day").alias("last_date"),
    )
