"""Modify a deterministic sample of one warehouse's data in given weeks to simulate an outage in reports and alerts.

Sampling depends only on the key's hash, so rows with the same key are sampled together and reruns are idempotent.
Week ranges are inclusive (first, last) pairs, where week 1 contains 1 January.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.errors import CheckFailed
from tillcraft.functions.hashing import in_sample
from tillcraft.functions.numbers import holds
from tillcraft.operators.rewriting import rewrite
from tillcraft.operators.stacking import union_with_label
from tillcraft.plans.model.terms import week_number
from tillcraft.settings import LATE_DELIVERY_REASON, REPORT_YEAR
from tillcraft.sources.schemas import SALE_KEY
from tillcraft.sources.scratch import materialize
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World


@dataclass(frozen=True)
class SliceSpec:
    """A warehouse's snapshots or marketplace lines in a week range, and the ``percent`` of ``key`` values to sample."""

    fact: str
    key: str
    warehouse_sk: int
    week: Column
    weeks: Sequence[int]
    percent: int

    def in_weeks(self) -> Column:
        """Whether a calendar date falls within the slice's week range."""
        return self.week.between(*self.weeks)

    def contains(self) -> Column:
        """Whether a fact row, joined to the calendar, belongs to the slice."""
        if self.fact == "inventory":
            return self.in_weeks() & (F.col("inv_warehouse_sk") == self.warehouse_sk)
        return (
            self.in_weeks()
            & (F.col("warehouse_sk") == self.warehouse_sk)
            & (F.col("channel") == "marketplace")
        )

    def parameters(self) -> dict:
        """Return the slice parameters to record in the step log."""
        return {
            name: getattr(self, name)
            for name in ("fact", "key", "warehouse_sk", "weeks", "percent")
        }

    def chooses(self) -> Column:
        """Whether the row's key is in the sample."""
        return in_sample(self.percent, self.fact, self.key)

    def rows(self, world: World) -> DataFrame:
        """Return all rows in the slice, sampled or not."""
        return world.during(self.fact, self.in_weeks()).where(self.contains())


def overwrite_sampled_slices(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    warehouse_sk: int = 5,
    year: int = REPORT_YEAR,
    stock_weeks: Sequence[int] = (31, 47),
    item_percent: int = 70,
    return_weeks: Sequence[int] = (33, 49),
    order_percent: int = 40,
) -> DataFrame:
    """For one warehouse, zero the stock of sampled items and set the return reason of sampled orders to late delivery.

    Returns, per key in both slices, the counts of total rows, rows that differed from the new value and rows changed.
    """
    workspace = Workspace(spark, source, target)
    week = week_number(workspace.world, year)
    stock = SliceSpec(
        "inventory", "inv_item_sk", warehouse_sk, week, stock_weeks, item_percent
    )
    returns = SliceSpec(
        "returns_fact", "order_number", warehouse_sk, week, return_weeks, order_percent
    )
    overwrites = {
        "stock": (stock, "inv_quantity_on_hand", 0),
        "reason": (returns, "reason_sk", LATE_DELIVERY_REASON),
    }

    before, observations = workspace.world, {}
    step = workspace.step(
        "overwrite_slices",
        year=year,
        stock=stock.parameters(),
        reason=returns.parameters(),
    )
    for name, (spec, column, value) in overwrites.items():
        overwritten = F.when(spec.contains() & spec.chooses(), value).otherwise(
            F.col(column)
        )
        df, observations[name] = rewrite(
            before.dated(spec.fact, "left"), {column: overwritten}
        )
        step.replace(spec.fact, df.select(before[spec.fact].columns))
    step.flush()
    step.publish(
        changed_rows={
            name: observation.get for name, observation in observations.items()
        }
    )
    summaries = {
        name: _summarize_overwrite(before, workspace.world, *overwrite)
        for name, overwrite in overwrites.items()
    }
    return union_with_label("target", summaries)


def delete_orders_cascade(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    warehouse_sk: int = 5,
    year: int = REPORT_YEAR,
    weeks: Sequence[int] = (32, 48),
    order_percent: int = 60,
) -> DataFrame:
    """Delete a sample of a warehouse's marketplace orders in a week range, cascading to the deleted lines' returns.

    Order lines outside the slice are kept. Nothing is published if a return would be orphaned. Returns each order in
    the slice with its original sale and return row counts and the total number of rows remaining.
    """
    workspace = Workspace(spark, source, target)
    before, key = workspace.world, list(SALE_KEY)
    spec = SliceSpec(
        "sales_fact",
        "order_number",
        warehouse_sk,
        week_number(before, year),
        weeks,
        order_percent,
    )
    line_keys = materialize(spec.rows(before).select(*key))

    step = workspace.step("delete_orders", year=year, **spec.parameters())
    sales = before.dated("sales_fact", "left").where(
        ~holds(spec.contains() & spec.chooses())
    )
    returns = before["returns_fact"].join(
        line_keys.where(spec.chooses()), key, "left_anti"
    )
    step.replace("sales_fact", sales.select(before["sales_fact"].columns))
    step.replace("returns_fact", returns.select(before["returns_fact"].columns))

    after = step.world
    state_dfs = {
        "sold": line_keys,
        "returned": before["returns_fact"].join(line_keys, key, "left_semi"),
        "still_sold": spec.rows(after),
        "still_returned": after["returns_fact"].join(line_keys, key, "left_semi"),
    }
    labeled = union_with_label(
        "place", {name: df.select(*key) for name, df in state_dfs.items()}
    )
    counts = materialize(
        labeled.groupBy(key).agg(
            *[F.count_if(F.col("place") == name).alias(name) for name in state_dfs]
        )
    )
    totals = counts.selectExpr(
        "count_if(still_sold < sold) AS deleted_sales",
        "count_if(still_returned < returned) AS deleted_returns",
        "count_if(still_returned > still_sold) AS orphaned_returns",
    ).first()
    if totals.orphaned_returns:
        raise CheckFailed(f"{totals.orphaned_returns} returns would lose their sale")
    step.publish(**totals.asDict())

    return counts.groupBy("order_number").agg(
        F.sum("sold").alias("sale_rows"),
        F.sum("returned").alias("return_rows"),
        spec.chooses().alias("deleted"),
        F.sum(F.col("still_sold") + F.col("still_returned")).alias("rows_left"),
    )


def _summarize_overwrite(
    before: World, after: World, spec: SliceSpec, column: str, value: int
) -> DataFrame:
    """Compare a slice before and after an overwrite, counting total, differing and changed rows per key."""
    df = union_with_label(
        "state", {"before": spec.rows(before), "after": spec.rows(after)}
    )
    is_before = F.col("state") == "before"
    differs = ~F.col(column).eqNullSafe(value)
    summary = df.groupBy(spec.key).agg(
        F.count_if(is_before).alias("slice_rows"),
        F.count_if(is_before & differs).alias("differing_rows"),
        spec.chooses().alias("chosen"),
        (F.count_if(is_before & differs) - F.count_if(~is_before & differs)).alias(
            "rows_changed"
        ),
    )
    return summary.withColumnRenamed(spec.key, "sample_key")
