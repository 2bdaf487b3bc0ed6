"""Extend the fact tables by replicating a template year, or roll back that extension.

The template is 52 full weeks, so copied rows preserve weekday and seasonality. ``base_ends`` records the last date
keys of the original facts, and ``week_ledger`` records the weeks generated after them.
"""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillcraft.errors import CheckFailed, Refused
from tillcraft.functions.hashing import bucket
from tillcraft.functions.numbers import holds
from tillcraft.operators.joins import lookup
from tillcraft.operators.stacking import union_by_name, union_with_label
from tillcraft.plans.worlds.currency import get_money_columns, round_to_price_point
from tillcraft.settings import CHANNELS
from tillcraft.sources.parts import read_parts
from tillcraft.sources.schemas import (
    FACT_DATE_COLUMN,
    FACT_KEY,
    FACT_QUANTITY_COLUMN,
    FACT_TABLES,
    SALE_KEY,
    get_date_key_columns,
)
from tillcraft.sources.scratch import materialize
from tillcraft.sources.workspace import Step, Workspace
from tillcraft.sources.world import Source, Target, World

TEMPLATE_WEEKS = 52
CYCLE_DAYS = 7 * TEMPLATE_WEEKS
ROUNDING_MODES = ("cents", "price_points")

# The last date key of the original rows, by channel. Inventory uses the key None.
BaseEnds = dict[str | None, int]


@dataclass(frozen=True)
class ExtensionPlan:
    """Parameters for one run: the template and the date keys to generate, after ``reached`` through ``last_day``."""

    template_start: int
    template_week: int
    base_ends: BaseEnds
    reached: int
    last_day: int
    jitter_bp: int
    order_stride: int
    rounding: str

    def template(self, world: World, fact: str) -> DataFrame:
        """Return the fact table's rows within the template period."""
        template_end = self.template_start + CYCLE_DAYS - 1
        return world[fact].where(
            F.col(FACT_DATE_COLUMN[fact]).between(self.template_start, template_end)
        )

    def copies(
        self,
        df: DataFrame,
        fact: str,
        origin_date_sk: Column,
        completion_date_sk: Column,
    ) -> DataFrame:
        """Generate the copies of template rows that are due in this run, each with its ``due`` date key.

        A copy is generated if its shifted ``origin_date_sk`` is after the base end, and is due on its shifted
        ``completion_date_sk``. Each copy has one due date, so any sequence of runs generates it exactly once.
        """
        base_end = _base_end_column(self.base_ends, fact)
        elapsed_days = F.greatest(
            base_end - origin_date_sk, self.reached - completion_date_sk, F.lit(0)
        )
        first_cycle = F.floor(elapsed_days / CYCLE_DAYS) + 1
        last_cycle = F.floor((self.last_day - completion_date_sk) / CYCLE_DAYS)
        exploded_df = df.where(
            base_end.isNotNull() & (first_cycle <= last_cycle)
        ).withColumn("k", F.explode(F.sequence(first_cycle, last_cycle)))

        offset_days = F.col("k") * CYCLE_DAYS
        basis_points = bucket(
            2 * self.jitter_bp + 1, "extension", *FACT_KEY[fact], "k"
        ) + (10_000 - self.jitter_bp)
        jitter_factor = basis_points.cast("decimal(5,0)") * F.lit(Decimal("0.0001"))
        updates = {
            name: F.col(name) + offset_days for name in get_date_key_columns(df.columns)
        }
        updates[FACT_QUANTITY_COLUMN[fact]] = F.round(
            F.col(FACT_QUANTITY_COLUMN[fact]) * jitter_factor
        ).cast("int")
        for field in get_money_columns(df):
            scaled = F.col(field.name) * jitter_factor
            widened_type = DecimalType(max(field.dataType.precision, 14), 2)
            updates[field.name] = (
                round_to_price_point(scaled)
                if self.rounding == "price_points"
                else scaled
            ).cast(widened_type)
        if "order_number" in df.columns:
            updates["order_number"] = (
                F.col("order_number") + F.col("k") * self.order_stride
            )
        return exploded_df.withColumns(
            {"due": completion_date_sk + offset_days, **updates}
        ).drop("k")

    def week_ledger(
        self, spark: SparkSession, copies: dict[str, DataFrame]
    ) -> DataFrame:
        """Return one row per generated week, with its template week, cycle and row count per fact table."""
        first_week, last_week = (
            (date_sk - self.template_start) // 7
            for date_sk in (self.reached + 1, self.last_day)
        )
        due_dates = union_with_label(
            "fact", {fact: df.select("due") for fact, df in copies.items()}
        )
        weeks = union_by_name(
            [
                spark.range(first_week, last_week + 1, numPartitions=1).toDF("week"),
                due_dates.withColumn(
                    "week", F.floor((F.col("due") - self.template_start) / 7)
                ),
            ]
        )
        week = F.col("week")
        return weeks.groupBy(
            (week + self.template_week).alias("target_week"),
            (week % TEMPLATE_WEEKS + self.template_week).alias("template_week"),
            F.floor(week / TEMPLATE_WEEKS).alias("k"),
        ).agg(
            *[
                F.count_if(F.col("fact") == fact).alias(f"{fact}_rows")
                for fact in copies
            ]
        )


def extend_facts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    until: date = date(2026, 10, 31),
    template_year: int = 2024,
    jitter_bp: int = 200,
    order_stride: int = 100_000_000,
    rounding: str = "cents",
) -> DataFrame:
    """Append copies of template sales, returns and inventory through the week of ``until``, and return all copies.

    Cycle k adds 364 * k days to dates and k * ``order_stride`` to order numbers; if this causes a key collision, no
    copies are published. Quantities and amounts are jittered by up to ``jitter_bp`` basis points, using the same factor
    for a sale and its return. Amounts are rounded to ``cents``, or to ``price_points`` for a currency-converted
    dataset. A return is copied once both it and its sale fall within the extension period.
    """
    if rounding not in ROUNDING_MODES or order_stride < 1:
        raise Refused(
            f"rounding must be one of {ROUNDING_MODES}, and order_stride positive"
        )
    workspace = Workspace(spark, source, target)
    template_start, template_week, last_day = _get_calendar_bounds(
        workspace.world, template_year, until
    )
    copy_options = {
        "jitter_bp": jitter_bp,
        "order_stride": order_stride,
        "rounding": rounding,
    }
    settings = {"template_year": template_year, **copy_options}
    previous_state = workspace.world.marks.get("extension") or {
        "settings": settings,
        "reached": 0,
    }
    if previous_state["settings"] != settings:
        raise Refused(
            f"the facts were extended with {previous_state['settings']}; retract that extension first"
        )

    base_ends = _get_or_record_base_ends(workspace, _infer_base_ends(workspace.world))
    high_watermark = max(
        previous_state["reached"],
        min(base_ends.values(), default=last_day),
        template_start + CYCLE_DAYS - 1,
    )
    if last_day > high_watermark:
        step = workspace.step("extend", until=until, **settings)
        plan = ExtensionPlan(
            template_start,
            template_week,
            base_ends,
            high_watermark,
            last_day,
            **copy_options,
        )
        copies = _build_fact_copies(workspace.world, plan)
        for fact, df in copies.items():
            step.append(fact, df.select(workspace.world[fact].columns))
        _require_no_key_collisions(workspace.world, step, order_stride)
        # For sales and snapshots the due date equals the row's date, so they can be counted from the written output.
        written_copies = {
            fact: step.added(fact).withColumn("due", F.col(FACT_DATE_COLUMN[fact]))
            for fact in FACT_TABLES
        }
        step.append(
            "week_ledger",
            plan.week_ledger(
                spark, {**written_copies, "returns_fact": copies["returns_fact"]}
            ),
        )
        step.mark(extension={"settings": settings, "reached": last_day})
        step.publish()
    return _union_facts(
        {fact: _get_appended_copies(workspace, fact) for fact in FACT_TABLES}
    )


def retract_extension(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    base_end: date = date(2025, 6, 30),
) -> DataFrame:
    """Delete sales and snapshots after the recorded base ends, along with those sales' returns, and clear the ledger.

    If the dataset has no base ends, ``base_end`` is recorded for every fact table. Undated sales are retained, as are
    returns of retained sales, regardless of return date. Returns removed and retained row counts per fact and channel.
    """
    workspace = Workspace(spark, source, target)
    if "base_ends" not in workspace.world and not _calendar_contains(
        workspace.world, base_end
    ):
        raise Refused(f"{base_end} is not in the calendar")
    base_ends = _get_or_record_base_ends(
        workspace, _build_uniform_base_ends(workspace.world, base_end)
    )
    world = workspace.world

    def is_copy(fact: str) -> Column:
        return holds(F.col(FACT_DATE_COLUMN[fact]) > _base_end_column(base_ends, fact))

    removed_sales = world["sales_fact"].where(is_copy("sales_fact"))
    retained_returns = lookup(
        world["returns_fact"], removed_sales, SALE_KEY, "left_anti"
    )
    step = workspace.step("retract")
    step.replace("sales_fact", world["sales_fact"].where(~is_copy("sales_fact")))
    step.replace("returns_fact", retained_returns.select(world["returns_fact"].columns))
    step.replace("inventory", world["inventory"].where(~is_copy("inventory")))
    ledger_columns = (
        "target_week",
        "template_week",
        "k",
        *[f"{fact}_rows" for fact in FACT_TABLES],
    )
    step.replace(
        "week_ledger",
        spark.range(0).select([F.col("id").alias(name) for name in ledger_columns]),
    )
    step.mark(extension=None)
    step.publish()

    comparison_df = union_with_label(
        "state", {"before": _union_facts(world), "after": _union_facts(workspace.world)}
    )
    is_after = F.col("state") == "after"
    return comparison_df.groupBy("fact", "channel").agg(
        (F.count_if(~is_after) - F.count_if(is_after)).alias("rows_removed"),
        F.count_if(is_after).alias("rows_kept"),
        F.sum(F.when(is_after, F.col("quantity"))).alias("quantity_kept"),
    )


def get_copied_sales(world: World) -> DataFrame:
    """Return the sales generated by extending the dataset."""
    base_end = _base_end_column(dict(world["base_ends"].collect()), "sales_fact")
    return world.dated("sales_fact").where(F.col("sold_date_sk") > base_end)


def _build_fact_copies(world: World, plan: ExtensionPlan) -> dict[str, DataFrame]:
    sales = plan.template(world, "sales_fact")
    inventory = plan.template(world, "inventory")
    sold_date_sk = F.col("sold_date_sk")
    snapshot_date_sk = F.col("inv_date_sk")
    returns = materialize(
        lookup(
            world["returns_fact"],
            sales.select(*SALE_KEY, sold_date_sk),
            SALE_KEY,
            "inner",
        )
    )
    return {
        "sales_fact": plan.copies(sales, "sales_fact", sold_date_sk, sold_date_sk),
        "returns_fact": plan.copies(
            returns,
            "returns_fact",
            sold_date_sk,
            F.greatest(sold_date_sk, "returned_date_sk"),
        ),
        "inventory": plan.copies(
            inventory, "inventory", snapshot_date_sk, snapshot_date_sk
        ),
    }


def _require_no_key_collisions(world: World, step: Step, order_stride: int) -> None:
    """Raise ``CheckFailed`` if a copied sale's key collides with another sale or a pre-existing return."""
    existing_keys = union_by_name(
        world[fact].select(*SALE_KEY) for fact in ("sales_fact", "returns_fact")
    )
    min_order_number, max_order_number = existing_keys.agg(
        F.min("order_number"), F.max("order_number")
    ).first()
    if min_order_number is None or max_order_number - min_order_number < order_stride:
        return
    new_keys = step.added("sales_fact").select(*SALE_KEY, F.lit(True).alias("is_copy"))
    grouped_by_key = union_by_name(
        [
            existing_keys.where(
                F.col("order_number") >= min_order_number + order_stride
            ),
            new_keys,
        ]
    ).groupBy(*SALE_KEY)
    if (
        collision_count := grouped_by_key.agg(
            (F.bool_or("is_copy") & (F.count("*") > 1)).alias("taken")
        )
        .where("taken")
        .count()
    ):
        raise CheckFailed(
            f"{collision_count} keys of copied sales are taken; choose an order_stride above all order numbers"
        )


def _get_calendar_bounds(
    world: World, template_year: int, until: date
) -> tuple[int, int, int]:
    """Return the template's first date key and week, and the last date key of the week containing ``until``."""
    weeks = (
        world["date_dim"]
        .groupBy("d_week_seq")
        .agg(
            F.min("d_date_sk").alias("first_day"),
            F.max("d_date_sk").alias("last_day"),
            (F.count_if(F.col("d_year") == template_year) == 7).alias("in_template"),
            F.bool_or(F.col("d_date") == F.lit(until)).alias("is_last"),
        )
    )
    weeks = sorted(weeks.where("in_template OR is_last").collect())
    template_weeks = [week for week in weeks if week.in_template]
    end_weeks = [week for week in weeks if week.is_last]
    if not end_weeks:
        raise Refused(f"{until} is not in the calendar")
    if len(template_weeks) < TEMPLATE_WEEKS:
        raise Refused(
            f"{template_year} has only {len(template_weeks)} whole weeks in the calendar"
        )
    return (
        template_weeks[0].first_day,
        template_weeks[0].d_week_seq,
        end_weeks[0].last_day,
    )


def _calendar_contains(world: World, day: date) -> bool:
    return not world["date_dim"].where(F.col("d_date") == F.lit(day)).isEmpty()


def _infer_base_ends(world: World) -> DataFrame:
    dated_facts = union_by_name([world.dated("sales_fact"), world.dated("inventory")])
    return dated_facts.groupBy("channel").agg(F.max("d_date_sk").alias("base_end"))


def _build_uniform_base_ends(world: World, end_date: date) -> DataFrame:
    channel = F.explode(F.lit([*CHANNELS, None])).alias("channel")
    return (
        world["date_dim"]
        .where(F.col("d_date") == F.lit(end_date))
        .select(channel, F.col("d_date_sk").alias("base_end"))
    )


def _get_or_record_base_ends(
    workspace: Workspace, default_base_ends: DataFrame
) -> BaseEnds:
    """Return the dataset's base ends, first publishing ``default_base_ends`` if none are recorded."""
    if "base_ends" not in workspace.world:
        step = workspace.step("base_ends")
        step.replace("base_ends", default_base_ends)
        step.publish()
    return dict(workspace.world["base_ends"].collect())


def _base_end_column(base_ends: BaseEnds, fact: str) -> Column:
    if fact == "inventory":
        return F.lit(base_ends.get(None)).cast("bigint")
    by_channel = [
        F.when(F.col("channel") == channel, base_ends.get(channel))
        for channel in CHANNELS
    ]
    return F.coalesce(*by_channel).cast("bigint")


def _get_appended_copies(workspace: Workspace, fact: str) -> DataFrame:
    """Return the copies this workspace has appended to a fact table and not retracted."""
    active_steps = takewhile(
        lambda record: record.name != "retract", reversed(workspace.steps)
    )
    parts = [
        part
        for record in active_steps
        if record.name == "extend"
        for part in record.appended[fact]
    ]
    return (
        read_parts(workspace.spark, parts) if parts else workspace.world[fact].limit(0)
    )


def _union_facts(facts: World | dict[str, DataFrame]) -> DataFrame:
    """Union the three fact tables under a common schema."""
    key_columns = (*SALE_KEY, "warehouse_sk")
    sales = facts["sales_fact"].select(
        *key_columns, "sold_date_sk", "quantity", "ext_sales_price"
    )
    returns = facts["returns_fact"].select(
        *key_columns, "returned_date_sk", "return_quantity", "return_amt"
    )
    inventory = facts["inventory"].select(
        "inv_item_sk", "inv_warehouse_sk", "inv_date_sk", "inv_quantity_on_hand"
    )
    return union_with_label(
        "fact",
        {
            "sale": sales.toDF(*key_columns, "date_sk", "quantity", "amount"),
            "return": returns.toDF(*key_columns, "date_sk", "quantity", "amount"),
            "stock": inventory.toDF("item_sk", "warehouse_sk", "date_sk", "quantity"),
        },
    )
