"""Rolling-window detection of the largest revenue shortfall against prior years, per channel and warehouse."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcraft.errors import Refused
from tillcraft.functions.numbers import TOTAL_TYPE, zero_if_null, percent_change
from tillcraft.operators.ranking import top_per_group
from tillcraft.settings import BUSINESS_DATE
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World

SERIES_KEY = ("channel", "warehouse_sk")
MONITORED_WEEKS = 52
BASELINE_YEARS = 4

_MEAN_TYPE = "decimal(24,4)"


def find_revenue_slumps(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = BUSINESS_DATE,
    weeks: int = 17,
) -> DataFrame:
    """Find the ``weeks`` consecutive weeks furthest below baseline for each channel and each of its warehouses.

    Monitors the 52 weeks ending with the week of ``as_of``. A week's baseline is the mean revenue of the same week in
    the previous four years, counting weeks without sales as 0. Ties go to the earliest window, and series with no
    shortfall are omitted. Publishes ``revenue_slumps`` and the underlying weekly figures in ``revenue_weeks``.
    """
    if not 1 <= weeks <= MONITORED_WEEKS:
        raise Refused(f"a stretch has from 1 to {MONITORED_WEEKS} weeks")
    workspace = Workspace(spark, source, target)
    step = workspace.step("revenue_slumps", as_of=as_of, weeks=weeks)
    step.replace("revenue_weeks", weekly_revenue(workspace.world, as_of))

    rolling_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("week").rowsBetween(0, weeks - 1)
    )
    rolling_totals = step.world["revenue_weeks"].select(
        *SERIES_KEY,
        "week",
        F.count("*").over(rolling_window).alias("length"),
        F.min("first_day").over(rolling_window).alias("first_day"),
        F.max("last_day").over(rolling_window).alias("last_day"),
        F.sum("revenue").over(rolling_window).cast(TOTAL_TYPE).alias("revenue"),
        F.sum("baseline").over(rolling_window).cast(_MEAN_TYPE).alias("baseline"),
    )
    shortfalls = rolling_totals.withColumn(
        "shortfall", (F.col("baseline") - F.col("revenue")).cast(_MEAN_TYPE)
    )
    shortfalls = shortfalls.where((F.col("length") == weeks) & (F.col("shortfall") > 0))
    slumps = top_per_group(
        shortfalls, SERIES_KEY, [F.desc("shortfall"), "week"], 1
    ).drop("week", "length", "position")
    step.replace(
        "revenue_slumps",
        slumps.withColumn(
            "change_pct", percent_change(F.col("revenue"), F.col("baseline"))
        ),
    )
    step.publish()
    return workspace.world["revenue_slumps"]


def weekly_revenue(world: World, as_of: date) -> DataFrame:
    """Return one row per series and monitored ``week``, with its date range, ``revenue`` and ``baseline``."""
    week = F.col("d_week_seq")
    if (
        as_of_row := world["date_dim"]
        .where(F.col("d_date") == F.lit(as_of))
        .select(week)
        .first()
    ) is None:
        raise Refused(f"the calendar does not have {as_of}")
    last_week = as_of_row[0]
    first_week = as_of_row[0] - MONITORED_WEEKS + 1
    sales = world.during(
        "sales_fact",
        week.between(first_week - BASELINE_YEARS * MONITORED_WEEKS, last_week),
    )
    totals = sales.groupBy(*SERIES_KEY, week).agg(
        F.sum("ext_sales_price").alias("amount")
    )

    rollup_keys = F.explode(F.array_distinct(F.array("warehouse_sk", F.lit(None))))
    totals = (
        totals.withColumn("warehouse_sk", rollup_keys)
        .groupBy(*SERIES_KEY, week)
        .agg(F.sum("amount").alias("amount"))
    )
    amounts_by_week = F.map_from_entries(
        F.collect_list(F.struct(week, F.col("amount").cast(TOTAL_TYPE)))
    )
    series = totals.groupBy(*SERIES_KEY).agg(amounts_by_week.alias("amounts"))
    series_weeks = series.withColumn(
        "week", F.explode(F.sequence(F.lit(first_week), F.lit(last_week)))
    )
    week_keys = [
        F.col("week") - year_offset * MONITORED_WEEKS
        for year_offset in range(BASELINE_YEARS + 1)
    ]
    current_revenue, *prior_revenues = (
        zero_if_null(F.col("amounts")[week_key]) for week_key in week_keys
    )

    week_bounds = world["date_dim"].groupBy(week.alias("week"))
    week_bounds = week_bounds.agg(
        F.min("d_date").alias("first_day"), F.max("d_date").alias("last_day")
    )
    baseline = (sum(prior_revenues) * F.lit(Decimal(1) / BASELINE_YEARS)).cast(
        _MEAN_TYPE
    )
    return series_weeks.join(
        world.broadcast_if_small(week_bounds, "date_dim"), "week", "left"
    ).select(
        *SERIES_KEY,
        "week",
        "first_day",
        "last_day",
        current_revenue.alias("revenue"),
        baseline.alias("baseline"),
    )
