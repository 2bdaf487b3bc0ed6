"""Recompute the date dimension's descriptive columns from its dates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.errors import Refused
from tillcraft.functions.holidays import HOLIDAY_RULES
from tillcraft.operators.rewriting import rewrite
from tillcraft.operators.stacking import union_with_label
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target

REPAIRED_COLUMNS = (
    "d_qoy",
    "d_quarter_name",
    "d_dow",
    "d_day_name",
    "d_weekend",
    "d_holiday",
    "d_working_day",
)
DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def repair_calendar(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    countries: Sequence[str] = tuple(HOLIDAY_RULES),
) -> DataFrame:
    """Publish ``date_dim_<country>`` with correct quarters, weekdays, weekends, public holidays and working days."""
    workspace = Workspace(spark, source, target)
    tables = {country: f"date_dim_{country}" for country in countries}
    repair_calendars(workspace, tables)
    calendars = union_with_label(
        "country",
        {country: workspace.world[table] for country, table in tables.items()},
    )
    return calendars.select("country", "d_date_sk", "d_date", *REPAIRED_COLUMNS)


def repair_calendars(workspace: Workspace, tables: Mapping[str, str]) -> None:
    """Write each country's repaired calendar to ``tables[country]`` and report the corrected row counts."""
    if unknown_countries := set(tables) - set(HOLIDAY_RULES):
        raise Refused(
            f"no holiday rules for {sorted(unknown_countries)}; choose from {sorted(HOLIDAY_RULES)}"
        )
    if not (step := workspace.once("calendar", tables=tables)):
        return
    world, corrected_counts = workspace.world, {}
    is_working_day = (F.col("d_weekend") == "N") & (F.col("d_holiday") == "N")
    for country, table in tables.items():
        date_dim, corrected_counts[country] = rewrite(
            world[table if table in world else "date_dim"],
            _derive_calendar_columns(country),
        )
        step.replace(table, date_dim.withColumn("d_working_day", is_working_day))
    step.flush()
    step.publish(
        corrected_rows={
            country: counts.get for country, counts in corrected_counts.items()
        }
    )


def _derive_calendar_columns(country: str) -> dict[str, Column]:
    date_col = F.col("d_date")
    return {
        "d_qoy": F.quarter(date_col),
        "d_quarter_name": F.format_string(
            "%dQ%d", F.year(date_col), F.quarter(date_col)
        ),
        "d_dow": F.dayofweek(date_col) - 1,
        "d_day_name": F.lit(DAY_NAMES)[F.weekday(date_col)],
        "d_weekend": F.when(F.weekday(date_col) >= 5, "Y").otherwise("N"),
        "d_holiday": F.when(HOLIDAY_RULES[country](date_col), "Y").otherwise("N"),
    }
