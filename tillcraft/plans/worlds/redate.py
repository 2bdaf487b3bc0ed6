"""Shift a world's dates forward."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcraft.errors import Refused
from tillcraft.operators.rewriting import rewrite
from tillcraft.operators.stacking import union_with_label
from tillcraft.sources.schemas import FACT_TABLES, SALE_KEY, get_date_key_columns
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World

DEFAULT_YEARS = 23


def redate_world(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    years: int = DEFAULT_YEARS,
) -> DataFrame:
    """Shift fact dates, master data validity periods and customer birth years forward by whole years.

    Rejects a world that has already been shifted. Returns the new date keys of every sale and return.
    """
    workspace = Workspace(spark, source, target)
    redate(workspace, years)
    sales = workspace.world["sales_fact"]
    returns = workspace.world["returns_fact"]
    return union_with_label(
        "fact",
        {
            "sale": sales.select(
                *SALE_KEY, F.col("sold_date_sk").alias("date_sk"), "delivered_date_sk"
            ),
            "return": returns.select(
                *SALE_KEY, F.col("returned_date_sk").alias("date_sk")
            ),
        },
    )


def redate(workspace: Workspace, years: int) -> None:
    """Run the date shift step and record the number of changed rows per table and column.

    29 February maps to the 28th in non-leap years. A key is unchanged if it or its new date is not in the calendar.
    """
    if not (step := workspace.once("redate", years=years)):
        return
    world = workspace.world
    if "years_shifted" in world.marks:
        raise Refused(
            f"the world has already been moved by {world.marks['years_shifted']} years"
        )

    shifted_validity = {
        name: F.add_months(name, 12 * years) for name in ("valid_from", "valid_to")
    }
    key_map = _build_date_key_map(world, years)
    tables = {
        **{fact: _shift_date_keys(world[fact], key_map) for fact in FACT_TABLES},
        "master_data": rewrite(world["master_data"], shifted_validity),
        "customer_dim": rewrite(
            world["customer_dim"], {"c_birth_year": F.col("c_birth_year") + years}
        ),
    }
    for name, (df, _) in tables.items():
        step.replace(name, df.select(world[name].columns))
    step.mark(years_shifted=years)
    step.flush()
    step.publish(
        changed_rows={
            name: observation.get for name, (_, observation) in tables.items()
        }
    )


def _build_date_key_map(world: World, years: int) -> DataFrame:
    """Map old date keys to new ones, with at most one row per calendar day."""
    old = world["date_dim"].select(
        F.col("d_date_sk").alias("old"),
        F.add_months("d_date", 12 * years).alias("d_date"),
    )
    return world.broadcast_if_small(
        old.join(world.calendar, "d_date").select("old", "d_date_sk"), "date_dim"
    )


def _shift_date_keys(
    fact_df: DataFrame, key_map: DataFrame
) -> tuple[DataFrame, Observation]:
    date_keys = get_date_key_columns(fact_df.columns)
    for key in date_keys:
        fact_df = fact_df.join(key_map.toDF(key, f"new_{key}"), key, "left")
    return rewrite(fact_df, {key: F.coalesce(f"new_{key}", key) for key in date_keys})
