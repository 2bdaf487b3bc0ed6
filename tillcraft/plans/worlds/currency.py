"""Convert a dataset's monetary columns to another currency."""

from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from tillcraft.errors import Refused
from tillcraft.operators.stacking import union_with_label
from tillcraft.sources.schemas import SALE_KEY
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target

DEFAULT_RATE = Decimal(23)
CONVERTED_TABLES = ("sales_fact", "returns_fact", "item_dim")


def localize_currency(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    rate: Decimal = DEFAULT_RATE,
) -> DataFrame:
    """Convert fact table amounts and current item prices. Raises ``Refused`` if the dataset is already converted.

    Returns the converted amount and net profit or loss of every sale and return.
    """
    workspace = Workspace(spark, source, target)
    convert_currency(workspace, rate)
    amounts_by_fact = {
        "sale": workspace.world["sales_fact"].select(
            *SALE_KEY, "ext_sales_price", "net_profit"
        ),
        "return": workspace.world["returns_fact"].select(
            *SALE_KEY, "return_amt", "net_loss"
        ),
    }
    return union_with_label(
        "fact",
        {
            fact: df.toDF(*SALE_KEY, "amount", "net")
            for fact, df in amounts_by_fact.items()
        },
    )


def convert_currency(workspace: Workspace, rate: Decimal) -> None:
    """Run the conversion step and record the rate in the ``currency_rate`` mark, which derived datasets inherit."""
    if rate <= 0:
        raise Refused(f"a currency rate must be positive, not {rate}")
    if not (step := workspace.once("currency", rate=Decimal(rate))):
        return
    if "currency_rate" in workspace.world.marks:
        raise Refused(
            f"the world has already been converted at {workspace.world.marks['currency_rate']}"
        )
    for table in CONVERTED_TABLES:
        step.replace(table, convert_money_columns(workspace.world[table], rate))
    step.mark(currency_rate=Decimal(rate))
    step.publish()


def convert_money_columns(df: DataFrame, rate: Decimal) -> DataFrame:
    """Multiply amounts by ``rate`` and round to price points. Widen precision by the rate's digits to avoid overflow."""
    converted_columns = {}
    for field in get_money_columns(df):
        widened_type = DecimalType(
            field.dataType.precision + len(str(ceil(rate))), field.dataType.scale
        )
        converted_columns[field.name] = round_to_price_point(
            F.col(field.name) * F.lit(Decimal(rate))
        ).cast(widened_type)
    return df.withColumns(converted_columns)


def get_money_columns(df: DataFrame) -> list[StructField]:
    """Return the decimal fields of the DataFrame's schema."""
    return [field for field in df.schema if isinstance(field.dataType, DecimalType)]


def round_to_price_point(amount: Column) -> Column:
    """Round to the nearest ten to give a realistic price. Amounts below 100 in absolute value are unchanged."""
    return F.when(F.abs(amount) < 100, amount).otherwise(F.round(amount, -1))
