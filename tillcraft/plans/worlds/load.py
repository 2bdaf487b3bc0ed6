"""Incrementally load the fact tables from each channel's CSV exports."""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcraft.errors import Refused
from tillcraft.functions.numbers import money_sum
from tillcraft.operators.joins import lookup
from tillcraft.operators.stacking import (
    first_true_condition,
    union_by_name,
    union_with_label,
)
from tillcraft.sources.background import BackgroundJobs
from tillcraft.sources.csv_files import read_csv
from tillcraft.sources.manifests import NewFiles, list_files
from tillcraft.sources.schemas import (
    FACT_AMOUNT_COLUMN,
    FACT_DATE_COLUMN,
    FACT_KEY,
    FACT_QUANTITY_COLUMN,
    FACT_TABLES,
    PERIOD_COLUMN,
    SCHEMAS,
    get_date_key_columns,
)
from tillcraft.sources.scratch import materialize
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World

MANIFEST_TABLE = "loaded_files"


@dataclass(frozen=True)
class ExportSpec:
    """A CSV export of one fact and channel. Headers are the fact's columns except ``channel``, with ``prefix``."""

    fact: str
    channel: str | None = None
    prefix: str = ""


EXPORTS = {
    "store_sales": ExportSpec("sales_fact", "store", "ss_"),
    "web_sales": ExportSpec("sales_fact", "web", "ws_"),
    "marketplace_sales": ExportSpec("sales_fact", "marketplace", "ms_"),
    "store_returns": ExportSpec("returns_fact", "store", "sr_"),
    "web_returns": ExportSpec("returns_fact", "web", "wr_"),
    "marketplace_returns": ExportSpec("returns_fact", "marketplace", "mr_"),
    "inventory": ExportSpec("inventory"),
}


def load_exports(
    spark: SparkSession, source: Source, target: Target = None, *, exports: str
) -> DataFrame:
    """Load new CSV files under ``exports`` into the target, validating them against the dimensions of ``source``.

    Each fact is published partitioned by year, including undated rows, and registered as the view ``loaded_<fact>``.
    Rows that are malformed or reference an unknown item or date go to ``<fact>_quarantine`` with a matching status.
    The ``loaded_files`` manifest tracks ingested files by path, so no file is loaded twice.
    Returns the cumulative row count, quantity and amount per fact, channel and status.
    """
    workspace = Workspace(spark, source, target)
    folders = {
        name: f"{exports}/{name}"
        for name in EXPORTS
        if workspace.files.exists(f"{exports}/{name}")
    }
    if folders:
        listing = union_with_label(
            "export",
            {name: list_files(spark, [folder]) for name, folder in folders.items()},
        )
        if (new_files := NewFiles.find(workspace.world, MANIFEST_TABLE, listing)).count:
            _load_new_files(workspace, folders, new_files)

    world = workspace.world
    loaded_facts = [fact for fact in FACT_TABLES if f"{fact}_quarantine" in world]
    if not loaded_facts:
        raise Refused(
            f"no CSV files in any of the folders {list(EXPORTS)} below {exports}"
        )
    world.create_views(loaded_facts, prefix="loaded_")
    return union_with_label(
        "source", {fact: _summarize_fact(world, fact) for fact in loaded_facts}
    )


def _load_new_files(
    workspace: Workspace, folders: dict[str, str], new_files: NewFiles
) -> None:
    world = workspace.world
    step = workspace.step("load", files=new_files.count)
    step.append(MANIFEST_TABLE, new_files.files)
    dfs_by_fact = defaultdict(list)
    for (name,) in new_files.files.select("export").distinct().collect():
        dfs_by_fact[EXPORTS[name].fact].append(
            _read_export(world, EXPORTS[name], folders[name], new_files)
        )
    # Parsing and validation are expensive, so materialize once for both the valid and the quarantined rows.
    jobs = BackgroundJobs(workspace.spark)
    classified = {
        fact: _classify_rows(union_by_name(dfs), fact, world)
        for fact, dfs in dfs_by_fact.items()
    }
    futures = {
        fact: jobs.start(partial(materialize, df)) for fact, df in classified.items()
    }
    jobs.wait()
    for fact, future in futures.items():
        df, is_valid = future.result(), F.col("status") == "loaded"
        # The initial load replaces any table of the same name inherited from the source world.
        write = step.append if f"{fact}_quarantine" in world else step.replace
        write(
            fact,
            df.where(is_valid)
            .drop("status", "raw_line")
            .hint("rebalance", PERIOD_COLUMN),
            PERIOD_COLUMN,
        )
        write(f"{fact}_quarantine", df.where(~is_valid).drop(PERIOD_COLUMN))
    step.publish()


def _read_export(
    world: World, export: ExportSpec, folder: str, new_files: NewFiles
) -> DataFrame:
    """Read an export's new files using the fact's column names, capturing malformed records in ``raw_line``."""
    fact_schema = StructType.fromDDL(SCHEMAS[export.fact])
    fields = [field for field in fact_schema if field.name != "channel"]
    csv_schema = ", ".join(
        f"{export.prefix}{field.name} {field.dataType.simpleString()}"
        for field in fields
    )
    names = [field.name for field in fields]
    df = new_files.rows_in(
        read_csv(world.spark, [folder], csv_schema, unreadable="raw_line")
    ).toDF(*names, "raw_line")
    return df.withColumn("channel", F.lit(export.channel)).select(
        *fact_schema.names, "raw_line"
    )


def _classify_rows(df: DataFrame, fact: str, world: World) -> DataFrame:
    """Add the validation ``status`` and the year partition column."""
    columns = df.columns
    item_key = next(name for name in columns if name.endswith("item_sk"))
    df = lookup(
        df,
        world["item_dim"].select(
            F.col("i_item_sk").alias(item_key), F.lit(True).alias("known")
        ),
        item_key,
    )
    has_unknown_date = F.lit(False)
    for date_key in get_date_key_columns(columns):
        df = df.join(
            world.calendar.select("d_date_sk", "d_year").toDF(
                date_key, f"{date_key}_year"
            ),
            date_key,
            "left",
        )
        has_unknown_date |= (
            F.col(date_key).isNotNull() & F.col(f"{date_key}_year").isNull()
        )
    has_null_key = F.array_contains(F.array(*map(F.isnull, FACT_KEY[fact])), True)
    quarantine_rules = {
        "unreadable": F.col("raw_line").isNotNull() | has_null_key,
        "unknown_item": F.col("known").isNull(),
        "unknown_date": has_unknown_date,
    }
    status = first_true_condition(quarantine_rules, otherwise="loaded")
    return df.select(
        *columns,
        status.alias("status"),
        F.col(f"{FACT_DATE_COLUMN[fact]}_year").alias(PERIOD_COLUMN),
    )


def _summarize_fact(world: World, fact: str) -> DataFrame:
    df = union_by_name(
        [world[fact].withColumn("status", F.lit("loaded")), world[f"{fact}_quarantine"]]
    )
    channel = (
        F.col("channel") if "channel" in df.columns else F.lit(None).cast("string")
    )
    return df.groupBy(channel.alias("channel"), "status").agg(
        F.count("*").alias("row_count"),
        F.sum(FACT_QUANTITY_COLUMN[fact]).alias("quantity"),
        money_sum(FACT_AMOUNT_COLUMN.get(fact, F.lit(None))).alias("amount"),
    )
