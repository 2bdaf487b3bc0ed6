"""Data quality checks for the order system's event feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.events import validation_errors, parse_event_fields
from tillcraft.operators.joins import lookup
from tillcraft.operators.stacking import explode_true_conditions, union_with_label
from tillcraft.sources.world import Source, World


def check_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Check the feeds for duplicates, sequence gaps, out-of-order timestamps, malformed rows and unknown keys.

    Returns one row per feed, sequence number and problem. Each event is also emitted under the next sequence number,
    so a single aggregation can compare consecutive events without sorting an entire feed in one task.
    """
    world = World.open(spark, source)
    keys_by_field = {
        "order_number": world["sales_order"].select(
            F.col("so_order_number").alias("event_key")
        ),
        "line_id": world["return_request_line"].select(
            F.col("rl_line_id").alias("event_key")
        ),
    }
    known_keys = union_with_label("key_field", keys_by_field).withColumn(
        "known", F.lit(True)
    )
    events = lookup(
        world["event_feed"].withColumns(parse_event_fields()),
        known_keys,
        ["key_field", "event_key"],
    )
    row_checks = {
        **validation_errors(),
        "unknown_key": F.col("event_key").isNotNull() & F.col("known").isNull(),
    }

    is_current = F.col("ahead") == 0
    checks = {
        "repeated": F.count_if(is_current) > 1,
        "gap": F.bool_and(is_current & (F.col("seq") != 1)),
        "backwards": F.min(F.when(is_current, F.col("event_time")))
        < F.max(F.when(~is_current, F.col("event_time"))),
        **{
            name: F.bool_or(is_current & condition)
            for name, condition in row_checks.items()
        },
    }
    check_results = (
        events.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy("feed_id", F.try_add("seq", "ahead").alias("number"))
        .agg(*[condition.alias(name) for name, condition in checks.items()])
    )
    problem = explode_true_conditions({name: F.col(name) for name in checks})
    return check_results.select(
        "feed_id", F.col("number").alias("seq"), problem.alias("problem")
    )
