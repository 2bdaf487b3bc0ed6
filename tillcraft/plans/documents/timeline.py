"""Build an event timeline from open orders and returns for the streaming jobs to replay."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.dates import local_to_timestamp, format_with_offset
from tillcraft.functions.events import key_field
from tillcraft.functions.hashing import bucket
from tillcraft.operators.ordering import with_global_row_number
from tillcraft.operators.stacking import union_by_name
from tillcraft.plans.model.terms import is_pending
from tillcraft.settings import BUSINESS_ZONE
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World

# Event source -> (event kind, local start hour, local end hour).
EVENT_SOURCES = {
    "order": ("order_placed", 8, 18),
    "line": ("line_received", 9, 17),
    "receipt": ("receipt_posted", 10, 16),
    "credit_note": ("settlement_posted", 11, 17),
    "payment": ("settlement_posted", 11, 17),
    "shipment": ("settlement_posted", 11, 17),
}
SETTLEMENT_DATE_COLUMNS = {
    "credit_note": "cn_issued_date",
    "payment": "rp_paid_date",
    "shipment": "rs_shipped_date",
}


def build_event_timeline(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    zone: str = BUSINESS_ZONE,
    feed_id: int = 1
) -> DataFrame:
    """Publish and return ``event_timeline``, numbered in time order, and export it as CSV in the event feed's schema.

    Documents only have dates, so each event is assigned a deterministic minute within business hours in ``zone``.
    """
    workspace = Workspace(spark, source, target)
    step = workspace.step("event_timeline", zone=zone, feed_id=feed_id)
    events = _with_event_timestamps(_dated_events(workspace.world), zone)
    events = with_global_row_number(
        events, ["event_at", "kind", "event_key", "source"], "seq"
    )
    timeline = events.withColumn(
        "payload", F.format_string('{"%s": %d}', key_field(), "event_key")
    )
    local_time = format_with_offset("event_at", zone).alias("event_at")
    feed = timeline.select(
        F.lit(feed_id).alias("feed_id"), "seq", "kind", local_time, "payload"
    )
    step.replace("event_timeline", timeline)
    step.export("event_timeline", feed, ["seq"])
    step.publish()
    return workspace.world["event_timeline"]


def _dated_events(world: World) -> DataFrame:
    def event_struct(source: str, dates: Column) -> Column:
        return F.struct(F.lit(source).alias("source"), dates.alias("days"))

    state = F.col("rl_state")
    in_progress_events = F.array(
        event_struct("receipt", F.array_distinct("receipts.received_date")),
        *[
            event_struct(source, F.array(date_col))
            for source, date_col in SETTLEMENT_DATE_COLUMNS.items()
        ],
    )
    line_events = F.when(
        state == "received", F.array(event_struct("line", F.array("rr_requested_date")))
    ).when(
        state.isin("awaiting_goods", "goods_received", "settling"), in_progress_events
    )
    lines = world["return_request_line"].select("rl_line_id", F.inline(line_events))
    lines = lines.select("source", "rl_line_id", F.explode("days"))
    orders = (
        world["sales_order"]
        .where(is_pending())
        .select(F.lit("order"), "so_order_number", "so_placed_date")
    )
    return union_by_name(
        df.toDF("source", "event_key", "event_date") for df in (orders, lines)
    ).dropna(subset="event_date")


def _with_event_timestamps(events: DataFrame, zone: str) -> DataFrame:
    def source_field(index: int) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("source") == name, spec[index])
                for name, spec in EVENT_SOURCES.items()
            ]
        )

    kind, start_hour, end_hour = map(source_field, range(3))
    minute = start_hour * 60 + bucket(
        (end_hour - start_hour) * 60,
        "event_minute",
        "source",
        "event_key",
        "event_date",
    )
    return events.withColumns(
        {"kind": kind, "event_at": local_to_timestamp("event_date", minute * 60, zone)}
    )
