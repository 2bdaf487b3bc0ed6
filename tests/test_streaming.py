import os
import random
import shutil
import time
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    append_file,
    assert_matches_sql,
    date_key,
    event,
    utc_timestamp,
    receipt,
    rows,
)
from tillcraft import Workspace, World
from tillcraft.plans.model.stock import POSITION_TABLE, resolve_stock_table, with_stock
from tillcraft.sources.workspace import Step
from tillcraft.streaming.approvals import stream_approval_timeouts
from tillcraft.streaming.decisions import (
    stream_decide_on_request,
    stream_follow_up_on_documents,
    stream_release_on_placement,
)
from tillcraft.streaming.events import read_events, stream_ingest_events
from tillcraft.streaming.lifecycle import stream_return_lifecycle
from tillcraft.streaming.runner import TriggerConfig
from tillcraft.streaming.stock import stream_stock_position

STREAM_SOURCE_TABLES = {
    stream_ingest_events: "event_feed",
    stream_release_on_placement: "event_feed",
    stream_decide_on_request: "event_feed",
    stream_follow_up_on_documents: "event_feed",
    stream_return_lifecycle: "event_feed",
    stream_approval_timeouts: "event_feed",
    stream_stock_position: "inventory",
}


@pytest.mark.parametrize("published", [False, True])
def test_ingestion_is_exactly_once_on_crash_before_or_after_publish(
    spark, make_world, target, monkeypatch, published
):
    # The second event has a deliberately malformed timestamp.
    first_batch = [
        event("order_placed", 1, "2026-01-01 00:30:00+01"),
        event("order_placed", 2, "soon"),
    ]
    second_batch = [
        event("order_placed", 1, "2025-12-31 23:30:00+00"),
        event("line_received", 1, "2025-12-31 22:00:00+00"),
    ]
    source = make_world(event_feed=first_batch)
    append_file(source, "event_feed", second_batch)
    original_publish = Step.publish

    def failing_publish(step):
        if published:
            original_publish(step)
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(Step, "publish", failing_publish)
        stream_ingest_events(
            spark, source, target, pace=TriggerConfig(files_per_batch=1)
        )
    events_df = stream_ingest_events(
        spark, source, target, pace=TriggerConfig(files_per_batch=1)
    )

    placed_at = utc_timestamp("2025-12-31 23:30")
    received_at = utc_timestamp("2025-12-31 22:00")
    assert rows(events_df) == [
        ("line_received", 1, received_at),
        ("order_placed", 1, placed_at),
    ]
    assert len(Workspace(spark, source, target).steps) == 2
    assert rows(
        World.open(spark, target)["event_quarantine"], "event_at", "reason"
    ) == [("soon", "bad_time")]
    assert rows(read_events(spark, target, day=date(2026, 1, 1)), "kind") == [
        ("order_placed",)
    ]
    assert rows(
        read_events(spark, target, start=received_at, end=received_at), "kind"
    ) == [("line_received",)]


def test_ingestion_is_exactly_once_after_checkpoint_loss(
    spark, make_world, target, tmp_path
):
    source = make_world(event_feed=[event("order_placed", 1, "2026-01-02 10:00:00+01")])
    stream_ingest_events(spark, source, target)
    restored_target = shutil.copytree(
        target, tmp_path / "restored", ignore=shutil.ignore_patterns("_checkpoints")
    )
    append_file(
        source, "event_feed", [event("order_placed", 2, "2026-01-02 10:00:00+01")]
    )
    assert rows(stream_ingest_events(spark, source, restored_target), "event_key") == [
        (1,),
        (2,),
    ]


def test_running_stream_sees_rows_appended_to_static_tables(
    spark, make_world, target, monkeypatch
):
    source = make_world(
        event_feed=[event("line_received", 1, "2026-01-02 10:00:00+01")],
        return_request_line=[{}],
    )
    append_file(
        source, "event_feed", [event("line_received", 2, "2026-01-02 11:00:00+01")]
    )
    os.utime(
        Path(source, "event_feed.parquet", "0000.parquet"), (time.time() - 60,) * 2
    )
    original_publish = Step.publish
    new_lines = [{"rl_line_id": 2}]

    def publish_and_append_lines(step):
        original_publish(step)
        append_file(source, "return_request_line", new_lines)
        new_lines.clear()

    monkeypatch.setattr(Step, "publish", publish_and_append_lines)
    states_df = stream_return_lifecycle(
        spark, source, target, pace=TriggerConfig(files_per_batch=1)
    )
    assert rows(states_df, "rl_line_id") == [(1,), (2,)]


def test_micro_batch_writes_state_only_for_affected_lines(spark, make_world, target):
    events = [event("line_received", n, "2026-01-02 10:00:00+01") for n in range(1, 51)]
    source = make_world(
        event_feed=events[1:], return_request_line=[{"rl_way": "exchange"}] * 50
    )
    stream_return_lifecycle(spark, source, target)
    append_file(source, "event_feed", events[:1])
    assert stream_return_lifecycle(spark, source, target).count() == 50
    assert [
        step.rows("return_state_history")
        for step in Workspace(spark, source, target).steps
    ] == [49, 1]


def test_stream_without_input_files_returns_empty_result(spark, make_world, tmp_path):
    (tmp_path / "inbox").mkdir()
    assert stream_return_lifecycle(
        spark, make_world(), pace=TriggerConfig(csv_folder=str(tmp_path / "inbox"))
    ).isEmpty()


def test_return_times_out_on_event_time_and_late_receipt_corrects_state(
    spark, make_world, target
):
    last_day = date(2025, 10, 31)
    line = {
        "rl_way": "exchange",
        "receipts": [receipt(1, day=last_day)],
        "rs_shipped_date": last_day,
    }
    source = make_world(return_request_line=[line])
    start = "2025-10-01 10:00:00"
    deadline = "2025-10-31 10:00:00"

    def process_events(*events):
        append_file(
            source,
            "event_feed",
            [event(kind, 1, f"{event_time}+00") for kind, event_time in events],
        )
        return rows(
            stream_return_lifecycle(spark, source, target), "state", "changed_at"
        )

    early_receipt = ("receipt_posted", "2025-10-30 10:00:00")
    initial_states = process_events(
        ("line_received", start), early_receipt, ("settlement_posted", deadline)
    )
    assert initial_states == [("awaiting_goods", utc_timestamp(start))]
    assert process_events(("order_placed", "2025-10-31 10:00:01")) == [
        ("not_returned", utc_timestamp(deadline))
    ]
    assert process_events(("receipt_posted", deadline)) == [
        ("closed", utc_timestamp(deadline))
    ]


def test_confirmation_expires_after_two_business_days_unless_answered(
    spark, make_world, target
):
    source = make_world()
    # Requested on Friday at noon; daylight saving time ends before the deadline on Tuesday at noon.
    requested_at = "2025-10-24 12:00:00+02"
    deadline = "2025-10-28 12:00:00+01"

    def process_events(*events):
        append_file(
            source,
            "event_feed",
            [event(kind, 1, event_time) for kind, event_time in events],
        )
        outcomes = rows(
            stream_approval_timeouts(spark, source, target), "due_at", "outcome"
        )
        return outcomes, rows(World.open(spark, target)["outbox"], "action", "argument")

    due_at = utc_timestamp("2025-10-28 11:00")
    assert process_events(
        ("approval_requested", requested_at), ("approval_requested", deadline)
    ) == ([(due_at, "pending")], [])
    assert process_events(("order_placed", "2025-10-28 12:00:01+01")) == (
        [(due_at, "hold")],
        [("hold", "Sales")],
    )
    assert process_events(("approval_requested", deadline)) == (
        [(due_at, "hold")],
        [("hold", "Sales")],
    )
    expected_outbox = [("hold", "Sales"), ("withdraw_hold", "Sales")]
    assert process_events(("approval_answered", deadline)) == (
        [(due_at, "answered")],
        expected_outbox,
    )


def test_long_approval_request_sequences_match_sequential_processing(spark, make_world):
    rng = random.Random(8)

    def random_event_time(start):
        return (
            f"{start + timedelta(hours=12 * rng.randrange(120)):%Y-%m-%d %H:%M:%S}+01"
        )

    events = [
        event(
            "approval_answered" if rng.random() < answer_rate else "approval_requested",
            order_number,
            random_event_time(start),
        )
        for order_number, answer_rate in enumerate((0, 0.03, 0.3, 0.7))
        for start in (datetime(2025, 11, 15), datetime(2029, 11, 15))
        for _ in range(80)
    ]
    source = make_world(event_feed=events)
    assert_matches_sql(
        stream_approval_timeouts(spark, source), "stream_approval_timeouts", source
    )


def test_unexpected_events_are_counted(spark, make_world, target):
    event_time = "2026-01-02 10:00:00+01"
    events = [
        event("receipt_posted", 1, event_time),
        event("receipt_posted", 9, event_time),
        event("settlement_posted", 1, event_time),
    ]
    source = make_world(
        event_feed=events, return_request_line=[{"rl_state": "settling"}]
    )
    assert stream_follow_up_on_documents(spark, source, target).isEmpty()
    assert rows(World.open(spark, target)["unexpected_events"]) == [
        ("receipt_posted", date(2026, 1, 2), 2)
    ]


def test_stock_lookup_uses_position_table_until_inventory_is_replaced(
    spark, make_world, target
):
    source = make_world(inventory=[{"inv_quantity_on_hand": 3}])
    append_file(
        source,
        "inventory",
        [{"inv_quantity_on_hand": 9, "inv_date_sk": date_key("2024-01-02")}],
    )
    stream_stock_position(spark, source, target, pace=TriggerConfig(files_per_batch=1))
    workspace = Workspace(spark, source, target)
    keys_df = spark.sql("SELECT 1L AS item, 1L AS warehouse")
    assert resolve_stock_table(workspace.world) == POSITION_TABLE
    assert rows(with_stock(keys_df, workspace.world, "item", "warehouse", "stock")) == [
        (1, 1, 3)
    ]
    step = workspace.step("rewrite")
    step.replace("inventory", workspace.world["inventory"])
    step.publish()
    assert resolve_stock_table(workspace.world) == "inventory"


def test_small_snapshot_batch_writes_only_affected_keys(spark, make_world, target):
    source = make_world(
        inventory=[
            {"inv_item_sk": item_sk, "inv_quantity_on_hand": 3} for item_sk in range(50)
        ]
    )
    stream_stock_position(spark, source, target)
    append_file(
        source,
        "inventory",
        [{"inv_quantity_on_hand": 9, "inv_date_sk": date_key("2026-01-06")}],
    )
    assert rows(
        stream_stock_position(spark, source, target).groupBy("on_hand").count()
    ) == [(3, 49), (9, 1)]
    assert [
        step.rows(POSITION_TABLE) for step in Workspace(spark, source, target).steps
    ] == [50, 1]


def test_stock_lookup_overlays_csv_snapshots_on_inventory(
    spark, make_world, tmp_path, target
):
    source = make_world(
        inventory=[
            {"inv_quantity_on_hand": 3},
            {"inv_item_sk": 2, "inv_quantity_on_hand": 4},
        ]
    )
    (tmp_path / "inbox").mkdir()
    header = "inv_date_sk,inv_item_sk,inv_warehouse_sk,inv_quantity_on_hand"
    (tmp_path / "inbox" / "a.csv").write_text(
        f"{header}\n{date_key('2026-01-06')},1,1,9\n"
    )
    stream_stock_position(
        spark, source, target, pace=TriggerConfig(csv_folder=str(tmp_path / "inbox"))
    )
    keys_df = spark.sql("SELECT explode(array(1L, 2L)) AS item, 1L AS warehouse")
    assert rows(
        with_stock(keys_df, World.open(spark, target), "item", "warehouse", "stock")
    ) == [(1, 1, 9), (2, 1, 4)]
