"""End-to-end tests for the order and return processes."""

from datetime import date

import pytest

from tests.support import (
    append_file,
    days_ago,
    event,
    utc_timestamp,
    obligation,
    price,
    receipt,
    rows,
    has_same_rows,
)
from tillcraft import Workspace, World
from tillcraft.plans.ledger.entries import obligations, verdicts
from tillcraft.streaming.order_process import order_process_end_to_end
from tillcraft.streaming.return_process import return_process_end_to_end


def assert_incremental_matches_full_run(spark, process, source, tmp_path, batches):
    """Assert that running a process after each batch matches one full run; return the incremental result and World."""
    for batch in batches:
        append_file(
            source,
            "event_feed",
            [
                event(kind, key, f"{event_time}:00+01")
                for kind, key, event_time in batch
            ],
        )
        result = process(spark, source, tmp_path / "batches")
    assert has_same_rows(result, process(spark, source, tmp_path / "once"))
    incremental_world, full_world = (
        World.open(spark, tmp_path / name) for name in ("batches", "once")
    )
    assert has_same_rows(
        verdicts(incremental_world).drop("written_at"), verdicts(full_world)
    )
    assert has_same_rows(incremental_world["outbox"], full_world["outbox"])
    return result, incremental_world


def test_return_process_is_independent_of_batch_boundaries(spark, make_world, tmp_path):
    request_defaults = {"rr_requested_date": date(2025, 12, 1)}
    lines = [
        {"receipts": [receipt(1)], "cn_credit_note_id": 1, "rp_payment_id": 1},
        {},
        {"rl_reason": "damaged", "rl_unit_price": 5, "cn_credit_note_id": 2},
        {"rl_unit_price": 600},
        {"rr_requested_date": date(2026, 3, 1)},
    ]
    source = make_world(
        return_request_line=[
            {**request_defaults, "rl_request_number": n, **line}
            for n, line in enumerate(lines)
        ],
        sales_order=[{"so_delivered_date": date(2025, 11, 30)}],
        sales_line=[{"sl_ext_sales_price": 10_000}],
        task_reply=[
            {
                "line_id": 4,
                "choice": "replacement_no_return",
                "replied_at": utc_timestamp("2025-12-22 09:00"),
            }
        ],
    )
    batches = [
        [
            ("line_received", 1, "2025-12-01 10:00"),
            ("receipt_posted", 1, "2025-12-01 11:00"),
        ],
        [("order_placed", 1, "2025-12-20 10:00")],
        [("order_placed", 1, "2026-01-05 10:00")],
    ]
    result, world = assert_incremental_matches_full_run(
        spark, return_process_end_to_end, source, tmp_path, batches
    )

    expected_states = ["closed", "not_returned", "settling", "settling", "received"]
    assert rows(result, "rl_line_id", "state") == list(
        enumerate(expected_states, start=1)
    )
    verdict_dfs = [world[table] for table in world.parts if table.endswith("_verdicts")]
    verdict_rows = [
        row for df in verdict_dfs for row in rows(df, "rl_line_id", "day", "route")
    ]
    assert sorted(
        (line, f"{day:%m-%d}", route) for line, day, route in verdict_rows
    ) == [
        (1, "12-01", "complete"),
        (1, "12-01", "refund_after_return"),
        (1, "12-02", "closed"),
        (1, "12-02", "credit_note_issued"),
        (2, "01-01", "expired"),
        (2, "12-02", "refund_after_return"),
        (2, "12-16", "remind"),
        (3, "12-02", "credit_note_issued"),
        (3, "12-02", "refund_no_return"),
        (3, "12-10", "money_overdue"),
        (4, "12-02", "to_customer_care"),
        (4, "12-22", "replacement_no_return"),
        (4, "12-31", "goods_overdue"),
    ]
    inbound = obligations(world).where("kind = 'inbound'")
    assert rows(inbound, "subject", "state") == [
        ('{"line_id":1}', "fulfilled"),
        ('{"line_id":2}', "cancelled"),
    ]


def test_batch_reads_new_source_rows_and_writes_only_changes(spark, make_world, target):
    awaiting_line = {"rl_state": "awaiting_goods", "rl_way": "exchange"}
    source = make_world(
        return_request_line=[awaiting_line] * 200,
        run_ledger=[
            obligation(n, "inbound", written_at=utc_timestamp("2026-01-04"))
            for n in range(1, 201)
        ],
        event_feed=[event("order_placed", 1, "2026-01-05 10:00:00+01")],
    )
    return_process_end_to_end(spark, source, target)
    append_file(
        source,
        "return_request_line",
        [{**awaiting_line, "rl_line_id": 999, "receipts": [receipt(1)]}],
    )
    append_file(source, "run_ledger", [obligation(999, "inbound", entry_id=999)])
    append_file(
        source, "event_feed", [event("receipt_posted", 999, "2026-01-05 11:00:00+01")]
    )
    changed_df = return_process_end_to_end(spark, source, target).where(
        "state <> first_state"
    )
    assert rows(changed_df, "rl_line_id", "state", "live_obligations") == [
        (999, "goods_received", 1)
    ]
    last_step = Workspace(spark, source, target).steps[-1]
    assert not last_step.replaced and max(map(last_step.rows, last_step.appended)) == 3


@pytest.fixture
def open_orders(make_world):
    """Order 1 is small, 2 to 6 need confirmation, and 7 ships from a warehouse with an outage through 6 January."""
    large = {"so_value": 60_000}
    on_monday = {"so_placed_date": days_ago(0)}
    replies = [(5, "2026-01-06 08:00", "declined"), (6, "2026-01-06 12:00", "approved")]
    return make_world(
        sales_order=[
            {**on_monday, **order}
            for order in ({}, large, large, large, large, large, {})
        ],
        sales_line=[{"sl_order_number": 7}],
        item_dim=[{"list_prices": [price("10")]}],
        inventory=[{"inv_quantity_on_hand": 1}],
        master_data=[
            {
                "kind": "outage",
                "parent_sk": 1,
                "valid_from": days_ago(9),
                "valid_to": days_ago(-1),
            }
        ],
        task_reply=[
            {
                "task": "release",
                "order_number": order,
                "replied_at": utc_timestamp(replied_at),
                "choice": choice,
            }
            for order, replied_at, choice in replies
        ],
    )


def test_order_process_is_independent_of_batch_boundaries(spark, open_orders, tmp_path):
    batches = [
        [
            ("approval_answered", 3, "2025-03-03 10:00"),
            *[("order_placed", n, "2026-01-05 10:00") for n in range(1, 8)],
        ],
        [
            ("approval_answered", 2, "2026-01-06 09:00"),
            ("approval_answered", 5, "2026-01-06 09:00"),
        ],
        [
            ("approval_answered", 4, "2026-01-07 10:01"),
            ("order_placed", 3, "2026-02-05 10:00"),
        ],
    ]
    result, world = assert_incremental_matches_full_run(
        spark, order_process_end_to_end, open_orders, tmp_path, batches
    )

    # Order 3's reply predates the approval request, order 4's misses the deadline, and order 5 is declined.
    held_orders = {3, 4, 5}
    expected = [
        (n, "held", "Sales") if n in held_orders else (n, "released", None)
        for n in range(1, 8)
    ]
    assert rows(result, "so_order_number", "state", "held_for") == expected
    assert (
        rows(world["outbox"].where("recipient = 'sales_manager'"), "due")
        == [(date(2026, 1, 7),)] * 5
    )
    lapsed = world["release_approval_verdicts"].where("route = 'lapsed'")
    assert rows(lapsed, "as_of") == [(utc_timestamp("2026-01-07 09:00"),)] * 2
    retried = world["release_order_verdicts"].where("so_order_number = 7")
    assert rows(retried, "day", "route") == [
        (date(2026, 1, 5), "hold_sales"),
        (date(2026, 1, 7), "release"),
    ]
    assert has_same_rows(
        world["order_transitions"],
        World.open(spark, tmp_path / "once")["order_transitions"],
    )


def test_held_order_is_released_the_day_after_stock_arrives(spark, make_world, target):
    source = make_world(
        sales_order=[{}], sales_line=[{}], item_dim=[{"list_prices": [price("10")]}]
    )

    def run_daily_batch(day):
        append_file(
            source, "event_feed", [event("line_received", 1, f"{day} 10:00:00+01")]
        )
        return rows(
            order_process_end_to_end(spark, source, target), "state", "held_for"
        )

    assert run_daily_batch("2026-01-05") == [("held", "Sales")]
    append_file(source, "inventory", [{"inv_quantity_on_hand": 1}])
    assert run_daily_batch("2026-01-06") == [("released", None)]
