"""Test the task table shared by batch runs and streams, and source changes that override state transitions."""

from datetime import date

import pytest

from tests.support import (
    TODAY,
    append_file,
    days_ago,
    event,
    utc_timestamp,
    price,
    overwrite_first_file,
    rows,
)
from tillcraft import Refused, Workspace, World
from tillcraft.plans.decisions.care import apply_care_decisions
from tillcraft.plans.decisions.confirmations import (
    morning_release,
    morning_release_runs,
)
from tillcraft.plans.decisions.conflicts import list_transition_conflicts
from tillcraft.plans.decisions.release import release_orders
from tillcraft.plans.decisions.returns import decide_returns
from tillcraft.plans.ledger.tasks import CARE_CASE, TASKS_TABLE, list_tasks
from tillcraft.streaming.approvals import stream_approval_timeouts
from tillcraft.streaming.decisions import stream_release_on_placement

LARGE_ORDER = {"so_value": 60_000}
STATE_COLUMNS = "so_order_number", "so_state", "so_held_for"


def make_reply(
    order_number: int, replied_at: str | None, choice: str | None = "approved", **fields
) -> dict:
    return {
        "task": "release",
        "order_number": order_number,
        "replied_at": replied_at and utc_timestamp(replied_at),
        "choice": choice,
        **fields,
    }


def count_outbox_messages(world: World, role: str = "sales_manager") -> int:
    return world["outbox"].where(f"recipient = '{role}'").count()


def test_morning_release_requests_confirmation_once_and_handles_replies_and_timeouts(
    spark, make_world, target
):
    monday, wednesday, thursday = (f"2026-01-0{day} 05:00" for day in (5, 7, 8))
    source = make_world(
        sales_order=[LARGE_ORDER] * 4
        + [{**LARGE_ORDER, "so_placed_date": date(2026, 1, 7)}],
        # Order 4 passes the release checks on Monday and is held from Tuesday on, while its confirmation is open.
        sales_line=[{"sl_order_number": 4}],
        item_dim=[{"list_prices": [price("10")]}],
        inventory=[{"inv_quantity_on_hand": 1}],
        master_data=[{"kind": "outage", "parent_sk": 1, "valid_from": days_ago(-1)}],
        task_reply=[
            make_reply(1, monday, replied_by="first manager"),
            make_reply(2, wednesday, "declined"),
            make_reply(2, wednesday),
            make_reply(4, "2026-01-06 12:00", replied_by="second manager"),
            *[
                make_reply(3, replied_at)
                for replied_at in (
                    "2026-01-05 04:59",
                    "2026-01-07 05:01",
                    None,
                    thursday,
                )
            ],
            *[
                make_reply(3, "2026-01-06 12:00", choice)
                for choice in ("APPROVED", "approved ", None)
            ],
            make_reply(3, "2026-01-06 12:00", task="care"),
        ],
    )
    first_window = (utc_timestamp(monday), utc_timestamp(wednesday))
    second_window = (utc_timestamp(thursday), utc_timestamp("2026-01-12 05:00"))
    for _ in range(2):
        assert rows(morning_release_runs(spark, source, target, first_day=TODAY)) == [
            (1, *first_window, "approved", 1, "released"),
            (2, *first_window, "declined", 2, "held"),
            (2, *second_window, "open", None, "held"),
            (3, *first_window, "lapsed", None, "held"),
            (3, *second_window, "open", None, "held"),
            (4, *first_window, "approved", 4, "released"),
            (5, *second_window, "open", None, "placed"),
        ]
    workspace = Workspace(spark, source, target)
    world = workspace.world
    assert (len(workspace.steps), count_outbox_messages(world)) == (4, 7)
    releases_df = world["order_moves"].where("so_state = 'released'")
    assert rows(releases_df, "so_order_number", "approved_by") == [
        (1, "first manager"),
        (4, "second manager"),
    ]
    holds_df = world["outbox"].where("action = 'hold'")
    assert rows(holds_df, "route", "argument") == [
        (route, "Sales") for route in ("declined", "hold_sales", "lapsed")
    ]
    with pytest.raises(Refused):
        morning_release(spark, source, target, at=utc_timestamp("2026-01-07 06:00"))


def test_batch_runs_and_streams_share_confirmations(spark, make_world, target):
    source = make_world(
        sales_order=[LARGE_ORDER] * 3,
        event_feed=[event("approval_requested", 3, "2026-01-05 00:30:00+01")],
    )
    stream_approval_timeouts(spark, source, target)
    assert (
        rows(release_orders(spark, source, target, keys=[1, 3]), "route")
        == [("release_confirmed",)] * 2
    )
    append_file(
        source,
        "event_feed",
        [
            event("order_placed", order_number, "2026-01-05 10:00:00+01")
            for order_number in (1, 2)
        ],
    )
    assert stream_release_on_placement(spark, source, target).count() == 2
    assert count_outbox_messages(World.open(spark, target)) == 2

    # The stream closes the confirmation opened by the batch run and matches the request event to that same task.
    approval_events = [
        event(f"approval_{kind}", 1, "2026-01-05 11:00:00+01")
        for kind in ("requested", "answered")
    ]
    append_file(source, "event_feed", approval_events)
    outcomes = rows(
        stream_approval_timeouts(spark, source, target), "order_number", "outcome"
    )
    assert outcomes == [(1, "answered"), (2, "pending"), (3, "pending")]

    # A batch run closes the confirmations opened by both streams, but does not update an order cancelled since then.
    overwrite_first_file(
        source,
        "sales_order",
        [LARGE_ORDER, LARGE_ORDER, {**LARGE_ORDER, "so_state": "cancelled"}],
    )
    confirmations_df = morning_release(
        spark, source, target, at=utc_timestamp("2026-01-08 05:00")
    )
    assert rows(confirmations_df, "so_order_number", "outcome", "order_state") == [
        (1, "approved", "released"),
        (2, "lapsed", "held"),
        (2, "open", "held"),
        (3, "lapsed", "cancelled"),
    ]
    assert rows(
        World.open(spark, target)["outbox"].where("action = 'hold'"), "subject"
    ) == [('{"order_number":2}',)]


def test_care_case_is_opened_once_and_closed_by_reply(spark, make_world, target):
    source = make_world(
        return_request_line=[{"rl_unit_price": 600}],
        sales_order=[{"so_delivered_date": days_ago(5)}],
        sales_line=[{"sl_ext_sales_price": 10_000}],
        task_reply=[
            {
                "line_id": 1,
                "choice": "exchange",
                "replied_at": utc_timestamp("2026-01-06 09:00"),
            }
        ],
    )
    for day in (TODAY, days_ago(-1)):
        assert rows(decide_returns(spark, source, target, as_of=day), "route") == [
            ("to_customer_care",)
        ]
    assert count_outbox_messages(World.open(spark, target), "customer_care") == 1
    assert rows(list_tasks(spark, target, outcome="open"), "task", "due_at") == [
        ("care", utc_timestamp("2026-01-08"))
    ]
    world = World.open(spark, target)
    assert (
        rows(CARE_CASE.waiting(world), "subject_key")
        == rows(world[CARE_CASE.queue])
        == [(1,)]
    )
    assert len(world.parts[TASKS_TABLE]) == 1
    apply_care_decisions(spark, source, target, as_of=days_ago(-1))
    assert rows(list_tasks(spark, target), "outcome", "reply_id") == [("exchange", 1)]
    assert rows(World.open(spark, target)[CARE_CASE.queue]) == []

    overwrite_first_file(source, "return_request_line", [{"rl_state": "rejected"}])
    conflicts_df = list_transition_conflicts(spark, target, table="return_request_line")
    assert rows(conflicts_df, "set_state", "set_way", "found_state") == [
        ("awaiting_goods", "exchange", "rejected")
    ]


def test_later_source_change_overrides_transition_and_conflict_is_listed_once(
    spark, make_world, target
):
    held_for_sales = {"so_state": "held", "so_held_for": "Sales"}
    source = make_world(sales_order=[{}, {}, {}, {}, held_for_sales])
    release_orders(spark, source, target)
    assert TASKS_TABLE not in World.open(spark, target)
    held_for_ar = {**LARGE_ORDER, **held_for_sales, "so_held_for": "AR"}
    updated_orders = [
        {},
        {"so_state": "released"},
        {"so_state": "cancelled"},
        held_for_ar,
        held_for_ar,
    ]
    overwrite_first_file(source, "sales_order", updated_orders)

    states = [
        ("released", None),
        ("released", None),
        ("cancelled", None),
        ("held", "AR"),
        ("held", "AR"),
    ]
    assert rows(World.open(spark, target)["sales_order"], *STATE_COLUMNS) == [
        (n, *state) for n, state in enumerate(states, 1)
    ]
    conflict_columns = "so_order_number", "seen_state", "set_state", "found_state"
    expected = [
        (3, "placed", "released", "cancelled"),
        (4, "placed", "released", "held"),
    ]
    expected += [(5, "held", "released", "held")]
    assert rows(list_transition_conflicts(spark, target), *conflict_columns) == expected

    morning_release(spark, source, target, at=utc_timestamp("2026-01-06 05:00"))
    # Order 5 reverts to the state it was previously released from; that stale release must not be reapplied.
    overwrite_first_file(
        source, "sales_order", [*updated_orders[:4], {**LARGE_ORDER, **held_for_sales}]
    )
    release_orders(spark, source, target, as_of=days_ago(-2))
    world = World.open(spark, target)
    assert (
        rows(world["order_conflicts"], *conflict_columns)
        == rows(list_transition_conflicts(spark, target), *conflict_columns)
        == expected
    )
    assert rows(world["sales_order"], *STATE_COLUMNS)[3:] == [
        (4, "held", "AR"),
        (5, "held", "Sales"),
    ]
