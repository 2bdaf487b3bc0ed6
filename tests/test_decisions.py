from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    SQL_FILES,
    TODAY,
    append_file,
    assert_matches_sql,
    date_key,
    days_ago,
    utc_timestamp,
    obligation,
    get_query_plan,
    price,
    receipt,
    rows,
    run_sql_file,
)
from tillcraft import Refused, Workspace, World
from tillcraft.functions.dates import utc_midnight
from tillcraft.plans.decisions import focus
from tillcraft.plans.decisions.alerts import overdue_obligations, silent_deployments
from tillcraft.plans.decisions.dry_runs import (
    RECIPES,
    export_expected_routes,
    policy_impact,
    verify_routes,
)
from tillcraft.plans.decisions.inbound import monitor_inbound
from tillcraft.plans.decisions.release import hold_evidence, release_orders
from tillcraft.plans.decisions.reorder import reorder_proposals
from tillcraft.plans.decisions.returns import decide_returns
from tillcraft.plans.decisions.settlement import settle_returns
from tillcraft.plans.decisions.winback import WINBACK, winback_offers
from tillcraft.plans.ledger.entries import obligations
from tillcraft.plans.ledger.history import current_verdicts
from tillcraft.plans.model.terms import POLICIES, Policy

TOMORROW = TODAY + timedelta(days=1)
IN_FIVE_WORKING_DAYS = date(2026, 1, 12)


def line(line_id: int) -> str:
    return f'{{"line_id":{line_id}}}'


@pytest.fixture
def open_orders(make_world):
    """Create a dataset in which orders 1 to 7 each cover one release scenario.

    1. No issues.
    2. Value at the confirmation threshold.
    3. Value above the confirmation threshold.
    4. Insufficient stock.
    5. Price mismatch and overdue invoices.
    6. Warehouse outage.
    7. Customer has an invoice due today.
    """
    invoice = {
        "so_state": "released",
        "inv_status": "open",
        "inv_amount": 10,
        "inv_paid": 4,
    }
    return make_world(
        sales_order=[
            {"so_state": "held", "so_held_for": "AR"},
            {"so_value": 50_000},
            {"so_value": Decimal("50000.01")},
            {},
            {"so_customer_sk": 2},
            {"so_state": "held", "so_held_for": "AR"},
            {"so_customer_sk": 3},
            {**invoice, "so_customer_sk": 3, "inv_due": TODAY},
            *[{**invoice, "so_customer_sk": 2, "inv_due": days_ago(1)}] * 6,
        ],
        sales_line=[
            {"sl_unit_price": Decimal("10.01"), "sl_quantity": 5},
            {"sl_order_number": 4, "sl_quantity": 6},
            {"sl_order_number": 5, "sl_unit_price": Decimal("10.02")},
            {"sl_order_number": 6, "sl_warehouse_sk": 2},
        ],
        item_dim=[{"list_prices": [price("10")]}],
        inventory=[
            {"inv_warehouse_sk": warehouse, "inv_quantity_on_hand": 5}
            for warehouse in (1, 2)
        ],
        master_data=[
            {
                "kind": "outage",
                "parent_sk": 2,
                "valid_from": days_ago(n),
                "valid_to": TODAY,
            }
            for n in (0, 3)
        ],
    )


def test_release_orders_covers_all_routes_and_updates_order_states(
    spark, open_orders, target
):
    for _ in range(2):
        assert rows(release_orders(spark, open_orders, target)) == [
            (1, "release", 0, 0, 0),
            (2, "release", 0, 0, 0),
            (3, "release_confirmed", 0, 0, 0),
            (4, "hold_sales", 1, 0, 0),
            (5, "hold_ar", 0, 1, 6),
            (5, "hold_sales", 0, 1, 6),
            (6, "hold_sales", 1, 0, 0),
            (7, "release", 0, 0, 0),
        ]
    world = World.open(spark, target)
    assert rows(
        world["sales_order"].where("so_order_number < 7"),
        "so_order_number",
        "so_state",
        "so_held_for",
    ) == [
        (1, "released", None),
        (2, "released", None),
        (3, "placed", None),
        (4, "held", "Sales"),
        (5, "held", "both"),
        (6, "held", "Sales"),
    ]
    assert [
        number for (number,) in rows(world["order_transitions"], "so_order_number")
    ] == [1, 2, 4, 5, 7]
    assert ("the customer has 6 invoices past due",) in rows(
        world["release_order_verdicts"], "reason"
    )
    assert rows(world["outbox"].groupBy("action", "approver").count()) == [
        ("hold", None, 4),
        ("notify", None, 4),
        ("release", None, 3),
        ("release_confirmed", "sales_manager", 1),
    ]
    assert rows(world["outbox"].dropna(subset="approver"), "due") == [
        (date(2026, 1, 7),)
    ]
    assert rows(
        world["release_order_details"]
        .groupBy("so_order_number", "context", "total", "truncated")
        .count()
    ) == [
        (4, "shortfall", 1, False, 1),
        (5, "overdue", 6, True, 5),
        (5, "price_differences", 1, False, 1),
        (6, "shortfall", 1, False, 1),
    ]

    assert rows(
        release_orders(spark, open_orders, target, as_of=TOMORROW, keys=[1, 6]), "route"
    ) == [("release",)]
    assert rows(
        current_verdicts(spark, target).where("subject LIKE '%:6}'"), "route"
    ) == [("release",)]


def test_rejects_run_id_reused_with_different_arguments(spark, open_orders, target):
    strict_policy = replace(Policy(), confirmation_threshold=Decimal(5))
    assert rows(
        release_orders(
            spark, open_orders, target, keys=[1], policy=strict_policy, run_id=9
        ),
        "route",
    ) == [("release_confirmed",)]
    with pytest.raises(Refused):
        release_orders(spark, open_orders, target, run_id=9)


def test_policy_impact_reports_changed_routes(spark, open_orders):
    assert rows(
        policy_impact(
            spark,
            open_orders,
            policy=replace(POLICIES["cz"], price_tolerance=Decimal("0.02")),
        )
    ) == [
        ("release_order", '{"order_number":3}', "release_confirmed", "release"),
        ("release_order", '{"order_number":5}', "hold_ar,hold_sales", "hold_ar"),
    ]


def test_verify_routes_detects_changes_since_export(spark, open_orders, target):
    export_expected_routes(spark, open_orders, target, recipes=["release_order"])
    assert verify_routes(spark, open_orders, expected=target).isEmpty()
    append_file(
        open_orders,
        "inventory",
        [{"inv_date_sk": date_key(TODAY), "inv_quantity_on_hand": 6}],
    )
    append_file(open_orders, "sales_order", [{"so_order_number": 99}])
    assert rows(
        verify_routes(spark, open_orders, expected=target),
        "subject",
        "finding",
        "actual_routes",
    ) == [
        ('{"order_number":4}', "different", "release"),
        ('{"order_number":99}', "extra", "release"),
    ]


def test_exported_routes_cover_all_rules_and_match_reference_sql(spark, small):
    counts = {
        (recipe, route): n
        for recipe, route, n in rows(export_expected_routes(spark, small))
    }
    assert set(counts) == {
        (name, route) for name, recipe in RECIPES.items() for route in recipe.reasons
    }
    expected_counts = Counter(
        run_sql_file(SQL_FILES["decide_returns"], small)["route"].to_pylist()
    )
    assert {
        route: n for (recipe, route), n in counts.items() if recipe == "decide_return"
    } == expected_counts


def test_hold_evidence_is_idempotent_and_does_not_update_orders(
    spark, open_orders, target
):
    for _ in range(2):
        evidence_df = hold_evidence(spark, open_orders, target, keys=[5, 6], rows=1)
        assert rows(evidence_df, "so_order_number", "ref", "amount") == [
            (5, 1, 10),
            (5, 9, 6),
            (6, 1, -4),
        ]
    (step,) = Workspace(spark, open_orders, target).steps
    assert not step.replaced


def test_decide_returns_covers_all_routes_and_opens_obligations(
    spark, make_world, target
):
    damaged = {"rl_reason": "damaged"}
    exchange = {"rl_requested_resolution": "exchange", "rl_requested_variant_sk": 1}
    cases = [
        ({"rl_customer_sk": 2}, "reject_not_ours", "rejected"),
        ({"rl_item_sk": 2}, "reject_not_ours", "rejected"),
        ({"rr_order_number": 2, **damaged}, "reject_late", "rejected"),
        ({"rr_order_number": 3, "rl_customer_sk": 3}, "reject_abuse", "rejected"),
        ({"rl_request_number": 77, **damaged}, "to_customer_care", "received"),
        (
            {"rl_unit_price": Decimal("14.99"), **damaged},
            "refund_no_return",
            "settling",
        ),
        (
            {"rl_unit_price": 15, **damaged, **exchange},
            "replacement_no_return",
            "settling",
        ),
        (exchange, "exchange", "awaiting_goods"),
        (
            {"rl_quantity": 2, **damaged, **exchange},
            "refund_after_return",
            "awaiting_goods",
        ),
    ]
    source = make_world(
        return_request_line=[
            {"rl_request_number": n, **case} for n, (case, _, _) in enumerate(cases)
        ]
        + [{"rl_request_number": 77, "rl_state": "rejected", "rl_unit_price": 481}],
        sales_order=[
            {"so_delivered_date": days_ago(30)},
            {"so_delivered_date": days_ago(31)},
            {"so_delivered_date": TODAY, "so_customer_sk": 3},
        ],
        sales_line=[
            {"sl_ext_sales_price": 5000, "sl_sold_date": days_ago(365)},
            {"sl_order_number": 2},
            {
                "sl_order_number": 3,
                "sl_customer_sk": 3,
                "sl_ext_sales_price": Decimal("49.99"),
            },
            {"sl_order_number": 4, "sl_customer_sk": 3, "sl_sold_date": days_ago(366)},
        ],
        customer_dim=[{"c_center_sk": 1}],
        inventory=[{"inv_quantity_on_hand": 1}],
    )
    for _ in range(2):
        routes = rows(decide_returns(spark, source, target), "rl_line_id", "route")
        assert routes == [(n, route) for n, (_, route, _) in enumerate(cases, start=1)]

    world = World.open(spark, target)
    line_states = rows(
        world["return_request_line"], "rl_line_id", "rl_state", "rl_way"
    )[:-1]
    assert line_states == [
        (n, state, route if n > 5 else None)
        for n, (_, route, state) in enumerate(cases, start=1)
    ]
    assert rows(obligations(world), "subject", "kind", "due") == [
        (line(6), "credit_note", IN_FIVE_WORKING_DAYS),
        (line(7), "replacement", IN_FIVE_WORKING_DAYS),
        (line(8), "inbound", date(2026, 1, 19)),
        (line(9), "inbound", date(2026, 1, 19)),
    ]
    notification_counts_df = (
        world["outbox"].where("action = 'notify_customer'").groupBy("argument").count()
    )
    assert rows(notification_counts_df) == [
        ("return-instructions", 2),
        ("return-rejected", 4),
    ]


def test_monitor_inbound_completes_or_expires_lines_and_reminds_once(
    spark, make_world, target
):
    receipts = {
        1: [receipt(1), receipt(1), receipt(None)],
        2: [receipt(1)],
        3: [receipt(2, "missing")],
    }
    receipts[8] = [receipt(2, None)]
    ages = {1: 40, 2: 0, 3: -3, 4: 31, 5: 30, 6: 14, 7: 15, 8: 1}
    awaiting_goods = {
        "rl_state": "awaiting_goods",
        "rl_way": "exchange",
        "rl_quantity": 2,
    }
    ledger = [
        obligation(n, "inbound", written_at=utc_midnight(days_ago(age)))
        for n, age in ages.items()
    ]
    ledger += [
        obligation(4, "inbound"),
        obligation(9, "inbound", subject='{"line_id": 9}'),
    ]
    ledger += [
        {
            "entry_type": "verdict",
            "recipe": "monitor_inbound",
            "route": "remind",
            "subject": line(7),
        }
    ]
    lines = [{**awaiting_goods, "receipts": receipts.get(n)} for n in range(1, 10)]
    source = make_world(return_request_line=lines, run_ledger=ledger)

    assert rows(monitor_inbound(spark, source, target)) == [
        (1, "complete", 2, 0, 40),
        (2, "damaged", 1, 0, 0),
        (3, "damaged", 0, 2, 0),
        (4, "expired", 0, 0, 35),
        (5, "remind", 0, 0, 30),
    ]
    world = World.open(spark, target)
    changed_df = world["return_request_line"].where("rl_state <> 'awaiting_goods'")
    assert rows(changed_df, "rl_line_id", "rl_state") == [
        (1, "goods_received"),
        (4, "not_returned"),
    ]
    assert rows(world["obligation_changes"], "subject", "kind", "state") == [
        (line(1), "inbound", "fulfilled"),
        (line(1), "replacement", "open"),
        (line(4), "inbound", "cancelled"),
        (line(4), "inbound", "cancelled"),
    ]
    long_expiry_policy = replace(Policy(), expiry_days=60)
    next_day_df = monitor_inbound(
        spark, source, target, as_of=TOMORROW, policy=long_expiry_policy
    )
    assert rows(next_day_df.where("route = 'remind'"), "rl_line_id") == [(6,)]


def test_settle_returns_detects_documents_and_flags_overdue_obligations(
    spark, make_world, target
):
    refund_line = {"rl_state": "settling", "rl_way": "refund_no_return"}
    exchange_line = {"rl_state": "goods_received", "rl_way": "exchange"}
    source = make_world(
        return_request_line=[
            {**refund_line, "cn_credit_note_id": 5},
            {**refund_line, "cn_credit_note_id": 6, "rp_payment_id": 7},
            {**exchange_line, "rs_shipment_id": 8},
            exchange_line,
            refund_line,
        ],
        run_ledger=[
            obligation(1, "credit_note", due=date(2025, 12, 31)),
            obligation(2, "payment", due=None),
            obligation(3, "replacement", due=TOMORROW),
            obligation(4, "replacement", due=date(2026, 1, 3), state="reopened"),
            obligation(5, "credit_note", due=TODAY),
        ],
    )
    assert rows(settle_returns(spark, source, target)) == [
        (1, "credit_note_issued", 2),
        (1, "money_overdue", 2),
        (2, "closed", None),
        (2, "money_received", None),
        (3, "closed", 0),
        (3, "goods_shipped", 0),
        (4, "goods_overdue", 1),
    ]
    world = World.open(spark, target)
    assert rows(
        world["return_request_line"].where("rl_state = 'closed'"), "rl_line_id"
    ) == [(2,), (3,)]
    assert rows(
        obligations(world).where("state <> 'fulfilled'"), "subject", "kind", "due"
    ) == [
        (line(1), "payment", IN_FIVE_WORKING_DAYS),
        (line(4), "replacement", date(2026, 1, 3)),
        (line(5), "credit_note", TODAY),
    ]
    assert rows(world["outbox"].where("action = 'review'"), "argument") == [
        ("finance",),
        ("logistics",),
    ]
    assert rows(world["settle_details"], "entry_id", "route") == [
        (1, "money_overdue"),
        (4, "goods_overdue"),
    ]


def test_reorder_proposals_are_idempotent_per_run_id(spark, make_world, target):
    sales = [(1, 20, 56), (1, 5, 0), (1, 99, 57), (1, 99, -1), (2, 8, 3), (3, 8, 3)]
    source = make_world(
        sales_line=[
            {
                "sl_line_no": n,
                "sl_item_sk": item,
                "sl_quantity": units,
                "sl_sold_date": days_ago(age),
            }
            for n, (item, units, age) in enumerate(sales)
        ],
        inventory=[
            {"inv_quantity_on_hand": 2},
            {"inv_item_sk": 2, "inv_quantity_on_hand": 3},
            {
                "inv_item_sk": 3,
                "inv_quantity_on_hand": 50,
                "inv_date_sk": date_key("2025-01-07"),
            },
            {"inv_item_sk": 3},
        ],
    )
    for _ in range(2):
        proposals = rows(reorder_proposals(spark, source, target))
        assert proposals == [(1, 1, 2, Decimal("3.13"), 17, -1), (3, 1, 0, 1, 6, -2)]
    assert rows(reorder_proposals(spark, source, target, run_id=2), "proposal_id") == [
        (-4,),
        (-3,),
    ]
    handoffs = rows(World.open(spark, target)["outbox"], "action", "recipient", "due")
    assert handoffs == [("handoff", "buyer", date(2026, 1, 7))] * 4


def test_winback_offers_are_sent_once_per_lapsed_customer(spark, make_world, target):
    last_orders = {
        1: "2024-01-05",
        2: "2025-01-04",
        3: "2024-01-04",
        4: "2025-01-05",
        5: "2024-06-01",
        6: "2024-06-01",
    }
    last_mailed_at = {5: "2025-10-05", 6: "2025-10-04 23:59:59"}
    source = make_world(
        sales_order=[
            {"so_customer_sk": customer, "so_placed_date": date.fromisoformat(day)}
            for customer, last_order_date in last_orders.items()
            for day in ("2024-03-01", "2024-03-02", "2024-03-03", last_order_date)
        ],
        customer_dim=[
            {"c_customer_sk": n, "ib_lower_bound": band}
            for n, band in enumerate((9, 8, None, 9, 1, 1, 7))
        ],
        run_ledger=[
            {
                "entry_type": "mail",
                "subject": f'{{"customer_sk":{customer}}}',
                "written_at": utc_timestamp(ts),
            }
            for customer, ts in last_mailed_at.items()
        ],
    )
    offers = rows(winback_offers(spark, source, target))
    assert offers == [
        (1, 4, "premium", "2026-Q1"),
        (2, 4, "standard", "2026-Q1"),
        (6, 4, "standard", "2026-Q1"),
    ]
    assert rows(
        winback_offers(spark, source, target, as_of=TOMORROW), "c_customer_sk"
    ) == [(4,), (5,)]
    assert [
        n for (n,) in rows(World.open(spark, target)["winback_mails"], "c_customer_sk")
    ] == [1, 2, 4, 5, 6]


def test_alerts_once_for_silent_deployments_and_overdue_obligations(
    spark, make_world, target
):
    periods = {"punctual": 60, "late": 60, "never": 60, "on_events": None}
    last_runs = {"punctual": "2026-01-05 10:00:00", "late": "2026-01-05 09:59:59"}
    due_dates = [date(2026, 1, 2), date(2026, 1, 1), None]
    source = make_world(
        master_data=[
            {"kind": "deployment", "code": code, "period_minutes": n}
            for code, n in periods.items()
        ],
        run_ledger=[obligation(1, "payment", due=due) for due in due_dates]
        + [obligation(1, "payment", due=due_dates[1], entry_id=2)]
        + [
            {"entry_type": "run", "deployment": code, "written_at": utc_timestamp(ts)}
            for code, ts in last_runs.items()
        ],
    )
    for _ in range(2):
        assert rows(silent_deployments(spark, source, target), "deployment") == [
            ("late",),
            ("never",),
        ]
        assert rows(
            overdue_obligations(spark, source, target), "entry_id", "days_late"
        ) == [(2, 2)]
    assert (
        rows(World.open(spark, target)["outbox"], "action", "argument")
        == [("notify", "operations")] * 3
    )


@pytest.mark.parametrize(
    "job", [release_orders, decide_returns, monitor_inbound, settle_returns]
)
def test_pruning_large_tables_does_not_change_results(
    spark, skewed, target, monkeypatch, job
):
    monkeypatch.setattr(focus, "LARGE_TABLE_BYTES", 0)
    assert_matches_sql(job(spark, skewed, target), job.__name__, skewed)
    for table in ("sales_order", "return_request_line"):
        assert (
            World.open(spark, target)[table].count()
            == World.open(spark, skewed)[table].count()
        )


def test_skips_pruning_when_cases_exceed_broadcast_limit(spark, tiny, monkeypatch):
    monkeypatch.setattr(focus, "LARGE_TABLE_BYTES", 0)
    world = World.open(spark, tiny)
    join_keys = {"item_dim": {"i_item_sk": ["id"]}}
    assert (
        focus.prune_to_cases(world, spark.range(1, 4), join_keys)["item_dim"].count()
        == 3
    )
    monkeypatch.setattr(focus, "FEW_CASES", 2)
    assert focus.prune_to_cases(world, spark.range(1, 4), join_keys) is world


@pytest.mark.parametrize("keys", [None, [1]])
def test_only_keyed_runs_broadcast_cases(spark, make_world, target, keys):
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    plans = []

    def capture_query_plans(world, work_list, policy):
        large_df = spark.range(10**8)
        cases_df = spark.range(50_000)
        pruned_world = focus.prune_to_cases(
            world.with_tables(many=large_df), cases_df, {"many": {"id": ["id"]}}
        )
        plans.extend(
            [
                get_query_plan(pruned_world["many"]),
                get_query_plan(large_df.join(cases_df, "id")),
            ]
        )
        return WINBACK.judge(world, work_list, policy)

    original_threshold = spark.conf.get(threshold_key)
    replace(WINBACK, judge=capture_query_plans).run(
        Workspace(spark, make_world(), target), TODAY, Policy(), keys
    )
    assert ["BroadcastExchange" in plan for plan in plans] == [keys is not None] * 2
    assert spark.conf.get(threshold_key) == original_threshold


def test_full_run_does_not_reenable_disabled_broadcast_joins(spark, no_broadcasts):
    with focus.full_run(spark):
        assert "Broadcast" not in get_query_plan(
            spark.range(9).join(spark.range(3), "id")
        )
