"""Tests for decisions that span multiple days and jobs, and for manual decisions."""

from datetime import date

from tests.support import (
    SQL_FILES,
    TODAY,
    append_file,
    assert_tables_equal,
    connect_duckdb,
    date_key,
    days_ago,
    utc_timestamp,
    obligation,
    price,
    rows,
    run_sql_file,
)
from tillcraft import Workspace, World
from tillcraft.plans.decisions.alerts import overdue_obligations
from tillcraft.plans.decisions.built_orders import release_built_orders
from tillcraft.plans.decisions.care import apply_care_decisions
from tillcraft.plans.decisions.daily import build_outbox, decide_day
from tillcraft.plans.decisions.inbound import monitor_inbound
from tillcraft.plans.decisions.release import release_orders
from tillcraft.plans.decisions.returns import decide_returns
from tillcraft.plans.documents.invoices import issue_invoices


def test_second_daily_run_is_incremental_and_retains_prior_state(
    spark, make_world, target
):
    awaiting_line = {"rl_state": "awaiting_goods", "rl_way": "exchange"}
    overdue_fields = {
        "written_at": utc_timestamp("2025-12-15"),
        "due": date(2025, 12, 29),
    }
    ledger = [obligation(1, "inbound", **overdue_fields)]
    source = make_world(
        sales_order=[{}], return_request_line=[awaiting_line] * 2, run_ledger=ledger
    )

    def run_day(day):
        return rows(
            decide_day(spark, source, target, day=day), "job", "subject_key", "route"
        )

    assert run_day(TODAY) == [
        ("monitor_inbound", 1, "remind"),
        ("release_orders", 1, "release"),
    ]
    append_file(source, "sales_order", [{"so_order_number": 2}])
    append_file(source, "return_request_line", [{"rl_line_id": 3}])
    append_file(
        source, "run_ledger", [obligation(2, "inbound", entry_id=2, **overdue_fields)]
    )
    for _ in range(2):
        assert run_day(days_ago(-1)) == [
            ("decide_returns", 3, "reject_not_ours"),
            ("monitor_inbound", 2, "remind"),
            ("release_orders", 2, "release"),
        ]

    workspace = Workspace(spark, source, target)
    assert len(workspace.steps) == 10 and not any(
        step.replaced for step in workspace.steps
    )
    assert rows(overdue_obligations(spark, source, target), "entry_id") == [(1,), (2,)]


def test_overdue_issued_invoice_puts_next_order_on_hold(spark, make_world, target):
    source = make_world(
        sales_order=[{"so_state": "released", "so_delivered_date": days_ago(15)}, {}]
    )
    issue_invoices(spark, source, target)
    assert rows(release_orders(spark, source, target)) == [(2, "hold_ar", 0, 0, 1)]


def test_built_orders_are_evaluated_against_derived_prices_and_invoices(
    spark, make_world, target
):
    def make_sale(
        order_number, customer_sk, sold_date, amount=10, delivered=None, **fields
    ):
        date_keys = {
            "sold_date_sk": date_key(sold_date),
            "delivered_date_sk": delivered and date_key(delivered),
        }
        return {
            "order_number": order_number,
            "customer_sk": customer_sk,
            "ext_sales_price": amount,
            **date_keys,
            **fields,
        }

    source = make_world(
        sales_fact=[
            make_sale(1, 1, "2024-05-01", delivered="2025-12-07"),
            make_sale(2, 2, "2024-05-01", delivered="2025-12-08"),
            make_sale(3, 1, "2025-12-09", 13),
            make_sale(4, 2, "2025-12-30", delivered="2026-01-06"),
            make_sale(5, 1, "2025-12-08", 13),
            make_sale(6, 3, "2025-12-30", 40, quantity=4),
            make_sale(20_000_003, 1, "2025-12-30", 60_000, channel="marketplace"),
        ],
        customer_dim=[{"c_customer_sk": 3, "agreed_prices": [price("7", item_sk=1)]}],
        inventory=[{"inv_quantity_on_hand": 3}],
    )
    for _ in range(2):
        assert rows(release_built_orders(spark, source, target)) == [
            ("marketplace", 20_000_003, "release_confirmed", 60_000, 0, 0, 0),
            ("web", 20_000_003, "release", 10, 0, 0, 0),
            ("web", 20_000_004, "hold_ar", 10, 0, 0, 1),
            ("web", 20_000_005, "hold_sales", 13, 0, 1, 0),
            ("web", 20_000_006, "hold_sales", 28, 1, 0, 0),
        ]


def test_built_orders_match_chained_reference_sql(spark, small):
    def read_sql(name):
        return SQL_FILES[name].read_text()

    documents_sql = read_sql("build_order_documents").replace(
        "order_warehouse_sk,\n", "warehouse_sk, delivered_date,\n"
    )
    connection = connect_duckdb(small)
    for statement in (
        f"""CREATE TABLE built AS SELECT *, dense_rank() OVER (ORDER BY channel, document_number) AS n
        FROM ({documents_sql})""",
        *[f"DROP VIEW {table}" for table in ("sales_line", "sales_order", "item_dim")],
        """CREATE TABLE sales_line AS SELECT n AS sl_order_number, line_no AS sl_line_no, item_sk AS sl_item_sk,
        quantity AS sl_quantity, unit_price AS sl_unit_price, warehouse_sk AS sl_warehouse_sk,
        sold_date AS sl_sold_date, channel AS sl_channel FROM built""",
        """CREATE TABLE sales_order AS SELECT DISTINCT n AS so_order_number, channel AS so_channel, document_number,
        customer_sk AS so_customer_sk, placed_date AS so_placed_date, order_value AS so_value,
        if(delivered_date <= DATE '2026-01-05', 'released', 'placed') AS so_state, delivered_date + 14 AS inv_due,
        if(delivered_date + 14 >= DATE '2025-12-22', 'open', 'paid') AS inv_status FROM built""",
        f"""CREATE TABLE item_dim AS SELECT item_sk AS i_item_sk,
        list(struct_pack(channel, valid_from, valid_to, price)) AS list_prices
        FROM ({read_sql("build_price_list")}) GROUP BY 1""",
        f"CREATE TABLE repriced AS {read_sql('reprice_recent_orders')}",
        f"""CREATE TABLE prices AS {read_sql("reprice_recent_orders").partition("SELECT so_order_number")[0]}
        SELECT so_order_number AS n, sl_line_no AS line_no, list_max(prices) AS price
        FROM priced SEMI JOIN repriced USING (so_order_number)""",
        "UPDATE sales_line SET sl_unit_price = price FROM prices WHERE n = sl_order_number AND line_no = sl_line_no",
        "UPDATE sales_order o SET so_value = new_value FROM repriced r WHERE r.so_order_number = o.so_order_number",
    ):
        connection.execute(statement)
    expected_sql = f"""SELECT so_channel AS channel, document_number, route, so_value AS order_value, n_short, n_price, n_due
        FROM ({read_sql("release_orders")}) JOIN sales_order USING (so_order_number)"""
    assert_tables_equal(
        release_built_orders(spark, small).toArrow(),
        connection.sql(expected_sql).to_arrow_table(),
    )


def test_applies_earliest_valid_care_reply(spark, make_world, target):
    replies = [
        (1, "2025-12-28 22:59", "exchange"),
        (1, "2025-12-28 23:00", "refund_after_return"),
        (1, "2025-12-28 23:00", "exchange"),
        (2, "2026-01-05 22:59", "refund_no_return"),
        (3, "2026-01-05 23:00", "replacement_no_return"),
        (3, "2026-01-02 10:00", "EXCHANGE"),
        (9, "2026-01-02 10:00", "exchange"),
    ]
    replies = [
        {"line_id": line_id, "replied_at": utc_timestamp(ts), "choice": choice}
        for line_id, ts, choice in replies
    ]
    source = make_world(
        return_request_line=[
            {"rl_unit_price": 200, "rr_requested_date": date(2025, 12, 29)}
        ]
        * 3,
        sales_order=[{"so_delivered_date": days_ago(10)}],
        sales_line=[{"sl_ext_sales_price": 10_000}],
        customer_dim=[{}],
        task_reply=[*replies, {**replies[1], "reply_id": 2}],
    )
    task_due = date(2026, 1, 2)
    for _ in range(2):
        assert rows(apply_care_decisions(spark, source, target)) == [
            (
                1,
                "awaiting_goods",
                2,
                "refund_after_return",
                "inbound",
                date(2026, 1, 12),
                task_due,
                False,
            ),
            (
                2,
                "settling",
                4,
                "refund_no_return",
                "credit_note",
                date(2026, 1, 12),
                task_due,
                True,
            ),
            (3, "received", None, None, None, None, task_due, True),
        ]
    world = World.open(spark, target)
    assert rows(world["line_moves"], "rl_line_id", "decided_by") == [
        (1, "agent"),
        (2, "agent"),
    ]
    notifications_df = world["outbox"].where("action = 'notify_customer'")
    assert rows(notifications_df, "argument", "recipient") == [
        ("return-instructions", "customer-1@customers.example")
    ]
    expected_reasons = {
        1: "before_request",
        3: "already_decided",
        5: "after_as_of",
        6: "no_such_way",
        7: "no_open_case",
    }
    assert (
        dict(rows(world["unused_care_replies"], "reply_id", "reason"))
        == expected_reasons
    )
    inbound_df = monitor_inbound(spark, source, target, as_of=date(2026, 1, 14))
    assert rows(inbound_df, "rl_line_id", "route") == [(1, "remind")]


def test_outbox_sets_recipients_and_due_dates_and_is_idempotent(
    spark, make_world, target
):
    lapsed_customer_order = {
        "so_customer_sk": 2,
        "so_state": "released",
        "so_placed_date": date(2024, 6, 1),
    }
    source = make_world(
        sales_order=[{}, {"so_value": 60_000}, *[lapsed_customer_order] * 4],
        sales_line=[{"sl_item_sk": 7}],
        return_request_line=[
            {},
            {"rl_customer_sk": 9},
            {"rl_state": "settling", "rl_way": "refund_no_return"},
        ],
        run_ledger=[obligation(3, "credit_note", due=days_ago(9))],
        customer_dim=[{}, {"c_customer_sk": 2}],
    )
    due_date = date(2026, 1, 7)
    email = "customer-1@customers.example"
    expected = [
        (
            "decide_returns",
            "1",
            "reject_not_ours",
            "notify_customer",
            email,
            "return-rejected",
            None,
        ),
        (
            "decide_returns",
            "2",
            "reject_not_ours",
            "notify_customer",
            None,
            "return-rejected",
            None,
        ),
        ("release_orders", "1", "hold_sales", "notify", "sales", None, None),
        (
            "release_orders",
            "2",
            "release_confirmed",
            "release_confirmed",
            "sales_manager",
            None,
            due_date,
        ),
        ("reorder_proposals", "7:1", "propose", "handoff", "buyer", None, due_date),
        ("settle_returns", "3", "money_overdue", "review", "finance", None, None),
        (
            "winback_offers",
            "2",
            "standard",
            "emit",
            "customer-2@customers.example",
            "standard",
            None,
        ),
    ]
    assert rows(build_outbox(spark, source, target)) == expected
    decide_returns(spark, source, target)
    assert rows(build_outbox(spark, source, target)) == expected


def test_outbox_has_one_message_per_held_order_on_sample_data(spark, tiny):
    outbox = rows(build_outbox(spark, tiny), "job", "subject", "route")
    orders = run_sql_file(SQL_FILES["release_orders"], tiny).to_pylist()
    held_orders = sorted(
        (str(row["so_order_number"]), row["route"])
        for row in orders
        if row["route"] != "release"
    )
    assert [row[1:] for row in outbox if row[0] == "release_orders"] == held_orders
    assert len(set(outbox)) == len(outbox) and len({job for job, *_ in outbox}) == 6
