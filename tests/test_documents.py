from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest

from tests.support import (
    append_file,
    assert_matches_sql,
    date_key,
    days_ago,
    get_query_plan,
    price,
    receipt,
    rows,
    has_same_rows,
)
from tillcraft import Refused, Workspace, World
from tillcraft.plans.documents import build, orders, prices
from tillcraft.plans.documents.customers import assign_customer_centers
from tillcraft.plans.documents.invoices import issue_invoices
from tillcraft.plans.documents.orders import build_order_documents
from tillcraft.plans.documents.prices import reprice_recent_orders
from tillcraft.plans.documents.returns import (
    build_return_documents,
    pick_exchange_variants,
)
from tillcraft.plans.documents.selection import sample_orders
from tillcraft.plans.documents.timeline import EVENT_SOURCES, build_event_timeline
from tillcraft.streaming.events import stream_ingest_events
from tillcraft.streaming.runner import TriggerConfig


def test_builds_orders_from_lines_with_null_and_conflicting_values(
    spark, make_world, target
):
    sales = [
        {
            "item_sk": 9,
            "customer_sk": 5,
            "warehouse_sk": 3,
            "quantity": 8,
            "ext_sales_price": 1,
            "sold_date_sk": None,
        },
        {"item_sk": 2, "customer_sk": 4, "warehouse_sk": 2},
        {
            "item_sk": 3,
            "customer_sk": 5,
            "quantity": 0,
            "sold_date_sk": date_key("2025-03-01"),
        },
        {"order_number": 20_000_001, "channel": "marketplace"},
        {"order_number": 2, "customer_sk": None},
        {"order_number": 3, "sold_date_sk": date_key("2026-01-06")},
        {"order_number": 4, "ext_sales_price": None},
    ]
    source = make_world(sales_fact=sales)
    earlier_date = date(2025, 3, 1)
    later_date = date(2025, 3, 4)
    for _ in range(2):
        assert rows(build_order_documents(spark, source, target)) == [
            ("marketplace", 20_000_001, 1, 1, 1, 10, later_date, 1, later_date, 1, 10),
            ("web", 20_000_001, 1, 2, 1, 10, later_date, 5, earlier_date, 2, 11),
            (
                "web",
                20_000_001,
                2,
                9,
                8,
                Decimal("0.13"),
                earlier_date,
                5,
                earlier_date,
                2,
                11,
            ),
        ]
    (step,) = Workspace(spark, source, target).steps
    assert (step.parameters, step.rows("orders"), step.rows("order_lines")) == (
        {"as_of": "2026-01-05"},
        2,
        3,
    )


def test_joins_headers_to_lines_without_shuffle(spark, tiny, target, no_broadcasts):
    build_order_documents(spark, tiny, target)
    world = World.open(spark, target)
    assert "Exchange" not in get_query_plan(
        orders.lines_with_headers(world, "order_value")
    )
    for table in (
        orders.build_order_headers(world, date(2026, 1, 5)),
        orders.order_lines(world),
    ):
        assert get_query_plan(table.rows).count("Exchange hashpartitioning") == 1
    assert (
        len(world["order_lines"].inputFiles()) == world.parts["order_lines"][0].buckets
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_skewed_order_is_excluded_from_buckets_and_split_across_files(
    spark, skewed, target, monkeypatch
):
    monkeypatch.setattr(orders, "LONG_ORDER_LINES", 1000)
    assert_matches_sql(
        build_order_documents(spark, skewed, target), "build_order_documents", skewed
    )
    bucketed, overflow = (
        spark.read.parquet(part.path)
        for part in World.open(spark, target).parts["order_lines"]
    )
    assert (
        rows(overflow.select("document_number").distinct()) == [(20_000_007,)]
        and len(overflow.inputFiles()) > 1
    )
    assert bucketed.where("document_number = 20000007").isEmpty()


def test_document_build_resumes_and_rejects_different_date_until_reset(
    spark, tiny, target, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(build, "invoices_for", raise_connection_error)
        build.build_document_world(spark, tiny, target)
    completed_steps = Workspace(spark, tiny, target).staging().steps
    assert [step.name for step in completed_steps] == [
        "orders",
        "order_lines",
        "price_list",
    ]
    assert "orders" not in World.open(spark, target)

    for _ in range(2):
        with pytest.raises(Refused):
            build.build_document_world(spark, tiny, target, as_of=date(2020, 1, 1))
        assert_matches_sql(
            build.build_document_world(spark, tiny, target),
            "build_document_world",
            tiny,
        )
    workspace = Workspace(spark, tiny, target)
    assert (
        len(workspace.steps) == 1
        and len(workspace.steps[0].report["fingerprints"]) == 7
    )

    workspace.reset()
    empty_summary_df = build.build_document_world(
        spark, tiny, target, as_of=date(2020, 1, 1)
    )
    assert rows(empty_summary_df) == [
        (step, 0, None, None) for step in sorted(build.SUMMARY_EXPRESSIONS)
    ]


def test_invoice_numbers_continue_across_runs(spark, make_world, target):
    released = {"so_state": "released"}
    source = make_world(
        sales_order=[released, {**released, "inv_invoice_id": 40}, {}, released]
    )
    assert rows(
        issue_invoices(spark, source, target), "so_order_number", "invoice_id"
    ) == [(1, 41), (4, 42)]
    assert issue_invoices(spark, source, target).isEmpty()
    append_file(source, "sales_order", [{**released, "so_order_number": 0}])
    issue_invoices(spark, source, target)
    register_df = World.open(spark, target)["invoice_register"]
    assert rows(register_df, "invoice_id", "so_order_number") == [
        (40, 2),
        (41, 1),
        (42, 4),
        (43, 0),
    ]


def test_repricing_is_all_or_nothing_per_order(spark, make_world, target):
    source = make_world(
        sales_order=[{}, {}, {}, {"so_placed_date": days_ago(28)}],
        sales_line=[
            {"sl_quantity": 2},
            {"sl_order_number": 2},
            {"sl_order_number": 2, "sl_line_no": 2, "sl_item_sk": 2},
            {"sl_order_number": 3, "sl_quantity": 4000},
            {"sl_order_number": 4},
        ],
        item_dim=[{"list_prices": [price("12"), price("11")]}],
    )
    assert rows(reprice_recent_orders(spark, source, target)) == [(1, 10, 24, 1, 1)]
    snapshot = World.open(spark, target)
    assert rows(snapshot["sales_line"], "sl_unit_price", "sl_ext_sales_price") == [
        (10, 10)
    ] * 4 + [(12, 24)]
    assert rows(reprice_recent_orders(spark, source, target)) == [(1, 24, 24, 1, 0)]
    assert all(
        has_same_rows(snapshot[table], World.open(spark, target)[table])
        for table in ("sales_line", "sales_order")
    )


def test_merges_assigned_centers_into_customer_dim(spark, make_world, target):
    source = make_world(
        customer_dim=[{"c_center_sk": 2}, {"c_customer_sk": 2, "c_center_sk": 1}],
        sales_line=[
            {"sl_line_no": n, "sl_warehouse_sk": warehouse}
            for n, warehouse in enumerate((3, 2, 3, 2, 1))
        ],
    )
    assert rows(
        assign_customer_centers(spark, source, target), "center_sk", "changed"
    ) == [(2, False), (None, True)]
    customers = rows(
        World.open(spark, target)["customer_dim"], "c_center_sk", "c_email"
    )
    assert customers == [
        (2, "customer-1@customers.example"),
        (None, "customer-2@customers.example"),
    ]


def test_refund_payments_reference_credit_notes(spark, make_world, target):
    day = days_ago(3)
    lines = [
        {"cn_issued_date": day},
        {"rp_paid_date": day},
        {"cn_issued_date": day, "rp_paid_date": day},
    ]
    build_return_documents(spark, make_world(return_request_line=lines), target)
    assert rows(
        World.open(spark, target)["refund_payment"],
        "rl_line_id",
        "doc_no",
        "credit_note_no",
    ) == [(3, 1, 2)]


def test_exchange_variants_are_evenly_distributed_over_other_items_in_class(
    spark, make_world
):
    classes = {
        1: "hats",
        2: " hats ",
        3: "hats",
        4: "hats",
        5: "Hats",
        6: None,
        7: None,
    }
    source = make_world(
        item_dim=[
            {"i_item_sk": item, "i_class": name} for item, name in classes.items()
        ],
        return_request_line=[
            {"rl_item_sk": item, "rl_requested_resolution": "exchange"}
            for item in [3] * 900 + [5, 6, 99]
        ],
    )
    variants_df = pick_exchange_variants(spark, source)
    assert_matches_sql(variants_df, "exchange_candidates", source)
    variant_counts = Counter(variant for (variant,) in rows(variants_df, "variant_sk"))
    assert (
        variant_counts.pop(None) == 3
        and set(variant_counts) == {1, 2, 4}
        and min(variant_counts.values()) > 250
    )


def test_order_sample_has_exact_size_and_is_evenly_distributed(spark, small):
    order_numbers = [
        number
        for (number,) in rows(
            World.open(spark, small)["sales_order"], "so_order_number"
        )
    ]
    sample = rows(sample_orders(spark, small), "draw_no", "so_order_number")
    assert [draw_no for draw_no, _ in sample] == list(range(1, 151))
    assert (
        50
        <= len(
            {number for _, number in sample}
            & set(order_numbers[: len(order_numbers) // 2])
        )
        <= 100
    )


def test_timeline_has_one_event_per_document(spark, make_world):
    day, next_day = days_ago(3), days_ago(2)
    documents = {
        "cn_issued_date": day,
        "receipts": [receipt(1, day=d) for d in (day, day, next_day, None)],
    }
    source = make_world(
        sales_order=[{}, {"so_state": "released"}],
        return_request_line=[
            documents,
            {**documents, "rl_state": "settling"},
            {**documents, "rl_state": "closed"},
        ],
    )
    assert rows(
        build_event_timeline(spark, source), "source", "event_date", "payload"
    ) == [
        ("credit_note", day, '{"line_id": 2}'),
        ("line", days_ago(1), '{"line_id": 1}'),
        ("order", days_ago(20), '{"order_number": 1}'),
        ("receipt", day, '{"line_id": 2}'),
        ("receipt", next_day, '{"line_id": 2}'),
    ]


def test_timeline_is_ordered_and_export_can_be_replayed(spark, small, target):
    timeline_df = build_event_timeline(spark, small, target)
    events = rows(
        timeline_df, "event_at", "kind", "event_key", "source", "seq", "event_date"
    )
    assert [seq for *_, seq, _ in events] == list(range(1, len(events) + 1))
    for ts, kind, _, source, _, day in events:
        local_ts, (expected_kind, start_hour, end_hour) = (
            ts.astimezone(ZoneInfo("Europe/Prague")),
            EVENT_SOURCES[source],
        )
        assert (kind, local_ts.date(), local_ts.second) == (
            expected_kind,
            day,
            0,
        ) and start_hour <= local_ts.hour < end_hour

    replay_config = TriggerConfig(
        csv_folder=Workspace(spark, small, target).export_folder("event_timeline")
    )
    assert rows(stream_ingest_events(spark, small, pace=replay_config)) == rows(
        timeline_df, "kind", "event_key", "event_at"
    )


def test_price_list_filters_unused_prices_before_computing_median(spark, monkeypatch):
    histogram_row_counts = []
    original_median = prices.discrete_median

    def median_spy(histogram, *args):
        histogram_row_counts.append(histogram.count())
        return original_median(histogram, *args)

    monkeypatch.setattr(prices, "discrete_median", median_spy)
    prior_year_date = date(2023, 5, 1)
    in_year_date = date(2024, 5, 1)
    sales = [
        (1, 7, in_year_date),
        *[(1, amount, prior_year_date) for amount in range(10, 60)],
        (2, 0, in_year_date),
        (2, 3, None),
    ]
    sales += [(None, 4, prior_year_date), (None, 5, prior_year_date)]
    lines_df = spark.createDataFrame(
        [(item, "web", Decimal(amount), day) for item, amount, day in sales],
        "item_sk bigint, channel string, unit_price decimal(12,2), sold_date date",
    )
    current_prices_df = prices.price_list(lines_df, 2024).where("valid_to IS NULL")
    assert dict(current_prices_df.select("item_sk", "price").collect()) == {
        1: 7,
        2: 3,
        None: 4,
    }
    assert histogram_row_counts == [4]


def test_unit_price_rounds_half_away_from_zero(spark):
    amounts = ["0.01", "-0.01", "0.05", "1.00", "-1.00", "0.00", "9999999999.99"]
    sales = [
        (Decimal(amount), quantity)
        for amount in amounts
        for quantity in (1, 2, 3, 8, 201, 2**31 - 1)
    ]
    lines_df = spark.createDataFrame(
        sales, "ext_sales_price decimal(12,2), quantity int"
    )
    for amount, quantity, unit_price in lines_df.select(
        "*", orders.unit_price()
    ).collect():
        assert unit_price == (amount / quantity).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
