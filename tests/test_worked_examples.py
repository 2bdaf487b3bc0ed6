"""Test reports on two small datasets against hand-computed rows. Numbers are compared to two decimal places."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    TODAY,
    date_key,
    days_ago,
    utc_timestamp,
    receipt,
    rows,
    write_dataset,
)
from tillcraft import Workspace
from tillcraft.cli import get_jobs

JOBS = get_jobs()
MARKET, STORE = "marketplace", "store"


def plain(df):
    def normalize_value(value):
        if isinstance(value, date):
            return value.isoformat()
        return round(float(value), 2) if isinstance(value, Decimal | float) else value

    return [tuple(map(normalize_value, row)) for row in rows(df)]


def make_records(columns, *values):
    """Build row dicts from tuples, converting ISO date strings to dates or date keys and floats to decimals."""

    def convert_value(name, value):
        if isinstance(value, str) and name.endswith("date_sk"):
            return date_key(value)
        if isinstance(value, str) and value[:4].isdigit() and value[4:5] == "-":
            return date.fromisoformat(value)
        return Decimal(str(value)) if isinstance(value, float) else value

    return [
        {name: convert_value(name, value) for name, value in zip(columns.split(), row)}
        for row in values
    ]


ITEMS = make_records(
    "i_item_sk i_item_id i_product_name i_category i_class i_brand i_size",
    (1, "A", "Quoravix ", "Toys ", "kites", "Zed", "S"),
    (2, "B", "Ball"),
)
CUSTOMERS = make_records(
    "c_customer_sk c_customer_id c_birth_year hd_buy_potential ca_state ib_lower_bound ib_upper_bound c_center_sk",
    (1, "C1", 1985, "high ", "OH ", 10, 20, 1),
    (2, "C2", 1990, "high"),
)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    tables = {
        "sales_fact": make_records(
            "channel order_number item_sk sold_date_sk customer_sk warehouse_sk store_sk quantity ext_sales_price "
            "bill_state net_profit promo_sk",
            (MARKET, 1, 1, "2024-11-05", 1, 1, None, 2, 100, "OH", 10.5),
            (MARKET, 2, 1, "2025-11-04", 1, 1, None, 1, 30, "OH", -0.5, 1),
            (MARKET, 2, 2, "2025-12-25", 2, 1, None, 3, 10),
            (MARKET, 3, 9, "2025-11-05", None, 9, None, None, None),
            (STORE, 1, 1, "2025-11-04", 1, None, 1, 1, 20.25),
            (STORE, 2, 2, "2025-11-05", 1, None, 2, 1, 20.25),
            (STORE, 3, 1, None, 2, None, 2, 1, 1000),
        ),
        # The first three returns fall on week boundaries: first day of week 33, last of week 49, first of week 50.
        "returns_fact": make_records(
            "channel order_number item_sk returned_date_sk reason_sk warehouse_sk return_quantity return_amt net_loss",
            (MARKET, 1, 1, "2025-08-12", 3, 1, 1, 8, 1.5),
            (MARKET, 2, 1, "2025-12-08", 4, 1, 2, 2),
            (MARKET, 2, 2, "2025-12-09", 3, 1, None, None),
            (STORE, 9, 1, None, 3, None, 1, 5),
        ),
        "inventory": make_records(
            "inv_warehouse_sk inv_item_sk inv_date_sk inv_quantity_on_hand",
            *[(1, 1, day, 0) for day in ("2025-11-04", "2025-11-11", "2025-11-25")],
            *[
                (1, 2, "2025-11-04", 5),
                (1, 2, "2025-11-11", None),
                (1, 2, "2025-11-18", 7),
                (2, 1, "2025-11-04", 0),
            ],
        ),
        "master_data": make_records(
            "kind sk code name name_cs state valid_to",
            *[
                ("warehouse", 1, "W1", "North", "Sever"),
                ("warehouse", 2, "W2", "South", "South "),
            ],
            *[
                ("store", 1, "S", "Old", None, "TX ", "2024-12-31"),
                ("store", 2, "S", "New", None, "TX"),
            ],
            *[("reason", 3, "R3", "Late "), ("reason", 4, "R4", "Late", "Pozdě")],
            *[
                ("category", 1, "Toys", "Toys", "Hračky"),
                ("term", 1, None, " QUORAVIX"),
                ("term", 2, None, "nort"),
            ],
        ),
    }
    return write_dataset(
        tmp_path_factory.mktemp("shop"),
        {**tables, "item_dim": ITEMS, "customer_dim": CUSTOMERS},
    )


RECON_EXPECTED = {
    "recon_channel_year": [
        (MARKET, 2024, 1, 1, 2, 100, 11, 0, None, None),
        (MARKET, 2025, 3, 2, 4, 40, -1, 33.33, 75, 25),
        (STORE, 2025, 2, 2, 2, 41, None, 0, None, None),
    ],
    "recon_channel_month": [
        (MARKET, 2024, 11, 1, 1, 100, 0, 0, 0),
        (MARKET, 2025, 11, 2, 2, 30, 0, 0, 0),
        (MARKET, 2025, 12, 1, 1, 10, 2, 2, 0),
        (STORE, 2025, 11, 2, 2, 41, 0, 0, 0),
    ],
    "recon_geography": [
        ("billing", MARKET, "OH", 2024, 100, None),
        ("billing", MARKET, "OH", 2025, 30, None),
        ("customer", MARKET, "OH", 2024, 100, None),
        ("customer", MARKET, "OH", 2025, 30, None),
        ("customer", MARKET, None, 2025, 10, None),
        ("store", STORE, "TX", 2025, 41, 2),
    ],
    "recon_buyer_age": [
        (MARKET, 2024, 1, 41),
        (MARKET, 2025, 2, 38.5),
        (STORE, 2025, 1, 41),
    ],
    "recon_income_band_mix": [(MARKET, 10, 20, 1)],
    "recon_stock_zeroes": [
        (2025, 1, 6, 3, 1, 50),
        (2025, 2, 1, 1, 1, 100),
        (2025, None, 7, 4, 1, 57.14),
    ],
    "recon_warehouse_share": [
        (MARKET, "(null)", 2025, 1, None),
        (MARKET, "North", 2024, 1, 100),
        (MARKET, "North", 2025, 2, 40),
    ],
    "recon_hygiene": [
        ("categories", "Toys"),
        ("inventory_dates", "2025-11-04 .. 2025-11-25"),
        ("marketplace_sales_dates", "2024-11-05 .. 2025-12-25"),
        ("n_brands", "1"),
        ("n_classes", "1"),
        ("store_customer_null_pct", "0.00"),
        ("store_sales_dates", "2025-11-04 .. 2025-11-05"),
        ("store_sold_date_null_pct", "33.33"),
        ("web_sales_dates", None),
    ],
    "category_revenue": [
        (MARKET, 2024, "Toys", "Hračky", 100),
        (MARKET, 2025, "Toys", "Hračky", 30),
        (MARKET, 2025, None, None, 10),
        (STORE, 2025, "Toys", "Hračky", 20.25),
        (STORE, 2025, None, None, 20.25),
    ],
    "returns_by_reason": [
        (MARKET, 2025, "Late", 3, 3, 10),
        (STORE, None, "Late", 1, 1, 5),
    ],
    "customer_channel_overlap": [
        (2024, False, False, True, 1, 1),
        (2025, False, False, True, 2, 1),
        (2025, True, False, True, 1, 1),
    ],
}

# Each key is a job name, optionally followed by a SQL predicate that filters the rows to compare.
SHOP_EXPECTED = {
    **RECON_EXPECTED,
    "recon_returns_year": [(MARKET, 2025, 3, 10, 2)],
    "recon_reason_mix": [(MARKET, "Late", 3, 10, 2), (STORE, "Late", 1, 5, None)],
    "channel_revenue_monthly_yoy": [
        (MARKET, 11, 30, 100, -70, 1),
        (MARKET, 12, 10, 0, None, 2),
        (STORE, 11, 40.5, 0, None, 1),
    ],
    "top_items_by_revenue d_year = 2025": [
        (MARKET, 2025, 1, "A", "Quoravix", 30),
        (MARKET, 2025, 2, "B", "Ball", 10),
        (STORE, 2025, 1, "A", "Quoravix", 20.25),
        (STORE, 2025, 2, "B", "Ball", 20.25),
    ],
    "buyer_age_profile": [
        (MARKET, 2024, 39, 1),
        (MARKET, 2025, 35, 1),
        (MARKET, 2025, 40, 1),
        (STORE, 2025, 40, 2),
    ],
    "revenue_per_customer": [(1, "C1", 1985, 170.5), (2, "C2", 1990, 1010)],
    "avg_customer_revenue": [("high", 2, 40.25)],
    "revenue_by_store": [("S", 2025, "New", 2, 40.5)],
    "marketplace_revenue_by_warehouse": [("North", 2024, 100), ("North", 2025, 40)],
    "revenue_by_customer_state": [(MARKET, 2024, "OH", 100), (MARKET, 2025, "OH", 30)],
    "promo_share d_year = 2025 AND channel = 'marketplace'": [
        (MARKET, 2025, 30, 40, 75)
    ],
    "baseline_deviation channel = 'marketplace'": [
        (MARKET, "h2", 40, 100, -60),
        (MARKET, "nov", 30, 100, -70),
    ],
    "reason_share_by_dc": [("North", 2025, 2, 3, 2, 66.67)],
    "incident_signals": [(1, -60, -70, 3, 50, 1), (2, None, None, 1, None, 0)],
    "revenue_drop_drivers channel = 'marketplace' AND dimension IN ('cohort', 'promotion')": [
        (MARKET, "cohort", "(null)", 0, 0, 0, None, 2),
        (MARKET, "cohort", "1980", 30, 100, -70, -70, 1),
        (MARKET, "cohort", "1990", 10, 0, 10, None, 3),
        (MARKET, "promotion", "no", 10, 100, -90, -90, 1),
        (MARKET, "promotion", "yes", 30, 0, 30, None, 2),
    ],
    "calendar_drill channel = 'marketplace' AND grain IN ('week', 'quarter') AND period_start > '2025'": [
        (MARKET, "quarter", "2025-10-01", 40, 4, 3, 2, 20),
        (MARKET, "week", "2025-11-04", 30, 1, 2, 2, 15),
        (MARKET, "week", "2025-12-23", 10, 3, 1, 1, 10),
    ],
    "scoped_revenue_slice period = 'last_month' AND text_filter <> 'contains'": [
        ("last_month", "none", MARKET, "Toys", 1, 30),
        ("last_month", "none", STORE, "Toys", 1, 20.25),
        ("last_month", "none", STORE, None, 1, 20.25),
        ("last_month", "prefix", MARKET, "Toys", 1, 30),
        ("last_month", "prefix", STORE, "Toys", 1, 20.25),
    ],
    "warehouse_stock_weeks total_rows = 2": [
        ("North", 2025, 105_651, 1, 2, 5),
        ("North", 2025, 105_652, 1, 2, 0),
    ],
    "stockouts_monthly_dc": [
        (1, "2025-11-01", "North", 3, 4, 3, 6),
        (2, "2025-11-01", "South", 1, 1, 1, 1),
    ],
    "stock_on_hand_by_month warehouse_sk = 1": [
        ("2025-11-01", 1, "Toys", 0, 1),
        ("2025-11-01", 1, None, 7, 1),
    ],
    "stock_cube warehouse = 'North'": [
        (2025, 4, "North", "kites", 0, 1),
        (2025, 4, "North", None, 7, 1),
    ],
    "label_coverage": [
        ("reason", "R3", "empty_cs", 0),
        ("size", "S", "no_label", 1),
        ("warehouse", "W2", "untranslated", 0),
    ],
    "match_members": [
        (1, "product", "Quoravix", "exact", 1),
        (2, "warehouse", "North", "typo", 0.95),
    ],
}


@pytest.fixture(scope="module")
def order_system(spark, tmp_path_factory):
    def make_verdict(subject, route, as_of, run_id=1):
        return {
            "entry_type": "verdict",
            "subject": subject,
            "route": route,
            "as_of": utc_timestamp(as_of),
            "run_id": run_id,
        }

    refund_values = (
        [receipt(1), receipt(0, number=2)],
        1,
        "2025-12-31",
        1,
        "2026-01-02",
        14.99,
    )
    tables = {
        "sales_order": make_records(
            "so_customer_sk so_state so_placed_date so_delivered_date so_value inv_invoice_id inv_issued inv_due "
            "inv_amount inv_paid inv_status",
            (
                1,
                "released",
                "2025-11-01",
                days_ago(31),
                100,
                1,
                "2025-12-05",
                days_ago(1),
                100,
                40,
                "open",
            ),
            (
                2,
                "released",
                "2025-09-30",
                days_ago(30),
                1_000_000,
                2,
                "2025-12-06",
                TODAY,
                50,
                0,
                "open",
            ),
            (1, "held", TODAY, days_ago(-1), 1_000_000.01),
            (1, "released", "2025-10-01", "2025-10-02", 100),
        ),
        "sales_line": make_records(
            "sl_order_number sl_line_no sl_item_sk sl_customer_sk sl_unit_price sl_ext_sales_price sl_sold_date",
            *[(1, 1, 1, 1, 10, 100, "2025-01-05"), (1, 2, 1, 1, 30, 900, "2025-01-04")],
            *[(2, 1, 2, 2, 9, 50, "2024-06-01"), (2, 2, 2, 2, 7, 50, TODAY)],
        ),
        "return_request_line": make_records(
            "rl_request_number rr_order_number rl_item_sk rl_customer_sk rl_quantity rl_unit_price rl_state rl_reason "
            "rr_requested_date receipts cn_credit_note_id cn_issued_date rp_payment_id rp_paid_date rp_amount",
            (1, 1, 1, 1, 2, 20, "received", "damaged", "2026-01-04"),
            (1, 1, 2, 1, 1, 470, "rejected", "other", "2026-01-04"),
            (2, 2, 2, 2, 1, 14.99, "closed", "damaged", "2025-12-31", *refund_values),
            (3, 2, 1, 2, 1, 15, "not_returned", "damaged", "2025-12-31"),
        ),
        "sales_fact": make_records(
            "order_number item_sk customer_sk delivered_date_sk quantity ext_sales_price",
            *[
                (5, 1, 2, "2025-03-10", 3, 10),
                (5, 2, 1, "2025-03-10", 2, 0.05),
                (4, 1, 1, "2025-03-01", 1, 10),
            ],
            *[(6, 1, None, "2025-03-01", 1, 10), (7, 1, 1, None, 1, 10)],
        ),
        "returns_fact": make_records(
            "order_number item_sk returned_date_sk return_quantity reason_sk",
            *[
                (5, 1, "2025-03-09", 9, 15),
                (5, 2, "2025-03-10", None, 17),
                (4, 1, "2025-03-11", 0, None),
            ],
            *[(6, 1, "2025-03-11", 1, 3), (7, 1, "2025-03-11", 1, 3)],
        ),
        "inventory": [{"inv_quantity_on_hand": 2}],
        "run_ledger": [
            *[
                make_verdict("a", "old", "2025-12-01"),
                *[make_verdict("a", route, "2025-12-28", 2) for route in "yx"],
            ],
            *[
                make_verdict("a", "x", "2025-12-29", 3),
                make_verdict("b", "x", "2025-12-01"),
                make_verdict("c", "x", "2025-12-29", 3),
            ],
            *[
                make_verdict("same", "x", "2025-12-01"),
                make_verdict("same", "x", "2025-12-29", 3),
            ],
        ],
    }
    return write_dataset(
        tmp_path_factory.mktemp("orders"),
        {**tables, "item_dim": ITEMS, "customer_dim": CUSTOMERS},
    )


ORDER_SYSTEM_EXPECTED = {
    "order_phases": [
        (1, False, False, False, False, False, 60, True, False, True, True),
        (2, False, False, False, False, False, 50, True, False, False, False),
        (3, False, True, True, True, True, None, False, False, False, False),
        (4, False, False, False, False, False, None, False, False, False, False),
    ],
    "customer_phases": [
        (1, True, 40, 100, 0.4, False),
        (2, False, 29.99, 50, 0.6, True),
    ],
    "return_line_phases": [
        (1, 40, True, True, True, False, True),
        (2, 470, False, False, True, False, False),
        (3, 14.99, False, True, False, True, False),
        (4, 15, False, False, False, False, False),
    ],
    "classify_return_history": [
        (1, "2026-01-05", 510, "rejected", None),
        (2, "2026-01-05", 510, "rejected", None),
        (3, "2026-01-01", 14.99, "closed", "refund_no_return"),
        (4, "2026-01-01", 15, "closed", "replacement_no_return"),
    ],
    "returns_review_quarter": [
        ("Toys", "2025-10-01", 1, 0, 0, 0, 15),
        ("Toys", "2026-01-01", 1, 0, 1, 1, 40),
        (None, "2025-10-01", 1, 1, 0, 0, 29.98),
        (None, "2026-01-01", 1, 0, 1, 1, 470),
    ],
    "returns_monthly_by_category": [
        ("Toys", "2025-12-01", 1, 1, 1, 15, 1),
        ("Toys", "2026-01-01", 1, 1, 2, 40, 1),
        (None, "2025-12-01", 1, 1, 1, 14.99, 0),
        (None, "2026-01-01", 1, 1, 1, 470, 0),
    ],
    "document_period_matrix": [
        ("invoice", "2025-07-01", "2025-10-01", 1, 50),
        ("invoice", "2025-10-01", "2025-10-01", 1, 100),
        ("refund", "2025-10-01", "2026-01-01", 1, 14.99),
    ],
    "orders_until_target": [(1, 1, 1, 100), (2, 2, 1, 1_000_000)],
    "build_price_list": [
        (1, "web", "2023-01-01", "2023-12-31", 9.7),
        (1, "web", "2024-01-01", None, 10),
        (2, "web", "2023-01-01", "2023-12-31", 8.73),
        (2, "web", "2024-01-01", None, 9),
    ],
    "build_return_requests": [
        ("web", 4, 1, 1_000_003, 2, 1, 1, "2025-03-11", 1, 10, "other"),
        ("web", 5, 1, 1_000_001, 1, 1, 1, "2025-03-10", 3, 3.33, "damaged"),
        ("web", 5, 2, 1_000_002, 1, 2, 1, "2025-03-10", 1, 0.03, "wrong_size"),
    ],
    "diff_verdicts": [
        ("decide_return", "a", "different", "x,y", "x"),
        ("decide_return", "b", "missing", "x", None),
        ("decide_return", "c", "extra", None, "x"),
    ],
}


@pytest.mark.parametrize("case", SHOP_EXPECTED, ids=lambda case: case.split()[0])
def test_fact_table_report_matches_expected_rows(spark, shop, case):
    name, _, predicate = case.partition(" ")
    assert (
        plain(JOBS[name](spark, shop).where(predicate or "true")) == SHOP_EXPECTED[case]
    )


@pytest.mark.parametrize("name", ORDER_SYSTEM_EXPECTED)
def test_order_system_report_matches_expected_rows(spark, order_system, name):
    assert plain(JOBS[name](spark, order_system)) == ORDER_SYSTEM_EXPECTED[name]


def test_recon_battery_exports_match_standalone_reports(spark, shop, target):
    JOBS["recon_battery"](spark, shop, target)
    workspace = Workspace(spark, shop, target)
    assert {
        name: plain(workspace.exported(name)) for name in RECON_EXPECTED
    } == RECON_EXPECTED
