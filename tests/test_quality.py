import re
from decimal import Decimal

import pytest

from tests.support import append_file, assert_matches_sql, event, get_query_plan, rows
from tillcraft import CheckFailed, World
from tillcraft.plans.quality import foreign_keys
from tillcraft.plans.quality.constraints import check_constraints
from tillcraft.plans.quality.fingerprints import (
    detect_drift,
    fingerprints,
    record_fingerprints,
)
from tillcraft.plans.quality.foreign_keys import (
    FOREIGN_KEYS,
    check_foreign_keys,
    require_no_orphans,
)
from tillcraft.plans.quality.reconcile import reconcile_order_values
from tillcraft.plans.quality.timeline import check_timeline


def test_foreign_key_report_counts_orphans_and_includes_valid_keys(spark, make_world):
    source = make_world(
        sales_fact=[
            {},
            {"item_sk": 2, "customer_sk": None},
            {"item_sk": 2, "order_number": 2},
        ],
        returns_fact=[{}, {"channel": "store"}],
        item_dim=[{}],
        customer_dim=[{}],
    )
    report = check_foreign_keys(spark, source)
    counts = {row[0]: row[1:] for row in rows(report)}
    assert counts["sales_fact.item_sk"] == (3, 2, 1)
    assert counts["sales_fact.customer_sk"] == (2, 0, 0)
    assert counts["returns_fact.order_number"] == (2, 1, 1)
    assert counts["sales_line.sl_item_sk"] == (0, 0, 0)
    assert_matches_sql(report, "check_foreign_keys", source)
    with pytest.raises(CheckFailed, match="sales_fact.item_sk"):
        require_no_orphans(World.open(spark, source), FOREIGN_KEYS[:2])


def test_orphan_check_scales_partitions_with_row_count_and_avoids_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(foreign_keys, "ROWS_PER_TASK", 100)
    foreign_key = foreign_keys.ForeignKey(
        "child", "id", foreign_keys.ParentKey("parent", ("id",))
    )
    for num_tasks in (
        spark.sparkContext.defaultParallelism * factor for factor in (2, 4)
    ):
        # Each parent key appears twice, and only the lower half of the child IDs have a matching parent.
        child = spark.range(50 * num_tasks)
        world = World(spark).with_tables(
            child=child, parent=child.selectExpr("id div 2 AS id")
        )
        report = foreign_keys.count_orphans(world, [foreign_key])
        assert (
            re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_query_plan(report))
            == [str(num_tasks)] * 2
        )
        assert "Broadcast" not in get_query_plan(report)
        assert rows(report) == [
            ("child.id", 50 * num_tasks, 25 * num_tasks, 25 * num_tasks)
        ]


def test_check_constraints_counts_violations_per_constraint(spark, make_world):
    source = make_world(
        sales_fact=[{}, {}, {"quantity": 0}, {"item_sk": 2, "quantity": None}],
        inventory=[{}, {}],
        item_dim=[
            {"i_category": " Toys "},
            {"i_item_sk": 2, "i_category": "toys"},
            {"i_item_sk": 3},
        ],
        customer_dim=[
            {"ca_state": "QA\n", "ca_zip": "12345"},
            {"c_customer_sk": 2, "ca_zip": "١٢٣٤٥"},
        ],
        master_data=[
            {"kind": "category", "code": "Toys"},
            {"kind": "category", "code": "Toys"},
        ],
    )
    assert rows(check_constraints(spark, source)) == [
        ("customer_state", 2, 1),
        ("customer_zip", 2, 1),
        ("event_key", 0, 0),
        ("item_category", 3, 1),
        ("item_fields", 3, 2),
        ("ledger_key", 0, 0),
        ("sales_key", 4, 2),
        ("sales_quantity", 4, 1),
        ("stock_key", 2, 1),
    ]


def test_fingerprints_ignore_row_order_and_detect_content_changes(spark):
    base = [(1, None, "a", [1, None]), (2, 2, "", None)]
    variants = {
        "base": base,
        "reordered": base[::-1],
        "null moved": [(None, 1, "a", [1, None]), base[1]],
        "null as zero": [(1, 0, "a", [1, None]), base[1]],
        "null moved in a list": [(1, None, "a", [None, 1]), base[1]],
        "empty as null": [base[0], (2, 2, None, None)],
        "empty list": [base[0], (2, 2, "", [])],
        "a row thrice": [*base, base[0], base[0]],
        "no rows": [],
    }
    schema = "a int, b int, c string, d array<int>"
    tables = {
        name: spark.createDataFrame(data, schema) for name, data in variants.items()
    }
    fingerprint_by_table = dict(rows(fingerprints(tables), "table_name", "fingerprint"))
    assert fingerprint_by_table.pop("reordered") == fingerprint_by_table["base"]
    assert len(set(fingerprint_by_table.values())) == len(fingerprint_by_table)


def test_detects_drift_from_stored_baseline(spark, make_world, target):
    source = make_world(sales_fact=[{}], inventory=[{}])
    record_fingerprints(spark, source, target, tables=["sales_fact", "inventory"])
    append_file(source, "inventory", [{"inv_item_sk": 2}])
    drift = detect_drift(spark, source, baseline=target)
    assert rows(drift, "table_name", "drifted") == [
        ("inventory", True),
        ("sales_fact", False),
    ]


def test_order_values_reconcile_within_tolerance(spark, make_world):
    source = make_world(
        sales_order=[{"so_value": 1000}, {"so_value": 1000}, {"so_value": 0}, {}],
        sales_line=[
            {"sl_order_number": number, "sl_ext_sales_price": Decimal(amount)}
            for number, amount in ((1, "999"), (2, "998.99"), (3, "0"), (5, "1"))
        ],
    )
    findings = rows(reconcile_order_values(spark, source), "order_number", "finding")
    assert findings == [(2, "different"), (4, "no_lines"), (5, "no_header")]


def test_check_timeline_detects_each_issue_type(spark, make_world):
    # Synthetic test data: some events are intentionally malformed.
    events = [
        event("order_placed", 1, "2026-01-01 10:00:00+01", seq=1),
        event("order_placed", 1, "2026-01-01 09:00:00+00", seq=2),
        event("order_placed", 1, "2026-01-01 10:30:00+02", seq=3),
        event("line_received", 1, "soon", seq=3),
        event("heartbeat", 1, "2020-01-01 10:00:00+01", seq=5),
        event("order_placed", 1, "2026-01-02 10:00:00+01", seq=6, payload="{"),
        event("order_placed", 1, "2020-01-01 10:00:00+01", seq=2, feed_id=2),
    ]
    assert rows(
        check_timeline(spark, make_world(event_feed=events, sales_order=[{}]))
    ) == [
        (1, 3, "backwards"),
        (1, 3, "bad_time"),
        (1, 3, "repeated"),
        (1, 3, "unknown_key"),
        (1, 5, "gap"),
        (1, 5, "unknown_kind"),
        (1, 6, "bad_payload"),
        (2, 2, "gap"),
    ]
