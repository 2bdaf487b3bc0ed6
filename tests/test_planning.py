"""Test revenue slump detection and revenue planning against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import TODAY, date_key, rows
from tillcraft import CheckFailed, Workspace, World
from tillcraft.plans.analytics.planning import build_revenue_plan
from tillcraft.plans.analytics.slumps import find_revenue_slumps


def sales(*lines: dict) -> list[dict]:
    return [{"order_number": number, **line} for number, line in enumerate(lines)]


def test_slumps_include_empty_weeks_and_break_ties_by_earliest_window(
    spark, make_world, target
):
    def make_sale(weeks_ago, amount, warehouse=1):
        date_sk = date_key(TODAY - timedelta(weeks=weeks_ago))
        return {
            "sold_date_sk": date_sk,
            "ext_sales_price": amount,
            "warehouse_sk": warehouse,
        }

    lines = (
        make_sale(52 + 10, Decimal("100.01")),
        make_sale(104 + 8, 40),
        make_sale(9, 5),
        make_sale(-1, 999),
        make_sale(3, 7, warehouse=2),
    )
    source = make_world(
        sales_fact=sales(*lines, make_sale(104 + 30, 400, warehouse=None))
    )
    assert rows(
        find_revenue_slumps(spark, source, target, weeks=3).drop("change_pct")
    ) == [
        (
            "web",
            1,
            date(2025, 10, 21),
            date(2025, 11, 10),
            5,
            Decimal("35.0025"),
            Decimal("30.0025"),
        ),
        ("web", None, date(2025, 5, 20), date(2025, 6, 9), 0, 100, 100),
    ]
    assert World.open(spark, target)["revenue_weeks"].count() == 3 * 52


def test_revenue_target_is_allocated_to_the_cent_and_changes_are_logged(
    spark, make_world, target
):
    def make_sale(month, amount, channel="web"):
        return {
            "sold_date_sk": date_key(date(2025, month, 9)),
            "ext_sales_price": amount,
            "channel": channel,
        }

    lines = (
        make_sale(1, 10),
        make_sale(3, 10),
        make_sale(4, 10),
        make_sale(5, 10),
        make_sale(6, None),
        make_sale(7, 10, "store"),
    )
    source = make_world(sales_fact=sales(*lines))
    one_third = Decimal("33.33")

    def build_plan(web_target):
        return rows(
            build_revenue_plan(spark, source, target, targets={"web": web_target}),
            "d_moy",
            "basis",
            "plan",
        )

    allocated = [
        (3, "spread", one_third),
        (4, "spread", one_third),
        (5, "spread", 100 - 2 * one_third),
    ]
    assert (
        build_plan("110")
        == build_plan("110")
        == [(1, "pinned", 10), *allocated, (6, "zero_base", 0), (7, "seed", 10)]
    )
    assert sum(amount for *_, amount in build_plan("12.5%")) == 5 + 10
    workspace = Workspace(spark, source, target)
    changes = workspace.world["revenue_plan_changes"]
    assert len(workspace.steps) == 2 and changes.count() == 6
    assert rows(changes.where("d_moy = 3"), "old_plan", "new_plan") == [
        (10, one_third),
        (one_third, Decimal("-1.66")),
    ]


def test_plan_is_not_published_when_actuals_do_not_reconcile(spark, make_world, target):
    source = make_world(
        sales_fact=[{}], item_dim=[{"i_category": "Toys"}, {"i_category": "Games"}]
    )
    with pytest.raises(CheckFailed):
        build_revenue_plan(spark, source, target)
    assert not Workspace(spark, source, target).steps
