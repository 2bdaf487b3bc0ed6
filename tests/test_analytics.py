import math
from datetime import date

import pytest

from tests.support import (
    SQL_FILES,
    append_file,
    date_key,
    get_query_plan,
    rows,
    run_sql_file,
)
from tillcraft import Refused, Workspace, World
from tillcraft.plans.analytics.customers import customer_running_total
from tillcraft.plans.analytics.forecast import forecast_channel_revenue
from tillcraft.plans.analytics.revenue import (
    channel_revenue_monthly,
    channel_revenue_yoy,
    returns_rate_by_channel,
)
from tillcraft.plans.analytics.stock import (
    item_stockout_streaks,
    warehouse_stockout_week_count,
)
from tillcraft.plans.model.summaries import GRAINS, use_summary, with_summaries
from tillcraft.plans.recon.battery import RECON_REPORTS, recon_battery
from tillcraft.plans.recon.reports import recon_hygiene


def test_fixed_shape_reports_return_all_rows_on_empty_input(spark, make_world):
    source = make_world()
    channels = ("marketplace", "store", "web")
    assert rows(channel_revenue_yoy(spark, source)) == [
        (channel, None, None, None, None) for channel in channels
    ]
    assert rows(returns_rate_by_channel(spark, source)) == [
        (channel, None, None, None) for channel in channels
    ]
    metrics = dict(rows(recon_hygiene(spark, source)))
    assert len(metrics) == 9 and {name for name, value in metrics.items() if value} == {
        "n_brands",
        "n_classes",
    }


def test_monthly_revenue_filters_by_channel_and_years(spark, tiny):
    all_rows = rows(channel_revenue_monthly(spark, tiny))
    filtered_rows = rows(
        channel_revenue_monthly(spark, tiny, channel="store", years=[2022, 2023])
    )
    assert filtered_rows and filtered_rows == [
        row for row in all_rows if row[0] == "store" and row[1] in (2022, 2023)
    ]


def test_fact_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny):
    plan = get_query_plan(channel_revenue_yoy(spark, tiny), "formatted")
    assert f"GreaterThanOrEqual(sold_date_sk,{date_key('2024-01-01')})" in plan
    assert (
        "ReadSchema: struct<channel:string,sold_date_sk:bigint,ext_sales_price:decimal(12,2)>"
        in plan
    )
    assert (
        rows(channel_revenue_yoy(spark, tiny, year=1900), "revenue_current")
        == [(None,)] * 3
    )


def test_same_day_lines_share_a_running_total(spark, make_world):
    days_and_amounts = [
        ("2025-01-01", None),
        ("2025-01-02", 3),
        ("2025-01-02", 4),
        ("2025-01-03", None),
    ]
    sales = [
        {
            "channel": "store",
            "order_number": n,
            "sold_date_sk": date_key(day),
            "ext_sales_price": amount,
        }
        for n, (day, amount) in enumerate(days_and_amounts)
    ]
    totals_df = customer_running_total(
        spark, make_world(sales_fact=sales, customer_dim=[{}])
    )
    assert rows(totals_df, "order_number", "running_total") == [
        (0, None),
        (1, 7),
        (2, 7),
        (3, 7),
    ]


def test_stockout_streaks_end_at_gaps_nulls_and_restocks(spark, make_world):
    stock_levels = {0: 0, 7: 0, 21: 0, 24: 5, 28: 0, 35: None, 42: 0}
    inventory = [
        {"inv_date_sk": date_key("2025-01-01") + n, "inv_quantity_on_hand": q}
        for n, q in stock_levels.items()
    ]
    assert rows(
        item_stockout_streaks(spark, make_world(inventory=inventory)),
        "first_date",
        "weeks",
        "ongoing",
    ) == [
        (date(2025, 1, 1), 2, False),
        (date(2025, 1, 22), 1, False),
        (date(2025, 1, 29), 1, False),
        (date(2025, 2, 12), 1, True),
    ]


def test_week_with_exactly_half_of_items_out_of_stock_counts_as_stockout(
    spark, make_world
):
    quantities_by_week = {
        "2025-01-07": (0, None),
        "2025-01-14": (0, 1, None),
        "2025-02-04": (0, 0),
    }
    inventory = [
        {
            "inv_date_sk": date_key(day),
            "inv_item_sk": item,
            "inv_quantity_on_hand": quantity,
        }
        for day, quantities in quantities_by_week.items()
        for item, quantity in enumerate(quantities)
    ]
    source = make_world(
        inventory=inventory, master_data=[{"kind": "warehouse", "name": "North"}]
    )
    assert rows(warehouse_stockout_week_count(spark, source, warehouse="North")) == [
        ("North", 2025, 2, 2, 6)
    ]


def test_backtest_outperforms_prior_year_mean_baseline(spark, small, target):
    forecast = forecast_channel_revenue(spark, small, target).collect()
    prior_year_df = (
        channel_revenue_monthly(spark, small, years=[2024])
        .groupBy("channel")
        .sum("revenue")
    )
    baseline = {channel: float(total) / 12 for channel, total in rows(prior_year_df)}
    backtest = [(row, float(row.actual)) for row in forecast if row.phase == "backtest"]

    assert len(forecast) == 72 and len(backtest) == 36
    assert sum(abs(row.predicted - actual) for row, actual in backtest) < 0.5 * sum(
        abs(baseline[row.channel] - actual) for row, actual in backtest
    )
    assert (
        0.6
        <= sum(row.band_low <= actual <= row.band_high for row, actual in backtest) / 36
        < 1
    )
    assert (
        World.open(spark, target)["revenue_model"].where("backtest_mae > 0").count()
        == 72
    )


def test_forecast_ignores_future_data_and_handles_sparse_history(spark, make_world):
    def make_sale(channel, year, month, amount):
        key = date_key(date(year, month, 15))
        return {
            "channel": channel,
            "order_number": key,
            "sold_date_sk": key,
            "ext_sales_price": amount,
        }

    trend_sales = [
        make_sale("web", year, month, month * (year - 2022))
        for year in (2023, 2024, 2025)
        for month in range(1, 13)
    ]
    edge_cases = [
        make_sale("store", 2024, 11, None),
        make_sale("store", 2024, 12, -5),
        make_sale("marketplace", 2025, 1, 5),
    ]
    source = make_world(
        sales_fact=[*trend_sales, make_sale("web", 2026, 1, 9999), *edge_cases]
    )
    forecast = forecast_channel_revenue(spark, source).collect()

    assert len(forecast) == 48 and {row.channel for row in forecast} == {"web", "store"}
    for row in forecast:
        assert 0 <= row.band_low <= row.predicted <= row.band_high < math.inf
        if row.channel == "web":
            assert row.predicted == pytest.approx(
                row.month_start.month * (row.month_start.year - 2022)
            )


def test_oldest_sales_affect_the_forecast(spark, make_world):
    sales = [
        {"order_number": year, "sold_date_sk": date_key(f"{year}-01-15")}
        for year in range(2023, 2029)
    ]
    source = make_world(sales_fact=sales)

    def forecast_january():
        return rows(
            forecast_channel_revenue(spark, source, year=2029).where(
                "month_start = '2029-01-01'"
            ),
            "predicted",
        )

    before = forecast_january()
    append_file(source, "sales_fact", [{"sold_date_sk": date_key("2023-01-16")}])
    assert forecast_january() < before == [(pytest.approx(10),)]


@pytest.mark.parametrize("lines", [0, 3])
def test_each_summary_covers_all_lines_and_uses_partition_pruning(
    spark, make_world, lines
):
    world = with_summaries(
        World.open(
            spark, make_world(sales_fact=[{"item_sk": item} for item in range(lines)])
        )
    )
    for grain in GRAINS:
        summary_df = use_summary(world, grain)["sales_fact"]
        assert sum(count for (count,) in rows(summary_df, "lines")) == lines
        assert not lines or "PartitionFilters: [isnotnull(grain" in get_query_plan(
            summary_df
        )


def test_recon_battery_exports_all_reports_and_rerun_supersedes_selected_export(
    spark, tiny, target
):
    counts = {
        name: count for _, name, count in rows(recon_battery(spark, tiny, target))
    }
    expected = {
        report.__name__: run_sql_file(SQL_FILES[report.__name__], tiny).num_rows
        for report in RECON_REPORTS
    }
    expected |= dict(
        tuple(row.values())
        for row in run_sql_file(SQL_FILES["recon_rowcounts"], tiny).to_pylist()
    )
    assert counts == expected

    before_rerun = Workspace(spark, tiny, target)
    assert ("report", "recon_hygiene", 9) in rows(
        recon_battery(spark, tiny, target, only="recon_hygiene")
    )
    after_rerun = Workspace(spark, tiny, target)
    assert before_rerun.export_folder("recon_hygiene") != after_rerun.export_folder(
        "recon_hygiene"
    )
    assert after_rerun.files.exists(before_rerun.export_folder("recon_hygiene"))
    assert before_rerun.export_folder("category_revenue") == after_rerun.export_folder(
        "category_revenue"
    )
    with pytest.raises(Refused):
        recon_battery(spark, tiny, only="weather")
