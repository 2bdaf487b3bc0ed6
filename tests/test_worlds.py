import math
import os
import re
import time
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SQL_FILES,
    append_file,
    assert_matches_sql,
    assert_tables_equal,
    calendar_rows,
    connect_duckdb,
    date_key,
    get_query_plan,
    rows,
    has_same_rows,
    run_sql_file,
)
from tillcraft import CheckFailed, Refused, Workspace, World
from tillcraft.plans.analytics.revenue import channel_revenue_monthly
from tillcraft.plans.worlds import labels, rebuild, roll
from tillcraft.plans.worlds.calendar import repair_calendar
from tillcraft.plans.worlds.catalog import enrich_catalog
from tillcraft.plans.worlds.currency import localize_currency
from tillcraft.plans.worlds.extension import extend_facts, retract_extension
from tillcraft.plans.worlds.geography import localize_geography
from tillcraft.plans.worlds.load import load_exports
from tillcraft.plans.worlds.redate import redate_world
from tillcraft.plans.worlds.slices import (
    delete_orders_cascade,
    overwrite_sampled_slices,
)
from tillcraft.plans.worlds.stock import top_up_stock, undo_stock
from tillcraft.sources.schemas import FACT_TABLES


def test_load_quarantines_invalid_rows_and_ingests_each_file_once(
    spark, make_world, tmp_path, target
):
    source = make_world(item_dim=[{}], inventory=[{"inv_warehouse_sk": 99}])
    exports_dir = tmp_path / "exports"
    header = "inv_date_sk,inv_item_sk,inv_warehouse_sk,inv_quantity_on_hand\n"
    date_sk = date_key("2025-01-07")
    (exports_dir / "inventory").mkdir(parents=True)
    # The last three lines are intentionally malformed.
    lines = f"{date_sk},1,1,5\n{date_sk},1,2,\n{date_sk},2,1,7\n0,1,1,3\n{date_sk},1,3,many\n{date_sk},1,,1\nrubbish\n"
    (exports_dir / "inventory" / "a.csv").write_text(header + lines)

    def load():
        return rows(
            load_exports(spark, source, target, exports=str(exports_dir)),
            "status",
            "row_count",
        )

    assert (
        load()
        == load()
        == [("loaded", 2), ("unknown_date", 1), ("unknown_item", 1), ("unreadable", 3)]
    )
    (exports_dir / "inventory" / "b.csv").write_text(f"{header}{date_sk + 365},1,1,9\n")
    assert load()[0] == ("loaded", 3)
    assert rows(spark.table("loaded_inventory")) == [
        (date_sk, 1, 1, 5),
        (date_sk, 1, 2, None),
        (date_sk + 365, 1, 1, 9),
    ]
    assert ("rubbish",) in rows(
        World.open(spark, target)["inventory_quarantine"], "raw_line"
    )


def test_manifest_detects_late_arriving_files_without_logging_file_names(
    spark, make_world, tmp_path, target
):
    source = make_world(item_dim=[{}])
    export_dir = tmp_path / "exports" / "inventory"
    export_dir.mkdir(parents=True)

    def write_and_load(warehouses: range, age_seconds: int = 0):
        for warehouse in warehouses:
            file = export_dir / f"stock of dc {warehouse}%.csv"
            header = "inv_date_sk,inv_item_sk,inv_warehouse_sk,inv_quantity_on_hand"
            file.write_text(f"{header}\n{date_key('2025-01-07')},1,{warehouse},5\n")
            os.utime(file, (time.time() - age_seconds,) * 2)
        return rows(
            load_exports(spark, source, target, exports=str(export_dir.parent)),
            "row_count",
        )

    assert write_and_load(range(1)) == [(1,)]
    assert (
        write_and_load(range(1, 300), age_seconds=3600)
        == write_and_load(range(0))
        == [(300,)]
    )
    first_log, second_log = (
        path.read_text() for path in sorted(Path(target, "_steps").glob("*.json"))
    )
    assert ".csv" not in second_log and len(second_log) < len(first_log) + 100
    assert World.open(spark, target)["loaded_files"].count() == 300


def test_load_rejects_export_with_mismatched_header(
    spark, make_world, tmp_path, target
):
    source = make_world(item_dim=[{}])
    export_dir = tmp_path / "inventory"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        "inv_item_sk,inv_date_sk,inv_warehouse_sk,inv_quantity_on_hand\n1,1,1,1\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        load_exports(spark, source, target, exports=str(tmp_path))
    assert not Workspace(spark, source, target).steps


def test_load_unions_channels_and_year_filter_prunes_partitions(
    spark, make_world, tmp_path, target
):
    source = make_world(item_dim=[{}])
    columns = [
        name
        for name in World.open(spark, source)["sales_fact"].columns
        if name != "channel"
    ]
    for export, prefix in (("web_sales", "ws_"), ("store_sales", "ss_")):
        date_keys = (date_key("2024-05-01"), date_key("2025-05-01"), "")
        lines = [
            ",".join(prefix + name for name in columns),
            *[f"{n},1,{d},,,,,,,1,2.50," for n, d in enumerate(date_keys)],
        ]
        (tmp_path / export).mkdir()
        (tmp_path / export / "a.csv").write_text("\n".join(lines))
    load_exports(spark, source, target, exports=str(tmp_path))

    assert World.open(spark, target)["sales_fact"].count() == 6
    report_df = channel_revenue_monthly(spark, target, years=[2025])
    assert rows(report_df) == [
        (channel, 2025, 5, Decimal("2.50")) for channel in ("store", "web")
    ]
    assert re.search(
        r"PartitionFilters: \[[^]]*period_year#\d+ = 2025", get_query_plan(report_df)
    )


def test_redate_shifts_dates_only_once(spark, make_world, target):
    date_keys = [date_key("2024-02-29"), date_key("2029-06-01"), 0, None]
    source = make_world(
        sales_fact=[
            {"order_number": n, "sold_date_sk": key} for n, key in enumerate(date_keys)
        ],
        customer_dim=[{"c_birth_year": 1970}, {"c_customer_sk": 2}],
        master_data=[{"kind": "store", "valid_from": date(2024, 2, 29)}],
    )
    for _ in range(2):
        shifted_rows = rows(
            redate_world(spark, source, target, years=3), "order_number", "date_sk"
        )
        assert shifted_rows == list(enumerate([date_key("2027-02-28"), *date_keys[1:]]))

    workspace = Workspace(spark, source, target)
    assert rows(workspace.world["customer_dim"], "c_birth_year") == [(1973,), (None,)]
    assert rows(workspace.world["master_data"], "valid_from", "valid_to") == [
        (date(2027, 2, 28), None)
    ]
    changed_counts = workspace.finished("redate").report["changed_rows"]
    assert changed_counts["sales_fact"] == {"sold_date_sk": 1, "delivered_date_sk": 0}
    assert changed_counts["inventory"] == {"inv_date_sk": 0}
    with pytest.raises(Refused):
        redate_world(spark, target, years=3)


def test_currency_rounds_to_price_points_and_rejects_second_conversion(
    spark, make_world, target, tmp_path
):
    price_points = {
        "4.34": "99.82",
        "4.35": "100",
        "5": "120",
        "-5": "-120",
        "0": "0",
        "9999999999.99": "230000000000",
    }
    sales = [
        {"order_number": n, "ext_sales_price": Decimal(old)}
        for n, old in enumerate(price_points)
    ]
    source = make_world(sales_fact=sales)
    expected = [(n, Decimal(new), None) for n, new in enumerate(price_points.values())]
    for input_path in (source, target):
        assert (
            rows(
                localize_currency(spark, input_path, target),
                "order_number",
                "amount",
                "net",
            )
            == expected
        )

    redate_world(spark, target, tmp_path / "later")
    with pytest.raises(Refused, match="already been converted at 23"):
        localize_currency(spark, tmp_path / "later")


def test_geography_localizes_addresses_and_names(spark, small, target):
    result_df = localize_geography(spark, small, target)
    assert_matches_sql(result_df, "localized_addresses", small)
    localized_rows = rows(result_df.where("localized"), "zip_prefix", "ca_zip")
    assert all(
        re.fullmatch(rf"{prefix} \d\d", postcode) for prefix, postcode in localized_rows
    )
    assert len({postcode[-2:] for _, postcode in localized_rows}) > 90

    workspace = Workspace(spark, small, target)
    assert workspace.finished("geography").report == {
        "unmapped_addresses": result_df.count() - len(localized_rows)
    }
    untranslated_df = workspace.world["master_data"].where(
        "trim(name_cs) <> '' AND name <> name_cs"
    )
    kinds = {kind for (kind,) in rows(untranslated_df, "kind")}
    assert "category" in kinds and not kinds & {"store", "warehouse", "reason"}


def test_calendar_repair_is_idempotent(spark, tiny, target, tmp_path):
    def repair_and_get_counts(source, target_path):
        repair_calendar(spark, source, target_path, countries=["cz"])
        return (
            Workspace(spark, source, target_path)
            .finished("calendar")
            .report["corrected_rows"]["cz"]
        )

    assert all(repair_and_get_counts(tiny, target).values())
    assert not any(repair_and_get_counts(target, tmp_path / "again").values())
    with pytest.raises(Refused):
        repair_calendar(spark, tiny, countries=["atlantis"])


def test_trim_removes_only_trailing_spaces(spark, make_world, target):
    brands = [" a b  ", "tab\t", "   ", None]
    source = make_world(
        item_dim=[{"i_item_sk": n, "i_brand": brand} for n, brand in enumerate(brands)],
        master_data=[
            {"kind": "reason", "name": "Late  "},
            {"kind": "term", "name": "typed  "},
        ],
    )
    trimmed_df = labels.trim_labels(spark, source, target)
    assert rows(trimmed_df, "i_item_sk", "i_brand") == list(
        enumerate([" a b", "tab\t", "", None])
    )
    assert rows(World.open(spark, target)["master_data"], "name") == [
        ("Late",),
        ("typed  ",),
    ]
    for column in ("i_colour", "i_item_sk"):
        with pytest.raises(Refused):
            labels.trim(Workspace(spark, source), {"item_dim": [column]})


def test_catalog_remaps_unknown_classes_and_quarantines_unmatched_items(
    spark, make_world, target
):
    taxonomy = [
        {"kind": "category", "sk": 1, "code": "Toys"},
        {"kind": "category", "sk": 2, "code": "Bare"},
    ]
    taxonomy += [
        {
            "kind": kind,
            "sk": 1,
            "parent_sk": 1,
            "code": "kites",
            "name": kind,
            "name_cs": {"brand": "Dráček"}.get(kind),
        }
        for kind in ("class", "brand", "product_line", "size", "container")
    ]
    classifications = [
        ("Toys ", " kites"),
        ("Toys", None),
        ("toys", "kites"),
        ("Bare", "x"),
        ("  ", "kites"),
        (None, None),
    ]
    items = [
        {"i_item_sk": n, "i_category": c, "i_class": k, "i_brand": "old"}
        for n, (c, k) in enumerate(classifications)
    ]
    source = make_world(item_dim=items, master_data=taxonomy)
    assert_matches_sql(enrich_catalog(spark, source, target), "enrich_catalog", source)

    world = World.open(spark, target)
    expected = [
        (n, category, "brand" if n < 2 else "old")
        for n, (category, _) in enumerate(classifications)
    ]
    assert rows(world["item_dim_en"], "i_item_sk", "i_category", "i_brand") == expected
    assert rows(world["catalog_quarantine"]) == [
        (2, "toys", "unknown_category"),
        (3, "Bare", "empty_list"),
    ]
    assert rows(world["folded_classes"]) == [("Toys", "", "kites", 1)]


def test_interrupted_rebuild_publishes_nothing_and_resumes(
    spark, tiny, target, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(labels, "trim", raise_connection_error)
        rebuild.rebuild_world(spark, tiny, target)
    workspace = Workspace(spark, tiny, target)
    staged_steps = workspace.staging().steps
    assert not workspace.steps and [step.name for step in staged_steps] == [
        "redate",
        "currency",
        "geography",
        "calendar",
    ]

    assert_matches_sql(
        rebuild.rebuild_world(spark, tiny, target), "rebuild_world", tiny
    )
    assert (
        World.open(spark, target).parts["sales_fact"]
        == staged_steps[1].replaced["sales_fact"]
    )
    with pytest.raises(Refused):
        rebuild.rebuild_world(spark, target)


def test_rebuild_detects_changed_keys(spark, tiny):
    world = World.open(spark, tiny)
    modified_world = world.with_tables(
        item_dim=world["item_dim"].withColumn("i_item_sk", F.col("i_item_sk") + 1)
    )
    with pytest.raises(CheckFailed, match=r"\['item_dim'\]"):
        rebuild.require_same_keys(world, modified_world)


def test_copies_match_templates_within_jitter_bounds(spark, tiny):
    expected = {
        tuple(row.values())[:6]: row
        for row in run_sql_file(SQL_FILES["unscaled_copies"], tiny).to_pylist()
    }
    copies = rows(extend_facts(spark, tiny))
    factors_by_key = {}
    assert len(copies) == len(expected)
    for *key, quantity, amount in copies:
        template = expected[tuple(key)]
        for scaled, original, unit in (
            (quantity, template["quantity"], 1),
            (amount, template["amount"], 0.01),
        ):
            assert (
                scaled is original is None
                or abs(scaled - original) <= 0.02 * abs(float(original)) + unit / 2
            )
        if amount and amount > 50:
            factors_by_key.setdefault(tuple(key[1:4]), []).append(
                float(amount / template["amount"])
            )
    assert all(
        max(factors) - min(factors) < 0.0003 for factors in factors_by_key.values()
    )
    assert (
        min(map(min, factors_by_key.values())) < 0.985
        and max(map(max, factors_by_key.values())) > 1.015
    )


def test_incremental_extension_matches_single_run_and_retraction_restores_facts(
    spark, tiny, target, tmp_path
):
    for until in (
        date(2026, 5, 31),
        date(2027, 3, 1),
        date(2027, 3, 1),
        date(2026, 2, 1),
    ):
        extend_facts(spark, tiny, target, until=until)
    copies_df = extend_facts(spark, tiny, tmp_path / "once", until=date(2027, 3, 1))
    incremental, single_run, original = (
        World.open(spark, path) for path in (target, tmp_path / "once", tiny)
    )
    assert all(
        has_same_rows(incremental[table], single_run[table])
        for table in (*FACT_TABLES, "week_ledger", "base_ends")
    )
    assert (
        sum(
            sum(week)
            for week in rows(
                single_run["week_ledger"], *[f"{fact}_rows" for fact in FACT_TABLES]
            )
        )
        == copies_df.count()
    )

    assert (
        sum(
            removed
            for (removed,) in rows(
                retract_extension(spark, tiny, target), "rows_removed"
            )
        )
        == copies_df.count()
    )
    assert set(rows(retract_extension(spark, tiny, target), "rows_removed")) == {(0,)}
    retracted = World.open(spark, target)
    assert all(has_same_rows(retracted[fact], original[fact]) for fact in FACT_TABLES)
    assert retracted["week_ledger"].isEmpty() and has_same_rows(
        retracted["base_ends"], single_run["base_ends"]
    )


def test_extension_rejects_invalid_end_date_or_template_year(spark, tiny):
    with pytest.raises(Refused, match="not in the calendar"):
        extend_facts(spark, tiny, until=date(2051, 1, 1))
    with pytest.raises(Refused, match="whole weeks"):
        extend_facts(spark, tiny, template_year=2023)


def test_extension_publishes_no_copies_on_key_collision(spark, make_world, target):
    template = {"sold_date_sk": date_key("2024-06-04")}
    source = make_world(
        sales_fact=[template, {"order_number": 200_000_001, "item_sk": 2}]
    )
    assert rows(extend_facts(spark, source), "order_number") == [
        (100_000_001,),
        (200_000_001,),
    ]
    append_file(source, "sales_fact", [{"order_number": 200_000_001}])
    with pytest.raises(CheckFailed, match="1 keys"):
        extend_facts(spark, source, target)
    assert World.open(spark, target)["sales_fact"].count() == 3


def test_bulk_jobs_preserve_year_partitioning(spark, make_world, target):
    sales = [
        {"order_number": n, "sold_date_sk": date_key(f"{year}-06-04")}
        for n, year in enumerate((2024, 2025))
    ]
    source = make_world(sales_fact=[*sales, {"order_number": 9, "sold_date_sk": None}])
    workspace = Workspace(spark, source, target)
    step = workspace.step("by_year")
    columns = workspace.world["sales_fact"].columns
    dated_df = workspace.world.dated("sales_fact", "left")
    step.replace(
        "sales_fact",
        dated_df.select(*columns, F.col("d_year").alias("period_year")),
        "period_year",
    )
    step.publish()
    for job in (localize_currency, extend_facts, delete_orders_cascade):
        job(spark, source, target)
    report_df = channel_revenue_monthly(spark, target, years=[2025])
    assert (
        rows(report_df) == [("web", 2025, 6, 230)]
        and World.open(spark, target)["sales_fact"].count() == 4
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*period_year#\d+ = 2025", get_query_plan(report_df)
    )


def test_week_numbers_follow_date_dim_when_weeks_start_on_monday(spark, make_world):
    calendar = [
        {**day, "d_week_seq": (day["d_date"].toordinal() - 1) // 7}
        for day in calendar_rows()
    ]
    days = (
        "2025-08-03",
        "2025-08-04",
        "2025-11-30",
        "2025-12-01",
    )  # weeks 31, 32, 48 and 49
    base_sale = {"channel": "marketplace", "warehouse_sk": 5}
    sales = [
        {**base_sale, "order_number": n, "sold_date_sk": date_key(day)}
        for n, day in enumerate(days)
    ]
    source = make_world(sales_fact=sales, date_dim=calendar)
    assert rows(delete_orders_cascade(spark, source), "order_number") == [(1,), (2,)]


def test_roll_forward_preserves_price_points_and_rebuilds_documents(
    spark, make_world, target, monkeypatch
):
    template = {"sold_date_sk": date_key("2024-06-04"), "quantity": 2}
    prices = [{"ext_sales_price": 100}, {"item_sk": 2, "ext_sales_price": 2}]
    source = make_world(
        sales_fact=[*[{**template, **line} for line in prices], {"order_number": 2}],
        customer_dim=[{}],
    )

    def raise_check_failed(_):
        raise CheckFailed("no price point")

    with monkeypatch.context() as patch, pytest.raises(CheckFailed):
        patch.setattr(roll, "require_price_points", raise_check_failed)
        roll.roll_world_forward(spark, source, target)
    assert not Workspace(spark, source, target).steps

    lines = rows(
        roll.roll_world_forward(spark, source, target),
        "document_number",
        "line_no",
        "placed_date",
        "amount",
    )
    expected_dates = {120_000_001: date(2025, 6, 3), 220_000_001: date(2026, 6, 2)}
    assert [line[:3] for line in lines] == [
        (number, n, day) for number, day in expected_dates.items() for n in (1, 2)
    ]
    assert all(2250 <= amount <= 2350 and amount % 10 == 0 for *_, amount in lines[::2])
    assert all(45 <= amount <= 47 and amount % 1 for *_, amount in lines[1::2])

    extended_df = roll.roll_world_forward(
        spark, source, target, until=date(2027, 7, 1), as_of=date(2027, 7, 1)
    )
    assert (
        rows(extended_df, "document_number", "line_no", "placed_date", "amount")[:-2]
        == lines
    )
    original_sales_df = World.open(spark, target)["sales_fact"].where(
        "order_number < 9"
    )
    assert rows(original_sales_df, "ext_sales_price") == [(46,), (230,), (2300,)]
    with pytest.raises(CheckFailed, match="sales_fact"):
        roll.require_price_points(
            World.open(spark, target).with_tables(
                sales_fact=spark.sql("SELECT 101.00 AS money")
            )
        )


def test_roll_forward_builds_order_lines_for_copied_sales(spark, tiny, target):
    result_df = roll.roll_world_forward(spark, tiny, target)
    assert result_df.dtypes[-2:] == [("quantity", "int"), ("amount", "decimal(14,2)")]
    conn = connect_duckdb(tiny)
    conn.execute("DROP VIEW sales_fact")
    conn.register("sales_fact", World.open(spark, target)["sales_fact"].toArrow())
    documents_sql = (
        SQL_FILES["build_order_documents"]
        .read_text()
        .replace("2026-01-05", "2026-11-02")
    )
    expected_sql = f"SELECT {', '.join(result_df.columns[:-1])} FROM ({documents_sql}) WHERE document_number >= 100000000"
    assert_tables_equal(
        result_df.drop("amount").toArrow(), conn.sql(expected_sql).to_arrow_table()
    )


def test_overwrite_updates_only_sampled_keys(spark, small, target):
    result_df = overwrite_sampled_slices(spark, small, target)
    assert_matches_sql(result_df, "overwritable_slices", small)
    before = World.open(spark, small)
    after = World.open(spark, target)
    for name, fact, fraction in (
        ("stock", "inventory", 0.7),
        ("reason", "returns_fact", 0.4),
    ):
        keys = result_df.where(F.col("target") == name).collect()
        assert abs(
            sum(key.chosen for key in keys) - fraction * len(keys)
        ) <= 2 * math.sqrt(len(keys))
        assert all(
            key.rows_changed == (key.differing_rows if key.chosen else 0)
            for key in keys
        )
        assert (
            after[fact].exceptAll(before[fact]).count()
            == sum(key.rows_changed for key in keys)
            > 0
        )
    assert set(
        rows(overwrite_sampled_slices(spark, small, target), "rows_changed")
    ) == {(0,)}


def test_order_deletion_cascades_to_returns(spark, small, target):
    result_df = delete_orders_cascade(spark, small, target)
    assert_matches_sql(result_df, "deletable_orders", small)
    orders = result_df.collect()
    deleted_orders = [order for order in orders if order.deleted]
    assert abs(len(deleted_orders) - 0.6 * len(orders)) <= 2 * math.sqrt(len(orders))
    assert all(
        order.rows_left == (0 if order.deleted else order.sale_rows + order.return_rows)
        for order in orders
    )

    assert not any(
        order.deleted for order in delete_orders_cascade(spark, small, target).collect()
    )
    before = World.open(spark, small)
    after = World.open(spark, target)
    for fact, column in (("sales_fact", "sale_rows"), ("returns_fact", "return_rows")):
        assert (
            before[fact].count() - after[fact].count()
            == sum(order[column] for order in deleted_orders)
            > 0
        )


def test_undo_is_not_published_if_stock_cannot_be_restored(spark, make_world, target):
    source = make_world(
        sales_order=[{}], sales_line=[{}], inventory=[{}, {"inv_item_sk": 2}]
    )
    top_up_stock(spark, source, target)
    workspace = Workspace(spark, source, target)
    step = workspace.step("unjournaled")
    step.replace("inventory", workspace.world["inventory"].where("inv_item_sk = 1"))
    step.publish()
    with pytest.raises(CheckFailed):
        undo_stock(spark, source, target)
    assert World.open(spark, target)["stock_journal"].count() == 1
