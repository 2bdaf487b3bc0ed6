import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SQL_FILES,
    TODAY,
    assert_matches_sql,
    connect_duckdb,
    date_key,
    days_ago,
    get_query_plan,
    price,
    rows,
    run_sql_file,
)
from tillcraft import World
from tillcraft.plans.model.cubes import (
    approx_buyers_cube,
    query_cube,
    product_drill,
    returns_cube,
    sales_cube,
)
from tillcraft.plans.model.entities import (
    ENTITIES,
    create_entity_views,
    join_related,
    scope_to_warehouses,
)
from tillcraft.plans.model.members import resolve_phrases
from tillcraft.plans.model.phases import order_line_phases
from tillcraft.plans.model.terms import POLICIES
from tillcraft.sources import world as world_module


def test_entity_views_expose_declared_attributes_and_exclude_profit(spark, tiny):
    create_entity_views(World.open(spark, tiny))
    for name, entity in ENTITIES.items():
        assert spark.table(name).columns == entity.attributes
    assert "net_profit" not in spark.table("sale").columns
    entity_sql = "SELECT year, sum(amount) FROM sale JOIN calendar_day USING (date_sk) WHERE channel = :c GROUP BY 1"
    table_sql = """SELECT d_year, sum(ext_sales_price) FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk
        WHERE channel = 'web' GROUP BY 1 ORDER BY 1"""
    assert (
        rows(spark.sql(entity_sql, args={"c": "web"}))
        == connect_duckdb(tiny).sql(table_sql).fetchall()
    )


def test_join_related_works_in_both_directions(spark, tiny):
    world = World.open(spark, tiny)
    child_to_parent = join_related(world, "order_line", ["order_header", "customer"])
    parent_to_child = join_related(world, "customer", ["order_header", "order_line"])
    expected = connect_duckdb(tiny).sql(
        """SELECT c_customer_id, sl_order_number, sl_line_no FROM sales_line
        JOIN sales_order ON so_order_number = sl_order_number JOIN customer_dim ON c_customer_sk = so_customer_sk"""
    )
    columns = ("customer_id", "order_number", "line_no")
    assert (
        rows(child_to_parent, *columns)
        == rows(parent_to_child, *columns)
        == sorted(expected.fetchall())
    )
    with pytest.raises(ValueError, match="not related"):
        join_related(world, "item", ["customer"])


def test_stock_is_additive_across_items_but_not_time(spark, make_world):
    snapshots = [
        ("2025-01-07", 1, 5),
        ("2025-01-14", 1, 7),
        ("2025-01-07", 2, 1),
        ("2025-02-04", 1, 2),
    ]
    inventory = [
        {"inv_date_sk": date_key(d), "inv_item_sk": i, "inv_quantity_on_hand": q}
        for d, i, q in snapshots
    ]
    world = World.open(spark, make_world(inventory=inventory))
    assert rows(query_cube(world, "snapshot", ["on_hand_qty"], ["month"])) == [
        (1, 8),
        (2, 2),
    ]
    assert rows(query_cube(world, "snapshot", ["on_hand_qty"])) == [(3,)]
    as_of_filter = {
        "day": lambda day: day <= F.lit(date(2025, 1, 10)),
        "warehouse_sk": 1,
    }
    assert rows(query_cube(world, "snapshot", ["on_hand_qty"], where=as_of_filter)) == [
        (6,)
    ]


def test_orders_are_counted_per_channel_and_unused_dimensions_drop_no_rows(
    spark, make_world
):
    sales = [
        {"channel": "web"},
        {"channel": "web", "item_sk": 2},
        {"channel": "store", "sold_date_sk": None},
    ]
    world = World.open(spark, make_world(sales_fact=sales))
    assert rows(query_cube(world, "sale", ["order_count", "line_count"])) == [(2, 3)]


@pytest.mark.parametrize(
    ("cube", "fact"), [(sales_cube, "sales_fact"), (returns_cube, "returns_fact")]
)
def test_cube_keeps_rows_with_null_and_unmatched_keys(spark, make_world, cube, fact):
    lines = [{"warehouse_sk": 1}, {"item_sk": 9, "warehouse_sk": 9}]
    lines += [{"channel": "store", "warehouse_sk": None, "store_sk": 1}]
    lines += [
        {
            "order_number": 2,
            "warehouse_sk": 1,
            "customer_sk": None,
            "sold_date_sk": None,
        }
    ]
    sites = [
        {"kind": kind, "sk": 1, "name": kind[0]} for kind in ("store", "warehouse")
    ]
    source = make_world(
        **{fact: lines}, item_dim=[{"i_category": "Toys "}], master_data=sites
    )
    expected_by_site = [
        ("s", None, 10, 1, 1, 1),
        (None, "w", 20, 2, 2, 2),
        (None, None, 10, 1, 1, 1),
    ]
    assert rows(cube(spark, source, by=["store", "warehouse"])) == expected_by_site
    pre_aggregated = cube(
        spark, source, by=["category", "city"], measures=["quantity", "line_count"]
    )
    assert rows(pre_aggregated) == [("Toys", None, 3, 3), (None, None, 1, 1)]
    assert sum(count for (count,) in rows(cube(spark, source), "line_count")) == 4


def test_aliases_resolve_to_plain_attribute_values(spark, make_world, tmp_path):
    phrases = ["Tržby  E-SHOP a e-shop", "trzni misto on hold", "shop", None]
    aliases = [
        ("e-shop", "channel", "web"),
        ("Tržní místo", "channel", "marketplace"),
        ("on hold", "status", "held"),
    ]
    aliases += [
        ("hold", "status", "held"),
        ("HOLD", "action", "hold"),
        (" ", "status", "blank"),
        ("hold on", "x", "y"),
    ]
    aliases_df = spark.createDataFrame(
        aliases, "alias string, attribute string, value string"
    )
    aliases_df.write.parquet(str(tmp_path / "aliases"))
    source = make_world(
        master_data=[{"kind": "term", "name": phrase} for phrase in phrases]
    )
    assert rows(resolve_phrases(spark, source, aliases=str(tmp_path / "aliases"))) == [
        (1, 2, 1, "channel", "web", "exact", False),
        (1, 4, 1, "channel", "web", "exact", False),
        (2, 1, 2, "channel", "marketplace", "folded", False),
        (2, 3, 2, "status", "held", "exact", False),
        (2, 4, 1, "action", "hold", "exact", True),
        (2, 4, 1, "status", "held", "exact", True),
    ]


def test_subtree_drill_down_matches_filtered_full_drill_down(spark, tiny):
    all_rows = rows(product_drill(spark, tiny))
    category = next(row[1] for row in all_rows if row[0] == 1 and row[1])
    assert rows(product_drill(spark, tiny, under=[category])) == [
        row for row in all_rows if row[1] == category
    ]


def test_warehouse_scope_filters_other_warehouses_and_keeps_store_sales(
    spark, make_world
):
    sales = [{"order_number": n, "warehouse_sk": n or None} for n in range(3)]
    sales += [{"channel": "store", "warehouse_sk": None}]
    world = scope_to_warehouses(
        World.open(
            spark, make_world(sales_fact=sales, inventory=[{}, {"inv_warehouse_sk": 2}])
        ),
        [2],
    )
    assert rows(world["sales_fact"], "channel", "warehouse_sk") == [
        ("store", None),
        ("web", 2),
    ]
    assert rows(world["inventory"], "inv_warehouse_sk") == [(2,)]


def test_approx_distinct_counts_are_within_five_percent(spark, skewed):
    exact_by_key = {
        tuple(row.values())[:4]: row
        for row in run_sql_file(SQL_FILES["exact_buyers_cube"], skewed).to_pylist()
    }
    estimates = rows(approx_buyers_cube(spark, skewed))
    assert {row[:4] for row in estimates} == set(exact_by_key)
    for *key, lines, buyers, orders in estimates:
        expected = exact_by_key[tuple(key)]
        assert lines == expected["line_count"]
        assert (buyers, orders) == pytest.approx(
            (expected["buyers"], expected["orders"]), rel=0.05, abs=3
        )


def test_order_line_phases_resolves_prices_and_stock(spark, make_world):
    placed_date = days_ago(20)
    source = make_world(
        sales_order=[{}, {"so_customer_sk": 2}],
        sales_line=[
            {},
            {"sl_line_no": 2, "sl_item_sk": 2},
            {"sl_order_number": 2},
            {"sl_order_number": 9},
        ],
        item_dim=[
            {
                "list_prices": [
                    price("10.01", placed_date, placed_date),
                    price("9.00"),
                    price("50", channel="store"),
                ]
            }
        ],
        customer_dim=[
            {
                "c_customer_sk": 2,
                "agreed_prices": [price("8", item_sk=1), price("99", None, item_sk=1)],
            }
        ],
        inventory=[
            {"inv_date_sk": date_key(placed_date), "inv_quantity_on_hand": 4},
            {"inv_date_sk": date_key(TODAY) + 9},
        ],
    )
    phases = order_line_phases(spark, source).withColumn(
        "applicable_price", F.col("applicable_price").cast("string")
    )
    columns = (
        "sl_order_number",
        "sl_line_no",
        "on_hand",
        "on_hand_when_sold",
        "applicable_price",
        "is_mispriced",
    )
    assert rows(phases, *columns) == [
        (1, 1, 0, 4, "10.01", False),
        (1, 2, 0, 0, None, True),
        (2, 1, 0, 4, "8.00", True),
        (9, 1, 0, 4, None, True),
    ]
    assert (
        get_query_plan(order_line_phases(spark, source)).count(
            "FileScan parquet [inv_date_sk"
        )
        == 1
    )


def test_czech_policy_scales_only_monetary_thresholds():
    czech = POLICIES["cz"]
    assert (czech.confirmation_threshold, czech.small_value, czech.care_threshold) == (
        1_250_000,
        375,
        12_500,
    )
    assert czech.abuse_share == POLICIES["us"].abuse_share


def test_sales_are_pre_aggregated_before_joining_large_customer_table(
    spark, skewed, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(world_module, "NARROW_SHARE", 0)
    cube = sales_cube(spark, skewed)
    plan_below_join = get_query_plan(cube).partition("customer_sk")[2]
    assert re.search(
        r"HashAggregate\(keys=\[[^]]*customer_sk[^]]*\], functions=\[.*partial_bit_or",
        plan_below_join,
    )
    assert "distinct" not in get_query_plan(cube)
    assert_matches_sql(cube, "sales_cube", skewed)
    assert_matches_sql(returns_cube(spark, skewed), "returns_cube", skewed)


def test_subtotals_count_distinct_orders_for_boundary_order_numbers(spark, make_world):
    order_numbers = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    sales = [
        {"order_number": number, "item_sk": item}
        for number in order_numbers
        for item in (1, 2)
    ]
    world = World.open(
        spark, make_world(sales_fact=[*sales, {"order_number": 0, "channel": "store"}])
    )
    assert rows(
        query_cube(
            world, "sale", ["order_count"], ["channel", "item_sk"], subtotals=True
        )
    ) == [
        (0, None, None, 9),
        (1, "store", None, 1),
        (1, "web", None, 8),
        (2, "store", 1, 1),
        (2, "web", 1, 8),
        (2, "web", 2, 8),
    ]
