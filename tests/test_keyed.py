"""Tests for keyed runs: work lists, and the bucketed table copies and timers that limit how much data is scanned."""

import os
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    SQL_FILES,
    append_file,
    get_bytes_read,
    connect_duckdb,
    event,
    utc_timestamp,
    get_query_plan,
    overwrite_first_file,
    rows,
    run_sql_file,
)
from tillcraft import Refused, Workspace, World
from tillcraft.plans.decisions.confirmations import morning_release
from tillcraft.plans.decisions.dockets import WorkList
from tillcraft.plans.decisions.focus import prune_to_cases
from tillcraft.plans.decisions.layout import refresh_layout
from tillcraft.plans.decisions.work_lists import KEYED_JOBS, decide_keys
from tillcraft.plans.ledger.tasks import CARE_CASE, CONFIRMATION
from tillcraft.sources import keyed
from tillcraft.sources.keyed import KeyedCopy, refresh_keyed_copy, build_keyed_copy
from tillcraft.sources.schemas import SCHEMAS
from tillcraft.sources.timers import TimerStore
from tillcraft.streaming.decisions import stream_release_on_placement
from tillcraft.streaming.lifecycle import stream_return_lifecycle
from tillcraft.streaming.runner import TriggerConfig

# Key columns to offset in each replica, so that a scaled dataset has more distinct orders, customers and items.
SCALED_KEY_COLUMNS = {
    "sales_order": ("so_order_number", "so_customer_sk"),
    "sales_line": ("sl_order_number", "sl_customer_sk", "sl_item_sk"),
    "customer_dim": ("c_customer_sk",),
    "item_dim": ("i_item_sk",),
    "inventory": ("inv_item_sk",),
}


def write_scaled_dataset(source: str, output_dir: Path, scale_factor: int) -> Path:
    """Copy the source dataset without its event feed, replicating the ``SCALED_KEY_COLUMNS`` tables with offset keys."""
    output_dir.mkdir()
    with connect_duckdb(source) as connection:
        for table in SCHEMAS.keys() - {"event_feed"}:
            offset_keys = ", ".join(
                f"{key} + n * 10_000_000 AS {key}"
                for key in SCALED_KEY_COLUMNS.get(table, ())
            )
            query = (
                f"SELECT t.* REPLACE ({offset_keys}) FROM {table} t, range({scale_factor}) r(n)"
                if offset_keys
                else f"FROM {table}"
            )
            connection.sql(f"COPY ({query}) TO '{output_dir / table}.parquet'")
    return output_dir


def test_bytes_read_per_event_stay_flat_on_10x_dataset(spark, small, tmp_path):
    routes = (
        run_sql_file(SQL_FILES["release_orders"], small)
        .sort_by("so_order_number")
        .to_pylist()
    )
    order_number = next(
        row["so_order_number"] for row in routes if row["route"] == "release"
    )

    def measure_bytes_read(scale_factor: int, use_layout: bool) -> int:
        source = write_scaled_dataset(
            small, tmp_path / f"{scale_factor}-{use_layout}", scale_factor
        )
        append_file(
            source,
            "event_feed",
            [event("order_placed", order_number, "2026-01-05 10:00:00+01")],
        )
        workspace = Workspace(spark, source)
        if use_layout:
            refresh_layout(workspace, bucket_bytes=100_000)
        bytes_before = get_bytes_read(spark)
        assert rows(
            stream_release_on_placement(spark, source, workspace.root), "route"
        ) == [("release",)]
        return get_bytes_read(spark) - bytes_before

    small_bytes = measure_bytes_read(10, True)
    large_bytes = measure_bytes_read(100, True)
    full_scan_bytes = measure_bytes_read(100, False)
    assert large_bytes < 1.25 * small_bytes and full_scan_bytes > 3 * large_bytes


def test_keyed_copy_lookups_include_new_and_overwritten_files(
    spark, make_world, target, monkeypatch
):
    source = make_world(sales_order=[{"so_customer_sk": n % 20} for n in range(1, 41)])
    workspace = Workspace(spark, source, target)
    key_columns = ("so_order_number", "so_customer_sk")
    step = workspace.step("layout")
    for key in key_columns:
        build_keyed_copy(step, workspace.world, "sales_order", key, bucket_bytes=1000)
    step.publish()

    def look_up_orders() -> tuple[list[int], bool]:
        join_keys = {"sales_order": dict.fromkeys(key_columns, ["id"])}
        orders_df = prune_to_cases(
            World.open(spark, target), spark.range(7, 8), join_keys
        )["sales_order"]
        return [
            number for (number,) in rows(orders_df, "so_order_number")
        ], "key_bucket" in get_query_plan(orders_df)

    assert look_up_orders() == ([7, 27], True)
    append_file(
        source,
        "sales_order",
        [{"so_order_number": 41, "so_customer_sk": 7}, {"so_order_number": 42}],
    )
    step = workspace.step("append")
    step.append(
        "sales_order",
        workspace.world["sales_order"].where("so_order_number = 27").replace(27, 43),
    )
    step.publish()
    assert look_up_orders() == ([7, 27, 41, 43], True)
    overwrite_first_file(source, "sales_order", [{}])
    assert look_up_orders() == ([41, 43], True)
    monkeypatch.setattr(keyed, "MAX_CHANGED_FILES", 2)
    assert look_up_orders() == ([1, 41, 42, 43], False)


def numbered(first: int, last: int) -> list[dict]:
    return [{"so_order_number": number} for number in range(first, last + 1)]


def refresh_orders_copy(spark, source: str, target: str) -> list[int]:
    """Refresh the keyed copy of ``sales_order`` and return the row count of each of its directories."""
    workspace = Workspace(spark, source, target)
    step = workspace.step("layout")
    refresh_keyed_copy(
        step, workspace.world, "sales_order", "so_order_number", bucket_bytes=5000
    )
    step.publish()
    return [
        part.rows for part in workspace.world.parts["sales_order_by_so_order_number"]
    ]


def read_via_copy(spark, target: str) -> tuple[list[int], int]:
    """Return all order numbers visible through the keyed copy, and the bytes read from files outside the copy."""
    keyed_copy = KeyedCopy.find(
        World.open(spark, target), "sales_order", "so_order_number"
    )
    return [
        number
        for (number,) in rows(
            keyed_copy.read(range(keyed_copy.buckets)), "so_order_number"
        )
    ], keyed_copy.recent_bytes


def test_rereads_only_overwritten_file_with_same_size_and_older_mtime(
    spark, make_world, target
):
    source = make_world(sales_order=numbered(1, 1))
    append_file(source, "sales_order", numbered(2, 2))
    refresh_orders_copy(spark, source, target)
    overwritten_file, unchanged_file = sorted(
        Path(source, "sales_order.parquet").iterdir()
    )
    file_size = overwritten_file.stat().st_size
    original_stat = unchanged_file.stat()
    overwrite_first_file(source, "sales_order", numbered(3, 3))
    os.utime(overwritten_file, (1e9, 1e9))
    # Corrupt the other file but preserve its size and mtime, so any attempt to read it fails the test.
    unchanged_file.write_bytes(bytes(original_stat.st_size))
    os.utime(unchanged_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert read_via_copy(spark, target) == ([2, 3], file_size)


def test_keyed_copy_refreshes_incrementally_until_size_would_double(
    spark, make_world, target
):
    source = make_world(sales_order=numbered(1, 10))
    for first in (11, 21):
        append_file(source, "sales_order", numbered(first, first + 9))
    assert (
        refresh_orders_copy(spark, source, target)
        == refresh_orders_copy(spark, source, target)
        == [30]
    )

    append_file(source, "sales_order", numbered(31, 32))
    overwrite_first_file(source, "sales_order", numbered(8, 10))
    assert refresh_orders_copy(spark, source, target) == [30, 5]
    assert read_via_copy(spark, target) == (list(range(8, 33)), 0)

    for number in (33, 34):
        append_file(source, "sales_order", numbered(number, number))
    assert refresh_orders_copy(spark, source, target) == [27]
    assert read_via_copy(spark, target) == (list(range(8, 35)), 0)


def test_task_replies_are_looked_up_by_subject_key(spark, make_world, target):
    approval = {
        "task": "release",
        "choice": "approved",
        "replied_at": utc_timestamp("2026-01-05 12:00"),
    }
    replies = [
        {**approval, "order_number": 1},
        {**approval, "order_number": 9},
        {"line_id": 1},
        {"line_id": 9},
    ]
    source = make_world(sales_order=[{"so_value": 60_000}], task_reply=replies)
    workspace = Workspace(spark, source, target)
    step = workspace.step("layout")
    for task in (CONFIRMATION, CARE_CASE):
        build_keyed_copy(
            step, workspace.world, "task_reply", task.reply_key, bucket_bytes=500
        )
    step.publish()
    for task, reply_id in ((CONFIRMATION, 1), (CARE_CASE, 3)):
        replies_df = task.replies(workspace.world, spark.range(1, 2))
        assert rows(replies_df, "subject_key", "reply_id") == [
            (1, reply_id)
        ] and "key_bucket" in get_query_plan(replies_df)
    for day, outcome in (("05", "open"), ("06", "approved")):
        confirmations_df = morning_release(
            spark, source, target, at=utc_timestamp(f"2026-01-{day} 05:00")
        )
        assert rows(confirmations_df, "outcome") == [(outcome,)]


def test_stream_builds_keyed_copy_of_history_and_still_deduplicates_events(
    spark, make_world, target
):
    feed = [event("line_received", n, "2026-01-02 10:00:00+01") for n in (1, 2)]
    source = make_world(
        event_feed=feed[:1], return_request_line=[{"rl_way": "exchange"}] * 2
    )
    stream_return_lifecycle(spark, source, target)
    append_file(
        source,
        "event_feed",
        [*feed, event("order_placed", 1, "2026-03-01 10:00:00+01")],
    )
    states_df = stream_return_lifecycle(
        spark, source, target, pace=TriggerConfig(lay_out_every=1)
    )
    assert rows(states_df, "rl_line_id", "state") == [
        (1, "not_returned"),
        (2, "not_returned"),
    ]
    world = World.open(spark, target)
    assert world["lifecycle_events"].count() == 2
    assert KeyedCopy.find(world, "lifecycle_events", "event_key").rows.count() == 1


def test_timers_fire_once_and_use_partition_pruning(spark, tiny, target):
    workspace = Workspace(spark, tiny, target)
    timers = TimerStore("alarms")
    seconds_per_day = 86_400

    def set_and_advance(timers_sql: str, now: int) -> list[int]:
        step = workspace.step("tick")
        timers.set(step, workspace.world, spark.sql(timers_sql))
        fired_df = timers.waiting(step.world, now)
        assert "PartitionFilters: [isnotnull(due_day" in get_query_plan(fired_df)
        timers.advance(step, workspace.world, now)
        step.publish()
        return [key for (key,) in rows(fired_df)]

    assert set_and_advance(
        f"SELECT id, timestamp_seconds(id * {seconds_per_day}) FROM range(1, 9)",
        3 * seconds_per_day,
    ) == [1, 2]
    assert set_and_advance(
        "VALUES (20L, timestamp_seconds(5)), (21L, NULL)", 4 * seconds_per_day + 1
    ) == [3, 4, 20]
    assert rows(timers.waiting(workspace.world)) == [(5,), (6,), (7,), (8,), (21,)]
    assert rows(workspace.world["alarms"].where("key = 20"), "due_day") == [
        (date(1970, 1, 4),)
    ]


@pytest.mark.parametrize("job", KEYED_JOBS)
def test_keyed_run_routes_match_full_run(spark, skewed, target, job):
    recipe = KEYED_JOBS[job]
    world = World.open(spark, skewed)
    keys_df = (
        world[recipe.moves]
        .select(recipe.key)
        .where(f"{recipe.key} % 2 = 0")
        .union(spark.range(-1, 0))
    )
    routes = [
        (row[recipe.key], row["route"])
        for row in run_sql_file(SQL_FILES[job], skewed).to_pylist()
    ]
    expected = {(key, route, "routed") for key, route in routes if key % 2 == 0}
    unrouted_keys = {key for (key,) in rows(keys_df)} - dict(routes).keys()
    expected |= {
        (key, None, "unknown" if key < 0 else "no_route") for key in unrouted_keys
    }
    result = rows(
        decide_keys(spark, skewed, target, job=job, keys=keys_df),
        "subject_key",
        "route",
        "status",
    )
    assert set(result) == expected and len(result) == len(expected)
    updates_df = World.open(spark, target)[
        "order_moves" if job == "release_orders" else "line_moves"
    ]
    assert {key % 2 for (key,) in rows(updates_df, recipe.key)} == {0}


def test_large_work_list_is_not_stored_in_step_log_and_retry_is_idempotent(
    spark, make_world, target
):
    source = make_world(sales_order=[{}] * 3)
    keys_df = spark.range(2, 1_000_002)
    for input_df in (
        keys_df,
        keys_df.union(keys_df).union(spark.sql("SELECT NULL")).repartition(5),
    ):
        result_df = decide_keys(
            spark, source, target, job="release_orders", keys=input_df
        )
        assert rows(result_df.groupBy("status").count()) == [
            ("routed", 2),
            ("unknown", 999_998),
        ]
    (step_file,) = Path(target, "_steps").glob("*.json")
    assert step_file.stat().st_size < 20_000


def test_empty_work_list_is_noop_and_list_fingerprint_matches_dataframe(
    spark, make_world, target
):
    assert decide_keys(
        spark,
        make_world(sales_order=[{}]),
        target,
        job="release_orders",
        keys=spark.range(0),
    ).isEmpty()
    assert World.open(spark, target)["order_moves"].isEmpty()
    fingerprints = [
        WorkList.of(spark, keys).fingerprint
        for keys in ([2, 1, 2], spark.range(1, 3), [0, 3], [])
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 3
    with pytest.raises(Refused):
        WorkList.of(spark, spark.sql("SELECT 1, 2"))
