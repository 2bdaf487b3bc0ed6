"""Tests for migrating a workspace to a new target."""

import pytest

from tests.support import (
    append_file,
    event,
    utc_timestamp,
    get_query_plan,
    rows,
    has_same_rows,
)
from tillcraft import Refused, Workspace, World
from tillcraft.plans.decisions.confirmations import morning_release
from tillcraft.plans.decisions.release import release_orders
from tillcraft.plans.worlds.carry import carry_over
from tillcraft.sources.keyed import build_keyed_copy
from tillcraft.sources.parts import BucketedTable
from tillcraft.streaming.events import stream_ingest_events


def test_jobs_resume_in_new_target_after_migration(spark, make_world, tmp_path):
    source = make_world(
        sales_order=[{}, {"so_value": 60_000}],
        event_feed=[event("order_placed", 1, "2026-01-02 10:00:00+01")],
        task_reply=[
            {
                "task": "release",
                "order_number": 2,
                "choice": "approved",
                "replied_at": utc_timestamp("2026-01-06"),
            }
        ],
    )
    old_target = tmp_path / "old"
    new_target = tmp_path / "new"
    stream_ingest_events(spark, source, old_target)
    decisions = rows(release_orders(spark, source, old_target))
    for _ in range(2):
        assert ("task_register", 1) in rows(carry_over(spark, old_target, new_target))

    assert rows(release_orders(spark, source, new_target)) == decisions
    assert len(Workspace(spark, source, new_target).steps) == 1
    append_file(
        source, "event_feed", [event("order_placed", 2, "2026-01-02 10:00:00+01")]
    )
    assert rows(stream_ingest_events(spark, source, new_target), "event_key") == [
        (1,),
        (2,),
    ]
    confirmations_df = morning_release(
        spark, source, new_target, at=utc_timestamp("2026-01-06 05:00")
    )
    assert rows(confirmations_df, "so_order_number", "outcome", "order_state") == [
        (2, "approved", "released")
    ]
    with pytest.raises(Refused):
        carry_over(spark, new_target, old_target)


def test_migration_compacts_batches_and_preserves_table_layout(spark, tiny, tmp_path):
    old_workspace = Workspace(spark, tiny, tmp_path / "old")
    for batch_id in range(6):
        step = old_workspace.once(f"feed/{batch_id}", micro_batch=True)
        step.supersede("versions", spark.range(3), "version")
        step.append(
            "by_parity",
            spark.range(batch_id).selectExpr("id", "id % 2 AS parity"),
            "parity",
        )
        step.append("inventory", old_workspace.origin["inventory"].limit(1))
        step.mark(clock=batch_id)
        step.publish()
    step = old_workspace.step("layouts")
    step.replace(
        "bucketed",
        BucketedTable(spark.range(20), ["id"], 2, overflow=spark.range(20, 25)),
    )
    build_keyed_copy(step, old_workspace.world, "versions", "id")
    step.publish()

    tables = [
        table
        for (table,) in rows(
            carry_over(spark, old_workspace.root, tmp_path / "new"), "table_name"
        )
    ]
    new_workspace = Workspace(spark, tiny, tmp_path / "new")
    assert tables == ["bucketed", "by_parity", "inventory", "versions"]
    assert all(
        has_same_rows(new_workspace.world[table], old_workspace.world[table])
        for table in tables
    )
    assert [len(new_workspace.world.parts[table]) for table in tables] == [
        2,
        1,
        2,
        1,
    ] and new_workspace.world.parts["bucketed"][0].buckets
    assert not any(
        part.path.startswith(old_workspace.root)
        for parts in new_workspace.world.parts.values()
        for part in parts
    )
    assert "PartitionFilters: [isnotnull(parity" in get_query_plan(
        new_workspace.world["by_parity"].where("parity = 1")
    )
    assert (
        new_workspace.world.marks == {"clock": 5}
        and not new_workspace.finished("feed/0")
        and new_workspace.finished("layouts")
    )

    step = new_workspace.step("more")
    step.supersede("versions", spark.range(99, 100), "version")
    step.publish()
    assert (
        World.open(spark, new_workspace.root)["versions"]
        .orderBy("version")
        .tail(1)[0]
        .id
        == 99
    )
