import os
from datetime import date
from pathlib import Path

from tests.support import (
    append_file,
    utc_timestamp,
    obligation,
    overwrite_first_file,
    rows,
    has_same_rows,
)
from tillcraft import Workspace, World
from tillcraft.plans.decisions.backlog import (
    apply_order_transitions,
    plan_return_actions,
    update_obligations,
)
from tillcraft.plans.ledger.entries import ledger_entries
from tillcraft.plans.ledger.history import (
    upsert_verdicts,
    notification_digest,
    record_verdicts,
)


def verdict(recipe: str, key: int, route: str | None, **fields) -> dict:
    subject = (
        f'{{"{"order_number" if recipe == "release_order" else "line_id"}":{key}}}'
    )
    return {
        "entry_type": "verdict",
        "recipe": recipe,
        "subject": subject,
        "route": route,
        **fields,
    }


def test_verdict_upsert_is_idempotent_and_order_independent(spark, make_world, target):
    ledger = [
        verdict("settle", 1, "closed", reason="first try"),
        verdict(
            "settle", 1, "closed", reason=None, written_at=utc_timestamp("2026-01-02")
        ),
        verdict("settle", 2, "closed", written_at=utc_timestamp("2025-12-28")),
        verdict("settle", 3, None, written_at=utc_timestamp("2025-12-28")),
    ]
    source = make_world(run_ledger=ledger)
    history = record_verdicts(spark, source, target)
    assert rows(history, "entry_id", "reason") == [(2, None), (3, None)]
    assert rows(World.open(spark, target)["verdict_quarantine"], "entry_id") == [(4,)]

    workspace = Workspace(spark, source)
    for condition in ("entry_id > 1", "entry_id < 4", "entry_id = 1"):
        upsert_verdicts(
            workspace,
            ledger_entries(workspace.world, "verdict").where(condition),
            "load",
        )
    assert has_same_rows(workspace.world["verdict_history"], history)


def test_transitions_use_latest_run_and_are_recorded_once(spark, make_world, target):
    routes = [
        (1, "hold_ar"),
        (1, "hold_sales"),
        (2, "hold_sales"),
        (3, "release_confirmed"),
    ]
    routes += [(4, "release"), (9, "release")]
    source = make_world(
        sales_order=[
            {},
            {"so_state": "held", "so_held_for": "AR"},
            {},
            {"so_state": "cancelled"},
            {},
        ],
        run_ledger=[
            verdict("release_order", order, route, run_id=2) for order, route in routes
        ]
        + [verdict("release_order", 3, "hold_ar", run_id=1)],
    )
    assert rows(apply_order_transitions(spark, source, target)) == [
        (1, "placed", "applied", "held", "both"),
        (2, "held", "silent", "held", "Sales"),
        (3, "placed", "waiting", "placed", None),
        (4, "cancelled", "rejected", "cancelled", None),
        (5, "placed", "untouched", "placed", None),
    ]
    apply_order_transitions(spark, source, target)
    world = World.open(spark, target)
    assert rows(world["order_transitions"]) == [(1, 2, "placed", "held", "both")]
    assert rows(world["rejected_transitions"]) == [(4, 2, "cancelled", "released")]
    assert rows(world["unmatched_decisions"], "subject") == [('{"order_number":9}',)]


def test_retry_does_not_reject_already_applied_releases(spark, make_world, target):
    source = make_world(
        sales_order=[{}], run_ledger=[verdict("release_order", 1, "release")]
    )
    for _ in range(2):
        apply_order_transitions(spark, source, target)
    world = World.open(spark, target)
    assert rows(world["order_transitions"]) == [(1, 1, "placed", "released", None)]
    assert world["rejected_transitions"].isEmpty()


def test_incremental_load_writes_only_new_verdicts(spark, make_world, target):
    ledger = [
        verdict("settle", n, "closed", written_at=utc_timestamp("2026-01-02"))
        for n in range(50)
    ]
    source = make_world(run_ledger=ledger)
    record_verdicts(spark, source, target)
    append_file(
        source,
        "run_ledger",
        [
            verdict(
                "settle",
                99,
                "closed",
                entry_id=99,
                written_at=utc_timestamp("2026-01-03"),
            )
        ],
    )
    assert record_verdicts(spark, source, target).count() == 51
    assert Workspace(spark, source, target).steps[-1].rows("verdict_history") == 1


def test_ledger_files_are_reread_only_when_modified(spark, make_world, target):
    source = make_world(run_ledger=[verdict("settle", 1, "closed")])
    record_verdicts(spark, source, target)
    # Corrupt the already merged file but preserve its size and mtime, so the next run fails if it reopens the file.
    merged_file = Path(source, "run_ledger.parquet", "0000.parquet")
    original_stat = merged_file.stat()
    merged_file.write_bytes(bytes(original_stat.st_size))
    os.utime(merged_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    append_file(source, "run_ledger", [verdict("settle", 2, "closed", entry_id=2)])
    assert rows(record_verdicts(spark, source, target), "entry_id") == [(1,), (2,)]
    overwrite_first_file(
        source, "run_ledger", [verdict("settle", 3, "closed", entry_id=3)]
    )
    assert rows(record_verdicts(spark, source, target), "entry_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_late_arriving_verdicts_are_loaded(spark, make_world, target):
    source = make_world(
        run_ledger=[
            verdict("settle", 1, "closed", written_at=utc_timestamp("2040-01-01"))
        ]
    )
    record_verdicts(spark, source, target)
    late_verdicts = [
        verdict(
            "settle", 2, "closed", entry_id=2, written_at=utc_timestamp("2025-12-27")
        ),
        verdict(
            "settle", 3, "closed", entry_id=3, written_at=utc_timestamp("2024-01-01")
        ),
        verdict(
            "settle", 4, "closed", entry_id=4, written_at=utc_timestamp("2026-01-06")
        ),
        verdict("settle", 5, "closed", entry_id=5, written_at=None),
        verdict("settle", 6, None, entry_id=6, written_at=utc_timestamp("2025-12-27")),
    ]
    append_file(source, "run_ledger", late_verdicts)
    for expected_rows_written in (4, 0):
        assert rows(record_verdicts(spark, source, target), "entry_id") == [
            (n,) for n in range(1, 6)
        ]
        workspace = Workspace(spark, source, target)
        assert rows(workspace.world["verdict_quarantine"], "entry_id") == [(6,)]
        assert workspace.steps[-1].rows("verdict_history") == expected_rows_written


def test_retry_does_not_rewrite_initial_load(spark, make_world, target):
    source = make_world(run_ledger=[verdict("settle", n, "closed") for n in range(50)])
    for entry_id, day in ((98, "2026-01-03"), (99, "2026-01-04")):
        append_file(
            source,
            "run_ledger",
            [
                verdict(
                    "settle",
                    77,
                    "closed",
                    entry_id=entry_id,
                    written_at=utc_timestamp(day),
                )
            ],
        )
        history = record_verdicts(spark, source, target)
        assert rows(history, "entry_id") == [(n,) for n in [*range(1, 51), entry_id]]
    workspace = Workspace(spark, source, target)
    assert (
        workspace.steps[0].appended["verdict_history"][0]
        in workspace.world.parts["verdict_history"]
    )
    assert (
        sum(part.rows for part in workspace.steps[-1].appended["verdict_history"]) == 1
    )


def test_retry_is_appended_and_deduplicated_on_read(spark, make_world, target):
    source = make_world(run_ledger=[verdict("settle", n, "closed") for n in range(50)])
    record_verdicts(spark, source, target)
    append_file(
        source,
        "run_ledger",
        [
            verdict(
                "settle",
                0,
                "closed",
                entry_id=51,
                written_at=utc_timestamp("2026-01-03"),
            )
        ],
    )
    history = record_verdicts(spark, source, target)
    assert rows(history, "entry_id") == [(n,) for n in range(2, 52)]
    assert has_same_rows(World.open(spark, target)["verdict_history"], history)
    step = Workspace(spark, source, target).steps[-1]
    assert (step.rows("verdict_history"), list(step.replaced)) == (1, [])


def test_obligation_for_received_payment_is_created_as_fulfilled(spark, make_world):
    routes = [
        (1, "money_received"),
        (1, "credit_note_issued"),
        (2, "credit_note_issued"),
    ]
    source = make_world(
        run_ledger=[verdict("settle", *line_route) for line_route in routes]
    )
    assert rows(
        update_obligations(spark, source), "subject", "kind", "due", "state", "change"
    ) == [
        ('{"line_id":1}', "payment", date(2026, 1, 12), "fulfilled", "opened"),
        ('{"line_id":2}', "payment", date(2026, 1, 12), "open", "opened"),
    ]


def test_return_actions_are_planned_only_for_new_verdicts(spark, make_world, target):
    source = make_world(
        run_ledger=[
            verdict(
                "decide_return",
                1,
                "to_customer_care",
                as_of=utc_timestamp("2025-12-23 23:30"),
            )
        ]
    )
    assert rows(plan_return_actions(spark, source, target), "action", "due") == [
        ("decide_way", date(2025, 12, 29))
    ]
    append_file(
        source,
        "run_ledger",
        [verdict("decide_return", 2, "reject_late", entry_id=2, run_id=2)],
    )
    assert plan_return_actions(spark, source, target).count() == 3
    (sentence,) = rows(
        World.open(spark, target)["outbox"].where("run_id = 1"), "sentence"
    )[0]
    assert sentence.endswith(
        "move it to settling, due 2025-12-29, once approved by customer_care"
    )


def test_update_obligations_is_idempotent(spark, make_world, target):
    ledger = [
        obligation(1, "inbound"),
        obligation(2, "inbound"),
        obligation(3, "payment", state="cancelled"),
    ]
    ledger += [
        verdict("monitor_inbound", 1, route)
        for route in ("complete", "expired", "complete")
    ]
    ledger += [
        verdict("monitor_inbound", 2, "expired"),
        verdict("settle", 3, "credit_note_issued"),
    ]
    source = make_world(
        run_ledger=ledger, return_request_line=[{"rl_way": "refund_after_return"}]
    )
    expected = [
        (1, "inbound", "fulfilled"),
        (2, "inbound", "cancelled"),
        (3, "payment", "cancelled"),
    ]
    expected += [(None, "credit_note", "open")]
    for changes in (("ended", "ended", "kept", "opened"), ("kept",) * 4):
        result = rows(
            update_obligations(spark, source, target),
            "entry_id",
            "kind",
            "state",
            "change",
        )
        assert result == [
            (*row, change) for row, change in zip(expected, changes, strict=True)
        ]


def test_digest_retains_all_distinct_subjects(spark, make_world, target):
    source = make_world(
        run_ledger=[
            verdict("release_order", order % 3000, "hold_ar") for order in range(4000)
        ]
    )
    assert rows(notification_digest(spark, source, target), "role", "notices") == [
        ("ar", 3000)
    ]
    assert World.open(spark, target)["outbox_digest_subjects"].count() == 3000
