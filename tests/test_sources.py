from datetime import date
from pathlib import Path
from threading import Event
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tests.support import rows, has_same_rows
from tillcraft import Refused, Workspace, World
from tillcraft.operators.ordering import with_global_row_number
from tillcraft.sources import workspace as workspace_module
from tillcraft.sources import world as world_module
from tillcraft.sources.scratch import materialize, scratch_scope, get_shared_folder


def publish(workspace, name, **tables):
    step = workspace.step(name)
    for table_name, df in tables.items():
        step.replace(table_name, df)
    step.publish()


def test_target_overlays_source_dataset(spark, tiny, tmp_path):
    first = Workspace(spark, tiny, tmp_path / "first")
    publish(
        first, "one", numbers=spark.range(3), item_dim=first.world["item_dim"].limit(1)
    )
    second = Workspace(spark, tmp_path / "first", tmp_path / "second")
    step = second.step("two")
    step.append("numbers", spark.range(3, 5))
    step.mark(colour="blue")
    step.publish(note=1)

    world = World.open(spark, tmp_path / "second")
    assert (world["numbers"].count(), world["item_dim"].count(), world.marks) == (
        5,
        1,
        {"colour": "blue"},
    )
    assert has_same_rows(world["customer_dim"], World.open(spark, tiny)["customer_dim"])
    assert World.open(spark, tmp_path / "first")["numbers"].count() == 3
    assert (second.finished("two").rows("numbers"), second.finished("two").report) == (
        2,
        {"note": 1},
    )


def test_step_publishes_tables_atomically(spark, tiny, target):
    workspace = Workspace(spark, tiny, target)
    publish(workspace, "good", a=spark.range(1))
    with pytest.raises(PySparkException):
        publish(
            workspace,
            "bad",
            a=spark.range(2),
            b=spark.range(1).selectExpr("int(raise_error('lost')) AS x"),
        )
    world = World.open(spark, target)
    assert world["a"].count() == 1 and "b" not in world
    assert world.parts["a"] == workspace.finished("good").replaced["a"]
    assert len(workspace.files.names(f"{workspace.root}/tables/a")) == 2


def test_reading_staged_table_does_not_block_on_other_writes(
    spark, tiny, target, monkeypatch
):
    resume_write = Event()
    write_part = workspace_module.write_part

    def blocking_write_part(df, path, partition_by):
        assert "/slow/" not in path or resume_write.wait(120)
        return write_part(df, path, partition_by)

    monkeypatch.setattr(workspace_module, "write_part", blocking_write_part)
    step = Workspace(spark, tiny, target).step("both")
    step.append("slow", spark.range(5))
    step.append("quick", spark.range(2))
    step.append("quick", spark.range(7, 8))
    assert (rows(step.added("quick")), step.rows("quick")) == ([(7,)], 3)
    resume_write.set()
    step.publish()
    assert World.open(spark, target)["slow"].count() == 5


def test_task_retries_do_not_affect_row_counts_or_row_numbers(spark, tiny, target):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("the executor went away")

    flaky_df = spark.range(60_000, numPartitions=3).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    workspace = Workspace(spark, tiny, target)
    publish(
        workspace,
        "retried",
        plain=flaky_df,
        numbered=with_global_row_number(flaky_df, ["id"], "n", start=0),
    )
    assert (
        workspace.finished("retried").rows("plain")
        == workspace.world["plain"].count()
        == 60_000
    )
    assert workspace.world["numbered"].where("n = id").count() == 60_000


def test_step_runs_once_until_workspace_is_reset(spark, tiny, small, target):
    Workspace(spark, tiny, target).once("build", as_of=date(2026, 1, 5)).publish()
    workspace = Workspace(spark, tiny, target)
    assert workspace.once("build", as_of=date(2026, 1, 5)) is None
    with pytest.raises(Refused):
        workspace.once("build", as_of=date(2026, 1, 6))
    with pytest.raises(Refused):
        Workspace(spark, small, target)
    workspace.reset()
    assert Workspace(spark, tiny, target).once("build", as_of=date(2026, 1, 6))


def test_second_concurrent_writer_fails(spark, tiny, target):
    first = Workspace(spark, tiny, target)
    second = Workspace(spark, tiny, target)
    first.step("a").publish()
    with pytest.raises(FileExistsError):
        second.step("b").publish()


def test_partitioned_appends_read_as_one_table_and_can_be_replaced(spark, tiny, target):
    workspace = Workspace(spark, tiny, target)
    for start, end in ((0, 4), (4, 4), (4, 6)):
        step = workspace.step("more")
        step.append(
            "numbers",
            spark.range(start, end).selectExpr("id", "nullif(id % 3, 0) AS part"),
            "part",
        )
        step.publish()
    expected = [(n, n % 3 or None) for n in range(6)]
    assert rows(workspace.world["numbers"]) == expected
    step = workspace.step("rewrite")
    step.replace("numbers", workspace.world["numbers"], "part")
    step.publish()
    assert len(workspace.world.parts["numbers"]) == 1
    assert rows(World.open(spark, target)["numbers"]) == expected


def test_csv_exports_round_trip_in_order(spark, tiny, target):
    texts = [
        "",
        None,
        " padded ",
        'say "hi", twice',
        "two\nlines",
        "žluťoučký",
        "back\\slash",
    ]
    df = spark.createDataFrame(list(enumerate(texts))[::-1], "n int, text string")
    workspace = Workspace(spark, tiny, target)
    step = workspace.step("export")
    step.export("texts", df, ["n"])
    step.export("nothing", df.limit(0), ["n"])
    step.publish()

    def read_csv_lines(name):
        files = sorted(Path(urlparse(workspace.export_folder(name)).path).glob("*.csv"))
        return [
            line
            for file in files
            for line in file.read_text(encoding="utf-8").splitlines()
        ]

    assert rows(workspace.exported("texts")) == list(enumerate(texts))
    assert [line[0] for line in read_csv_lines("texts") if line[0].isdigit()] == list(
        "0123456"
    )
    assert read_csv_lines("nothing") == ["n,text"]


def test_static_tables_are_broadcast_only_below_size_threshold(
    spark, tiny, monkeypatch
):
    world = World.open(spark, tiny)
    date_df = world["date_dim"]
    assert world.broadcast_if_small(date_df, "date_dim") is not date_df
    assert (
        world.with_tables(date_dim=date_df).broadcast_if_small(date_df, "date_dim")
        is date_df
    )
    monkeypatch.setattr(world_module, "SMALL_TABLE_BYTES", 1000)
    assert world.broadcast_if_small(date_df, "date_dim") is date_df


def test_intermediate_results_are_written_to_shared_folder(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_path = get_first_input_file(materialize(spark.range(3)))
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()
    assert unscoped_path.is_relative_to(urlparse(get_shared_folder(spark)).path)


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(Refused):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
