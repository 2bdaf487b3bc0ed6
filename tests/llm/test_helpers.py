from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.llm.support import documents, prose
from tillcraft import cli
from tillcraft.llm import queries
from tillcraft.llm.arrays import numbered
from tillcraft.llm.language_model import score_documents
from tillcraft.llm.tables import interim_tables


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_numbered_matches_np_unique_when_hashes_differ_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    assert all(
        map(np.array_equal, numbered(hashes), np.unique(hashes, return_inverse=True))
    )


def test_interim_tables_deletes_files_and_restores_config_on_failure(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with pytest.raises(ConnectionError), interim_tables(spark) as store:
        path = Path(urlparse(store(spark.range(3)).inputFiles()[0]).path)
        assert path.exists() and spark.conf.get(config_key) == "true"
        raise ConnectionError("the cluster went away")
    assert not path.exists() and spark.conf.get(config_key) == "false"


def test_overlapping_jobs_restore_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with ExitStack() as stack:
        with interim_tables(spark):
            stack.enter_context(interim_tables(spark))
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == "false"


def test_task_retry_with_reordered_rows_preserves_counts(spark):
    def fail_once_then_reverse(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber():
                yield batch.take(np.arange(batch.num_rows)[::-1])
            else:
                yield batch
                raise ConnectionError("the executor went away")

    docs = documents(spark, map(prose, range(20)))
    flaky_docs = docs.mapInArrow(fail_once_then_reverse, docs.schema)
    baseline, retried = (
        sorted(score_documents(df, order=2).collect()) for df in (docs, flaky_docs)
    )
    assert np.array(retried, float) == pytest.approx(np.array(baseline, float))


def test_queries_run_as_cli_commands(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        ["license_report", "--source", tiny, "--output", str(tmp_path / "report")],
        cli.discover_jobs(queries),
    )
    assert (
        spark.read.parquet(str(tmp_path / "report")).where("labels <> ''").count() > 0
    )
