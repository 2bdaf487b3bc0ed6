"""Compare each query and job that has a SQL equivalent with that SQL, on a dataset with many nulls and skewed keys."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import SQL_FILES, assert_tables_equal, run_sql_file
from tillcraft.cli import get_jobs

JOBS_WITH_SQL = {name: job for name, job in get_jobs().items() if name in SQL_FILES}
JOBS_UNDER_TEST = {**JOBS_WITH_SQL, "recon_battery": get_jobs()["recon_battery"]}


@pytest.fixture(scope="module")
def world_of(skewed, small):
    """Return a function that maps a job name to its input dataset.

    With skewed keys, every large request is rejected before it reaches customer care, so that job uses unskewed data.
    """
    return lambda name: small if name == "apply_care_decisions" else skewed


@pytest.fixture(scope="module")
def results(spark, world_of, request):
    """Yield a future per selected job, holding the physical plans of its writes and result, and the result itself.

    Query planning dominates small jobs, so several run concurrently. Their background threads inherit the job name.
    """
    plans_by_job = defaultdict(list)
    original_write = DataFrame.write

    def recording_writer(df):
        plans_by_job[spark.sparkContext.getLocalProperty("tested.job")].append(
            get_physical_plan(df)
        )
        return original_write.fget(df)

    def run_job(name):
        spark.sparkContext.setLocalProperty("tested.job", name)
        df = JOBS_UNDER_TEST[name](spark, world_of(name))
        return "\n".join([*plans_by_job[name], get_physical_plan(df)]), df.toArrow()

    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with pytest.MonkeyPatch.context() as patcher, ThreadPoolExecutor(4) as pool:
        patcher.setattr(DataFrame, "write", property(recording_writer))
        yield {
            name: pool.submit(run_job, name)
            for name in JOBS_UNDER_TEST
            if name in selected_jobs
        }


def get_physical_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_matches_reference_sql(results, world_of, name):
    _, actual = results[name].result()
    assert actual.num_rows > 0
    assert_tables_equal(actual, run_sql_file(SQL_FILES[name], world_of(name)))


@pytest.mark.parametrize("name", JOBS_UNDER_TEST)
def test_plans_have_no_cross_join_python_udf_or_unpartitioned_window(results, name):
    plans, _ = results[name].result()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )", plans
    )


@pytest.mark.parametrize("name", ["recon_battery"])
def test_recon_battery_reuses_sales_scans(results, name):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[(?![^]]*grain)[^]]*sold_date_sk",
                results[name].result()[0],
            )
        )
        == 3
    )
