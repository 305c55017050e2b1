"""Contract tests that apply to every job."""

import inspect
import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from factorpanel.plans.catalog import JOBS, load_reference_sql, has_sql
from factorpanel.sources.tables import SCHEMAS
from tests.helpers import (
    assert_same_table,
    append_input_file,
    large_data_paths,
    get_physical_plan,
    run_sql,
)

JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]
UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|Window.*\n.*Sort.*\n.*Exchange SinglePartition"
)


def run_selected_jobs(request, spark, data_dir: str) -> dict[str, Future]:
    """Concurrently run the jobs for the selected tests that use the requesting fixture."""

    def run_job(name: str) -> tuple:
        result = JOBS[name](spark, data_dir)
        return result, result.toArrow()

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    with large_data_paths(spark):
        return run_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_nothing(request, spark, tmp_path_factory):
    """Run jobs on empty inputs, failing any that write or checkpoint a plan with an unscalable operator."""

    def with_plan_check(action, get_df):
        def wrapper(target, *args, **kwargs):
            assert UNSCALABLE_OPERATORS.findall(get_physical_plan(get_df(target))) == []
            return action(target, *args, **kwargs)

        return wrapper

    empty_dir = tmp_path_factory.mktemp("empty")
    df_class = type(spark.range(0))
    for name in SCHEMAS:
        append_input_file(empty_dir, name, [])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_check(DataFrameWriter.parquet, lambda w: w._df),
        )
        patch.setattr(
            df_class, "checkpoint", with_plan_check(df_class.checkpoint, lambda df: df)
        )
        return run_selected_jobs(request, spark, str(empty_dir))


def assert_job_matches_spec(name: str, data_dir: str, future: Future) -> None:
    (result, actual), expected = future.result(), run_sql(
        data_dir, load_reference_sql(name)
    )
    assert expected.num_rows > 0
    assert_same_table(actual, expected)
    assert UNSCALABLE_OPERATORS.findall(get_physical_plan(result)) == []


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_matches_reference_sql(on_sample, sample_dir, name):
    assert_job_matches_spec(name, sample_dir, on_sample[name])


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_matches_reference_sql_on_edge_case_rows(on_awkward, awkward_dir, name):
    assert_job_matches_spec(name, awkward_dir, on_awkward[name])


def test_every_job_is_documented_and_requires_only_spark_and_data_dir():
    for job in JOBS.values():
        parameters = inspect.signature(job).parameters.values()
        assert [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "data_dir",
        ]
        assert inspect.getdoc(job)
