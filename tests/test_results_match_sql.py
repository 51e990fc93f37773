"""Compare each job and step with its reference SQL, if any, on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimloom.plans.catalog import JOB_MODULES, STEP_MODULES, discover_jobs
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    connect_duckdb,
    get_physical_plan,
    settings,
    get_reference_sql,
)

JOBS = {
    name: job
    for name, job in discover_jobs(JOB_MODULES + STEP_MODULES).items()
    if get_reference_sql(job)
}
CONF_BY_DATASET = {
    "sample_dir": {},
    "hostile_dir": {**LARGE_TABLE_CONF, "spark.sql.session.timeZone": "America/Havana"},
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def comparisons(request, spark):
    """Yield a comparison future per selected job on one dataset. They run concurrently because each mostly waits."""
    input_dir = request.getfixturevalue(request.param)

    def check_job(name: str) -> None:
        result = JOBS[name](spark, input_dir)
        assert_matches_sql(
            result, connect_duckdb(input_dir), get_reference_sql(JOBS[name])
        )
        for forbidden_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert forbidden_operator not in get_physical_plan(result)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with settings(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(check_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql(comparisons, name):
    comparisons[name].result()
