"""Compare each job's output with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymill.expected import STATEMENTS
from tallymill.jobs import all_jobs
from tests.support import (
    LARGE_DATA_SETTINGS,
    InputFolder,
    assert_matches_reference_sql,
    get_physical_plan,
    sample_dir,
)

JOBS = all_jobs()

# The edge-case data also exercises large-table joins and a time zone with daylight saving time.
SPARK_CONFIGS = {
    "sample": {},
    "odd": {**LARGE_DATA_SETTINGS, "spark.sql.session.timeZone": "America/Los_Angeles"},
    "empty": {},
}
# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently because each leaves most cores idle."""
    input_dirs = {
        "sample": sample_dir("sf0.01"),
        "odd": odd_dir,
        "empty": InputFolder(tmp_path_factory.mktemp("empty")).path,
    }

    def check_job(dataset, job_name):
        session = spark.newSession()
        for key, value in SPARK_CONFIGS[dataset].items():
            session.conf.set(key, value)
        result_df = JOBS[job_name](session, input_dirs[dataset])
        assert not [
            operator
            for operator in UNSCALABLE_OPERATORS
            if operator in get_physical_plan(result_df)
        ]
        assert_matches_reference_sql(result_df, job_name, input_dirs[dataset])

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(check_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name in STATEMENTS])
@pytest.mark.parametrize("tables", SPARK_CONFIGS)
def test_job_output_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
