"""Tests that compare job results with their reference SQL definitions."""

import re

import pytest

from tests.comparing import assert_same_rows, executed_plan, run_sql
from txmetrics.catalog import find_jobs
from txmetrics.definitions import list_sql_jobs, load_sql_definition

JOBS = find_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in list_sql_jobs()]


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_definition(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    result_df = JOBS[job](spark, data_dir)

    assert_same_rows(result_df, run_sql(load_sql_definition(job), data_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", executed_plan(result_df)
    )


def test_unknown_job_raises_key_error():
    with pytest.raises(KeyError):
        load_sql_definition("no_such_job")
