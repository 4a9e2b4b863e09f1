"""Tests that each job with a reference SQL query returns the same rows as that query."""

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    session_settings,
    run_cases_concurrently,
)
from tillworks.jobs import JOBS
from tillworks.plain_sql import STATEMENTS

SETTINGS = {"sample": {}, "dirty": LARGE_DATA_CONF, "empty": {}}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark):
    """Run all selected jobs on one dataset and return each job's comparison with its reference SQL."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [
        case["name"] for case in selected_cases if case["comparisons"] == request.param
    ]
    with session_settings(spark, SETTINGS[request.param]):
        return run_cases_concurrently(
            lambda name: assert_matches_sql(
                JOBS[name](spark, data_dir), data_dir, name
            ),
            job_names,
        )


@pytest.mark.parametrize("name", [name for name in JOBS if name in STATEMENTS])
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
