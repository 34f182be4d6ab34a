"""Check that jobs match their SQL definitions exactly, where defined, and use scalable plans."""

import pytest

from tests.comparing import assert_matches_definition, assert_same_rows
from tests.planning import (
    LARGE_SCALE_CONF,
    assert_scalable,
    checked_writes,
    get_physical_plan,
    run_concurrently,
)
from tillroll.catalog import JOBS
from tillroll.definitions import has_definition


def selected(request):
    """Return the job names of the selected tests that use the requesting fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    return [test.callspec.params["name"] for test in tests]


@pytest.fixture(scope="module")
def sample_checks(request, spark, medium_dir):
    def check_job(name):
        assert_matches_definition(JOBS[name](spark, medium_dir), name, medium_dir)

    return run_concurrently(check_job, selected(request))


@pytest.fixture(scope="module")
def awkward_checks(request, spark, awkward_dir, configured):
    """Check each job on edge-case data with the large-scale config.

    Jobs without a SQL definition have their own tests, so here they are compared with their
    output under the default config.
    """
    jobs_without_sql = [name for name in selected(request) if not has_definition(name)]
    baseline_futures = run_concurrently(
        lambda name: JOBS[name](spark, awkward_dir).collect(), jobs_without_sql
    )

    def check_job(name):
        actual_df = JOBS[name](spark, awkward_dir)
        assert_scalable(get_physical_plan(actual_df))
        if has_definition(name):
            assert_matches_definition(actual_df, name, awkward_dir)
        else:
            assert_same_rows(actual_df, baseline_futures[name].result())

    with configured(LARGE_SCALE_CONF), checked_writes():
        return run_concurrently(check_job, selected(request))


@pytest.fixture(scope="module")
def empty_checks(request, spark, empty_dir):
    def check_job(name):
        actual_df = JOBS[name](spark, empty_dir)
        if has_definition(name):
            assert_matches_definition(actual_df, name, empty_dir)
        elif name == "dispatch_responses":
            assert [row.n_receipts for row in actual_df.collect()] == [0]
        else:
            assert actual_df.collect() == []

    return run_concurrently(check_job, selected(request))


@pytest.mark.parametrize("name", [name for name in JOBS if has_definition(name)])
def test_job_on_sample_data(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_job_on_edge_case_data_with_hot_keys(awkward_checks, name):
    awkward_checks[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(empty_checks, name):
    empty_checks[name].result()
