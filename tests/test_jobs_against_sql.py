"""Tests that each job with a reference SQL query matches its result and uses a scalable physical plan."""

from __future__ import annotations

import importlib
import importlib.util
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import (
    SMALL_TASK_CONF,
    assert_rows_equal,
    get_physical_plan,
    run_duckdb_query,
    settings,
)
from tickweave.jobs.catalog import discover_jobs

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "CollectLimit",
)


def get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_SQL = [
    pytest.param(job, id=name)
    for name, job in discover_jobs().items()
    if get_reference_sql(job)
]


def run_jobs_concurrently(request, spark, input_dir) -> dict[Callable, Future]:
    """Run the job of each selected test that uses the calling fixture, returning a (rows, plan) future per job.

    Jobs run concurrently because a single small job leaves most cores idle.
    """

    def run_job(job):
        result = job(spark, input_dir)
        return result.toArrow(), get_physical_plan(result)

    jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


@pytest.fixture(scope="module")
def on_samples(request, spark, data_dir):
    return run_jobs_concurrently(request, spark, data_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    conf_overrides = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, {**SMALL_TASK_CONF, **conf_overrides}):
        return run_jobs_concurrently(request, spark, awkward_dir)


def assert_job_result(future: Future, expected) -> None:
    actual, plan = future.result()
    assert actual.column_names == expected.column_names
    assert len(expected) > 0
    assert_rows_equal(actual, expected)
    assert [name for name in UNSCALABLE_OPERATORS if name in plan] == []


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(on_samples, data_dir, job):
    assert_job_result(
        on_samples[job], run_duckdb_query(data_dir, get_reference_sql(job))
    )


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_split_keys_and_non_utc_time_zone(
    on_awkward, awkward_dir, job
):
    assert_job_result(
        on_awkward[job], run_duckdb_query(awkward_dir, get_reference_sql(job))
    )
