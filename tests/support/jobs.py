"""Helpers to run a built-in job and validate it against an independent reference."""

from functools import cache

import pytest

from tastegrid.plans.catalog import JOBS, get_job_sql
from tastegrid.scaling.scratch import new_scratch_path
from tastegrid.sources.output import Output
from tests.support import brute_force, outputs, quality
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.spark import collect_rows

load = cache(brute_force.InputTables)


def make_test_case(*values, quick: bool = True):
    """Build a pytest parameter set. Unless `quick` is true, it runs only with `-m thorough`."""
    return pytest.param(*values, marks=[] if quick else [pytest.mark.thorough])


def check_result(job_name: str, result_df, data_dir: str) -> float | None:
    """Assert that a job's result is correct and return its quality metric, if any."""
    if get_job_sql(job_name):
        return assert_matches_sql(result_df, get_job_sql(job_name), data_dir)
    if hasattr(brute_force, job_name):
        return assert_rows_equal(
            result_df, getattr(brute_force, job_name)(load(data_dir))
        )
    return getattr(quality, job_name)(load(data_dir), collect_rows(result_df))


def check_job(spark, job_name: str, data_dir: str) -> float | None:
    """Run a job and validate its result and any side outputs."""
    if not hasattr(outputs, job_name):
        return check_result(job_name, JOBS[job_name](spark, data_dir), data_dir)
    output = Output(spark, new_scratch_path(spark), job_name)
    result_df = JOBS[job_name](spark, data_dir, output.folder)
    getattr(outputs, job_name)(load(data_dir), output, collect_rows(result_df))
    return check_result(job_name, result_df, data_dir)
