"""Check that every job with an exact result returns the same rows as its reference SQL."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from liftwatch.cli import JOBS
from liftwatch.session import run_concurrently
from tests.support import AS_IF_LARGE, assert_same_rows, run_sql


def get_reference_sql(job_name: str) -> str | None:
    """Return the SQL constant named after the job from its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def spread_out(spark):
    """Return a session that runs small inputs with the query plans used for large inputs."""
    session = spark.newSession()
    for key, value in AS_IF_LARGE.items():
        session.conf.set(key, value)
    return session


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_sql_on_sample_edge_case_and_empty_data(
    spark, spread_out, sample_data, awkward_data, empty_data, name
):
    def assert_matches_sql(session, data):
        assert_same_rows(
            JOBS[name](session, data), run_sql(data, get_reference_sql(name))
        )

    run_concurrently(
        spark,
        lambda: assert_matches_sql(spark, sample_data),
        lambda: assert_matches_sql(spread_out, awkward_data),
        lambda: assert_matches_sql(spark, empty_data),
    )
