"""Check that every job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from logflow.jobs.catalog import discover_jobs
from logflow.jobs.sql import get_sql_queries
from tests.support import NO_BROADCAST_CONF, assert_tables_equal, query_duckdb

JOBS = discover_jobs()
STATEMENTS = get_sql_queries()


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, awkward_dir):
    """Yield an (actual, expected) future per selected case, run concurrently to use idle cores."""
    # The edge-case tables also use an unusual time zone and the non-broadcast joins meant for large tables.
    edge_case_session = spark.newSession()
    for name, value in {
        **NO_BROADCAST_CONF,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }.items():
        edge_case_session.conf.set(name, value)
    setups = {
        "sample": (spark, sample_dir),
        "awkward": (edge_case_session, awkward_dir),
    }

    def run_case(tables, name):
        session, data_dir = setups[tables]
        return JOBS[name](session, data_dir).toArrow(), query_duckdb(
            data_dir, STATEMENTS[name]
        )

    selected_items = (
        item for item in request.session.items if item.path == request.path
    )
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_job_matches_reference_sql(outcomes, tables, name):
    actual, expected = outcomes[tables, name].result()
    assert_tables_equal(actual, expected)
    assert expected.num_rows > 0 or tables == "sample"
