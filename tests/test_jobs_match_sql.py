"""Tests that each job with reference SQL matches it on sample, edge-case and empty inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from lulltrack.plans.catalog import JOBS
from tests.support import to_multiset, run_duckdb_query, get_reference_sql


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected jobs concurrently, since query planning dominates on tables this small."""

    def run_job(tables: str, name: str):
        session = spark.newSession()
        if tables == "awkward_dir":
            # Large inputs cannot be broadcast, so cover the non-broadcast join plans too.
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return JOBS[name](session, data_dirs[tables]).toArrow()

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"]) for item in items
    ]
    data_dirs = {tables: request.getfixturevalue(tables) for tables, _ in cases}
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(results, request, tables, name):
    expected = run_duckdb_query(
        request.getfixturevalue(tables), get_reference_sql(name)
    )
    actual = results[tables, name].result()
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)
    assert actual.num_rows or tables == "empty_dir"
