"""Verify that every query with a reference SQL statement returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tidyvault.registry import all_queries
from tidyvault.sql import build_query_sql, statement_files

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if name in statement_files()
}

# These columns depend on when or where a job ran, and are covered by other tests.
EXCLUDED_COLUMNS = {
    "customer_load": ["created_at"],
    "customer_load_restart": ["created_at"],
    "customer_load_rejects": ["created_at"],
    "reject_listing": ["created_at"],
    "appended_customers": ["created_at"],
    "customer_upsert": ["created_at"],
    "stream_customer_load": ["created_at"],
    "disaster_recovery": ["created_at"],
    "failure_alerts": ["created_at"],
    "customer_load_log": ["description"],
    "full_backup": ["path"],
}


def assert_query_matches_sql(spark, data_dir, name):
    result_df = QUERIES_WITH_SQL[name](spark, data_dir)
    assert_matches_sql(
        result_df, data_dir, build_query_sql(name), EXCLUDED_COLUMNS.get(name, ())
    )


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected checks concurrently, as they are small and spend most of their time waiting."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(
            assert_query_matches_sql,
            spark,
            request.getfixturevalue(case["tables"]),
            case["name"],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_data", "awkward_data", "empty_data"])
def test_query_matches_reference_sql(checks, tables, name):
    checks[tables, name].result()
