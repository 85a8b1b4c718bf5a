"""Results, IDs and logged counts stay exact despite repeated loss of tasks and shuffle output."""

from concurrent.futures import ThreadPoolExecutor

from tests.test_queries_match_sql import assert_query_matches_sql

JOBS = (
    "customer_load_log",
    "customer_upsert",
    "raw_ingest",
    "restore_backup",
    "customer_contact_history",
    "stream_customer_verdicts",
)


def test_jobs_recover_from_repeated_executor_loss(spark, awkward_data, losses):
    with ThreadPoolExecutor(len(JOBS)) as pool:
        list(
            pool.map(
                lambda name: assert_query_matches_sql(spark, awkward_data, name), JOBS
            )
        )
    assert losses
