"""Verify that stream output is unaffected by micro-batch boundaries or a crash after any write."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import write_rows
from tests.frames import create_raw_df, record, rows, values
from tests.test_queries_match_sql import QUERIES_WITH_SQL, assert_query_matches_sql
from tidyvault.plans.loading.clean import append_new_customers
from tidyvault.plans.loading.warehouse import Warehouse
from tidyvault.plans.staging.standardize import stage
from tidyvault.sources import schemas, tables
from tidyvault.sources.revisions import MergeOnReadTable
from tidyvault.sources.tables import StoredTable
from tidyvault.streaming import backups, customers, queries, runner
from tidyvault.streaming.jobs import run_named_stream

NOON = datetime(2024, 4, 1, 12)
STREAMING_QUERIES = [name for name in QUERIES_WITH_SQL if name.startswith("stream_")]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one file to the inbox and runs the job until it has caught up."""
    inbox = tmp_path / "inbox"

    def write_and_run(spec, job, records):
        write_rows(inbox / f"{len(list(inbox.glob('*')))}.parquet", spec, records)
        writer = job(runner.read_inbox(spark, str(inbox), spec))
        runner.run_stream(writer, str(tmp_path / "checkpoint"))

    return write_and_run


@pytest.fixture
def crash_after_every_write(monkeypatch):
    """Crash the stream once per table and micro-batch, right after the commit, then restart it."""
    original_publish = StoredTable._publish
    original_run_stream = runner.run_stream
    crash_points = set()

    def publish_and_crash(table, version):
        original_publish(table, version)
        crash_point = (
            table.path,
            table.spark.sparkContext.getLocalProperty("streaming.sql.batchId"),
        )
        if crash_point[1] is not None and crash_point not in crash_points:
            crash_points.add(crash_point)
            raise RuntimeError("staged crash")

    def run_with_restarts(writer, checkpoint):
        while True:
            try:
                return original_run_stream(writer, checkpoint)
            except StreamingQueryException as error:
                assert "staged crash" in str(error)

    monkeypatch.setattr(StoredTable, "_publish", publish_and_crash)
    monkeypatch.setattr(runner, "run_stream", run_with_restarts)
    return crash_points


def assert_streams_match_sql(spark, data_dir):
    with ThreadPoolExecutor(len(STREAMING_QUERIES)) as pool:
        list(
            pool.map(
                partial(assert_query_matches_sql, spark, data_dir), STREAMING_QUERIES
            )
        )


def test_exactly_once_after_crashes(
    spark, awkward_data, crash_after_every_write, monkeypatch
):
    monkeypatch.setattr(queries, "replay", partial(runner.replay, increments=2))
    assert_streams_match_sql(spark, awkward_data)
    assert {batch_id for _, batch_id in crash_after_every_write} == {"0", "1"}
    assert len(crash_after_every_write) >= 2 * len(STREAMING_QUERIES)


def test_every_append_is_logged_once_with_row_count(
    spark, tmp_path, deliver, crash_after_every_write
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    ingest = partial(
        deliver,
        schemas.RAW_CUSTOMERS,
        lambda df: customers.load_customers(df, warehouse),
    )
    ingest([record(1), record(2), record(3, email="x@example.com", phone=None)])
    ingest([record(4, email="user1@example.com"), record(5, email="x@example.com")])
    ingest([record(6, email="y@example.com"), record(7, email="y@example.com")])

    loaded_rows = rows(
        warehouse.clean.read().orderBy("customer_id"), "customer_id", "source_raw_id"
    )
    assert loaded_rows == [(1, 1), (2, 2), (3, 6)]
    log_rows = rows(warehouse.log.read().orderBy("log_id"), "step", "row_count")
    assert log_rows == [("INSERT_AUDIT", 2), ("INSERT_AUDIT", 0), ("INSERT_AUDIT", 1)]


def test_unsorted_input_files_are_loaded_in_id_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "MAX_INCREMENT_BYTES", 1)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    inbox = tmp_path / "inbox"

    def ingest(*records):
        for row in records:
            write_rows(inbox / f"{99 - row[0]}.parquet", schemas.RAW_CUSTOMERS, [row])
        run_named_stream("customer-load", warehouse, str(inbox))

    email_x = {"email": "x@example.com"}
    email_y = {"email": "y@example.com"}
    ingest(
        record(9, **email_x),
        record(8, **email_y),
        record(3, **email_x),
        record(2, phone=None, **email_y),
    )
    assert values(warehouse.clean.read(), "source_raw_id") == [3]
    with pytest.raises(StreamingQueryException, match="record 5 arrived out of order"):
        ingest(record(5), record(10))
    assert warehouse.clean.count() == 1


def test_stream_deduplicates_against_other_writers_and_rejects_new_checkpoint(
    spark, tmp_path, deliver
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    ingest = partial(
        deliver,
        schemas.RAW_CUSTOMERS,
        lambda df: customers.load_customers(df, warehouse),
    )
    ingest([record(1)])
    append_new_customers(
        warehouse, stage(create_raw_df(spark, [record(0, email="user3@example.com")]))
    )
    ingest([record(2)])
    ingest([record(3), record(4)])
    assert sorted(values(warehouse.clean.read(), "source_raw_id")) == [0, 1, 2, 4]
    with pytest.raises(StreamingQueryException, match="another inbox or checkpoint"):
        run_named_stream("customer-load", warehouse, str(tmp_path / "inbox"))


def test_many_micro_batches_match_sql_without_scanning_growing_tables(
    spark, awkward_data, monkeypatch
):
    # Later micro-batches are small relative to the tables, which are also compacted during the run.
    monkeypatch.setattr(queries, "replay", partial(runner.replay, increments=9))
    monkeypatch.setattr(tables, "MAX_FOLDERS", 4)
    accessed_tables = set()

    def track_access(method):
        def wrapper(table, *args, **kwargs):
            if table.spark.sparkContext.getLocalProperty("streaming.sql.batchId"):
                accessed_tables.add(table.spec.name)
            return method(table, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(StoredTable, "read", track_access(StoredTable.read))
    monkeypatch.setattr(StoredTable, "replace", track_access(StoredTable.replace))
    assert_streams_match_sql(spark, awkward_data)
    assert accessed_tables == {"hourly_quality", "running_backups", "stream_clock"}


def test_validation_results_are_updated_after_each_micro_batch(
    spark, tmp_path, deliver
):
    results_table = MergeOnReadTable(
        spark, str(tmp_path / "verdicts"), schemas.CUSTOMER_VALIDATION_RESULTS, "raw_id"
    )
    ingest = partial(
        deliver,
        schemas.RAW_CUSTOMERS,
        lambda df: customers.upsert_validation_results(df, results_table),
    )

    ingest([record(9, email="a@example.com"), record(8)])
    assert dict(rows(results_table.current(), "raw_id", "reject_reason")) == {
        8: None,
        9: None,
    }
    ingest([record(1, email="A@example.com", phone="1")])
    assert dict(rows(results_table.current(), "raw_id", "reject_reason")) == {
        1: "PHONE_BAD_LENGTH",
        8: None,
        9: "EMAIL_DUPLICATE",
    }


def test_stalls_are_detected_as_event_time_advances_and_corrected_by_late_events(
    spark, tmp_path, deliver
):
    monitor = backups.StalledBackupMonitor(spark, str(tmp_path / "stalls"))

    def ingest_and_get_stalls(*events):
        event_rows = [
            (log_id, "db", "FULL", "", status, None, NOON + timedelta(minutes=minutes))
            for log_id, status, minutes in events
        ]
        deliver(schemas.BACKUP_EVENTS, monitor.watch, event_rows)
        return dict(rows(monitor.findings(), "log_id", "stall_type"))

    assert (
        ingest_and_get_stalls((1, "STARTED", 0), (2, "STARTED", 0), (3, "FAILED", 60))
        == {}
    )
    assert ingest_and_get_stalls((4, "SUCCEEDED", 61)) == {
        1: "UNFINISHED",
        2: "UNFINISHED",
    }
    assert ingest_and_get_stalls((1, "SUCCEEDED", 60), (3, "STARTED", -1)) == {
        2: "UNFINISHED",
        3: "SLOW",
    }
