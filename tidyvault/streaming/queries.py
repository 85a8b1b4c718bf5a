"""Queries that replay source tables through the streaming jobs in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyvault.plans.loading.warehouse import Warehouse, create_scratch_warehouse
from tidyvault.sources.parquet import STORAGE_ORDER, read_table, table_path
from tidyvault.sources.schemas import BACKUP_ALERTS, CUSTOMER_BATCHES, RAW_CUSTOMERS
from tidyvault.sources.tables import create_scratch_table
from tidyvault.streaming.intake import land_deliveries
from tidyvault.streaming.jobs import STREAMS
from tidyvault.streaming.runner import replay


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing table after ingesting each delivered row exactly once."""
    deliveries_df = read_table(spark, data_dir, CUSTOMER_BATCHES)
    landing_table = create_scratch_table(spark, CUSTOMER_BATCHES)
    replay(
        deliveries_df,
        CUSTOMER_BATCHES,
        lambda stream_df: land_deliveries(stream_df, landing_table),
    )
    return landing_table.read()


def stream_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table after a streaming load of the raw records."""
    warehouse = create_scratch_warehouse(spark, data_dir, "clean", check_widths=False)
    return _replay_stream("customer-load", warehouse, data_dir)


def stream_customer_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw record as routed to the accepted or quarantine table."""
    return _replay_stream(
        "customer-routing", create_scratch_warehouse(spark, data_dir), data_dir
    )


def stream_customer_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's final validation result, including updates for duplicate emails."""
    return _replay_stream(
        "customer-verdicts", create_scratch_warehouse(spark, data_dir), data_dir
    )


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's hourly counts of records and of invalid emails, phones and dates."""
    return _replay_stream(
        "hourly-quality", create_scratch_warehouse(spark, data_dir), data_dir
    )


def stream_backup_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backup log that the stream builds from start and finish events."""
    return _replay_stream(
        "backup-log",
        create_scratch_warehouse(spark, data_dir, check_widths=False),
        data_dir,
    )


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the alerts added by the stream, one per newly failed attempt."""
    warehouse = create_scratch_warehouse(spark, data_dir, check_widths=False)
    alerts_table = warehouse.table(BACKUP_ALERTS)
    alerts_table.start_from(table_path(data_dir, BACKUP_ALERTS), check=False)
    is_new = F.col("alert_id") >= alerts_table.next_id()
    return (
        _replay_stream("failure-alerts", warehouse, data_dir)
        .filter(is_new)
        .drop("alert_id")
    )


def stream_stalled_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backups that did not finish within an hour, as of the latest event time."""
    return _replay_stream(
        "stalled-backups", create_scratch_warehouse(spark, data_dir), data_dir
    )


def _replay_stream(name: str, warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Replay a job's source (records in id order, events in storage order) and return the result."""
    job = STREAMS[name]
    source_df = read_table(warehouse.spark, data_dir, job.source)
    order_by = ["raw_id"] if job.source is RAW_CUSTOMERS else STORAGE_ORDER
    replay(
        source_df,
        job.source,
        lambda stream_df: job.write(stream_df, warehouse),
        order_by,
        job.whole,
    )
    return job.result(warehouse)
