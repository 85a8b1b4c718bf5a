"""Registry of named streaming jobs and the warehouse tables they use."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tidyvault.plans.loading.warehouse import Warehouse
from tidyvault.sources import schemas
from tidyvault.sources.csv_files import read_lines
from tidyvault.sources.files import HadoopPath
from tidyvault.sources.revisions import MergeOnReadTable
from tidyvault.sources.tables import StoredTable
from tidyvault.streaming import backups, customers, intake
from tidyvault.streaming.runner import inbox_reader, read_inbox, run_stream


class StreamJobSpec(NamedTuple):
    """A job's Parquet source spec (None for text lines), stream writer and result reader.

    Jobs that validate rows across files set ``whole`` to read each delivery in one micro-batch.
    """

    source: schemas.TableSpec | None
    write: Callable[[DataFrame, Warehouse], DataStreamWriter]
    result: Callable[[Warehouse], DataFrame]
    whole: bool = False


def _routing_sinks(warehouse: Warehouse) -> tuple[StoredTable, StoredTable]:
    accepted_table = warehouse.table(schemas.ACCEPTED_CUSTOMERS)
    return accepted_table, warehouse.table(schemas.QUARANTINED_CUSTOMERS)


def _validation_results_table(warehouse: Warehouse) -> MergeOnReadTable:
    return warehouse.revised_table(schemas.CUSTOMER_VALIDATION_RESULTS, "raw_id")


def _backup_log_table(warehouse: Warehouse) -> MergeOnReadTable:
    return warehouse.revised_table(schemas.BACKUP_LOG, "log_id")


def _stalled_backup_monitor(warehouse: Warehouse) -> backups.StalledBackupMonitor:
    return backups.StalledBackupMonitor(
        warehouse.spark, f"{warehouse.root}/stall_watch"
    )


STREAMS = {
    "ingest-csv": StreamJobSpec(
        None, intake.ingest_files, lambda w: w.raw.read(), whole=True
    ),
    "ingest-batches": StreamJobSpec(
        schemas.CUSTOMER_BATCHES,
        intake.ingest_deliveries,
        lambda w: w.raw.read(),
        whole=True,
    ),
    "customer-load": StreamJobSpec(
        schemas.RAW_CUSTOMERS,
        customers.load_customers,
        lambda w: w.clean.read(),
        whole=True,
    ),
    "customer-routing": StreamJobSpec(
        schemas.RAW_CUSTOMERS,
        lambda df, w: customers.route_records(df, *_routing_sinks(w)),
        lambda w: customers.read_routed_records(*_routing_sinks(w)),
    ),
    "customer-verdicts": StreamJobSpec(
        schemas.RAW_CUSTOMERS,
        lambda df, w: customers.upsert_validation_results(
            df, _validation_results_table(w)
        ),
        lambda w: _validation_results_table(w).current(),
    ),
    "hourly-quality": StreamJobSpec(
        schemas.RAW_CUSTOMERS,
        lambda df, w: customers.count_hourly_quality(
            df, w.table(schemas.HOURLY_QUALITY)
        ),
        lambda w: w.table(schemas.HOURLY_QUALITY).read(),
    ),
    "backup-log": StreamJobSpec(
        schemas.BACKUP_EVENTS,
        lambda df, w: backups.upsert_backup_log(df, _backup_log_table(w)),
        lambda w: _backup_log_table(w).current(),
    ),
    "failure-alerts": StreamJobSpec(
        schemas.BACKUP_EVENTS,
        lambda df, w: backups.alert_on_failures(df, w.table(schemas.BACKUP_ALERTS)),
        lambda w: w.table(schemas.BACKUP_ALERTS).read(),
    ),
    "stalled-backups": StreamJobSpec(
        schemas.BACKUP_EVENTS,
        lambda df, w: _stalled_backup_monitor(w).watch(df),
        lambda w: _stalled_backup_monitor(w).findings(),
    ),
}


def run_named_stream(
    name: str, warehouse: Warehouse, inbox: str, trigger_interval: str | None = None
) -> None:
    """Run the named job on the unprocessed files in ``inbox``.

    The warehouse keeps one checkpoint per job and inbox. A job that tracks keys stores its state
    in that checkpoint, and therefore rejects a second inbox.
    """
    spark, job = warehouse.spark, STREAMS[name]
    inbox = HadoopPath(spark, inbox).qualified()
    checkpoint = (
        f"{warehouse.root}/checkpoints/{name}-{sha256(inbox.encode()).hexdigest()[:16]}"
    )
    if job.source is None:
        stream_df = read_lines(inbox_reader(spark, job.whole), inbox)
    else:
        stream_df = read_inbox(spark, inbox, job.source, job.whole)
    run_stream(job.write(stream_df, warehouse), checkpoint, trigger_interval)
