"""Entry points for the nightly job, callable from any scheduler."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidyvault.operators.ordered import sort_with_row_numbers
from tidyvault.plans.backups.store import BackupError, BackupStore
from tidyvault.plans.backups.take import Attempt, back_up
from tidyvault.plans.loading.ingest import ingest_new_records
from tidyvault.plans.loading.load import LoadResult, run_load
from tidyvault.plans.loading.warehouse import Warehouse
from tidyvault.plans.monitoring import catalog, reports
from tidyvault.plans.monitoring.codes import DIFFERENTIAL, FULL
from tidyvault.plans.progress import PhaseListener, ignore_phase
from tidyvault.plans.quality import layers
from tidyvault.session import run_concurrently
from tidyvault.sources.tables import StoredTable
from tidyvault.streaming.jobs import run_named_stream

Report = Callable[[Warehouse, BackupStore], DataFrame]

# Published at the end of every nightly job.
SUMMARIES: dict[str, Report] = {
    "layer_summary": lambda w, _: layers.stored_layer_sizes(w),
    "layer_comparison": lambda w, _: layers.compare_layer_sizes(
        layers.stored_layer_sizes(w)
    ),
    "reject_reason_distribution": lambda w, _: layers.count_reject_reasons(
        w.rejects.read()
    ),
    "city_distribution": lambda w, _: layers.customers_per_city(w.clean.read()),
    "invalid_field_counts": lambda w, _: layers.count_invalid_fields(w.staging.read()),
    "backup_summary": lambda _, s: reports.attempt_counts(s.log()),
    "last_successful_backup": lambda _, s: reports.last_successes(s.log()),
    "backup_status_counts": lambda _, s: reports.status_counts(s.log()),
    "active_alerts": lambda _, s: reports.open_alerts(s.alerts.read()),
    "catalog_latest_backups": lambda w, s: catalog.latest_backups(
        s.catalog.read(), w.database
    ),
}

# Generated only on demand because they are as large as their source tables.
LISTINGS: dict[str, Report] = {
    "clean_listing": lambda w, _: sort_with_row_numbers(w.clean.read(), "customer_id"),
    "reject_listing": lambda w, _: sort_with_row_numbers(w.rejects.read(), "reject_id"),
    "etl_log_listing": lambda w, _: sort_with_row_numbers(w.log.read(), "log_id"),
    "backup_log_listing": lambda _, s: sort_with_row_numbers(
        s.log(), "log_id", descending=True
    ),
    "alert_listing": lambda _, s: sort_with_row_numbers(
        s.alerts.read(), "alert_id", descending=True
    ),
}


@dataclass(frozen=True)
class NightlyRun:
    """Result of one load and the backup attempt that followed it."""

    load: LoadResult
    attempt: Attempt

    @property
    def error(self) -> Exception | None:
        return self.load.error or self.attempt.error


def persistent_tables(warehouse: Warehouse) -> dict[str, StoredTable]:
    """Return the tables to back up, excluding staging and rejects, which every load rebuilds."""
    return {"raw": warehouse.raw, "clean": warehouse.clean, "log": warehouse.log}


def load_delivered_files(
    warehouse: Warehouse, input_folder: str, on_phase: PhaseListener = ignore_phase
) -> LoadResult:
    """Ingest new CSV files under ``input_folder`` and load them into the clean table.

    Safe to rerun after an interruption at any point or when the same files are delivered again.
    """
    run_named_stream("ingest-csv", warehouse, input_folder)
    return run_load(warehouse, on_phase=on_phase)


def load_and_back_up(
    warehouse: Warehouse, store: BackupStore, backup_folder: str, full: bool = False
) -> NightlyRun:
    """Run a load, then take a backup.

    The backup is differential unless ``full`` is set or no full backup exists yet.
    """
    load = run_load(warehouse)
    database = warehouse.database
    backup_type = (
        DIFFERENTIAL if not full and _has_full_backup(store, database) else FULL
    )
    return NightlyRun(
        load,
        back_up(
            store, database, persistent_tables(warehouse), backup_folder, backup_type
        ),
    )


def run_nightly(
    warehouse: Warehouse,
    store: BackupStore,
    backup_folder: str,
    report_folder: str,
    *,
    backlog: Sequence[DataFrame] = (),
    full: bool = False,
) -> list[NightlyRun]:
    """Run a load, back up the persistent tables and publish reports to a new ``report_folder``.

    Each batch of raw rows in ``backlog`` is appended, loaded and backed up in order. Rows whose ID
    already exists are skipped, so the job is safe to rerun. A failed load or backup is logged
    without aborting the job, so the failure appears in the reports.
    """
    runs = []
    for batch in backlog or [None]:
        if batch is not None:
            ingest_new_records(warehouse, batch)
        runs.append(load_and_back_up(warehouse, store, backup_folder, full))
    for table in (warehouse.log, store.events, store.catalog, store.alerts):
        table.compact()

    def publish_report(name: str) -> None:
        SUMMARIES[name](warehouse, store).write.parquet(
            f"{report_folder}/{name}.parquet"
        )

    run_concurrently(warehouse.spark, publish_report, SUMMARIES)
    return runs


def _has_full_backup(store: BackupStore, database: str) -> bool:
    try:
        store.last_full(database)
    except BackupError:
        return False
    return True
