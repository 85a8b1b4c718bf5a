"""Create full, differential and test backups.

A backup is committed by its catalog entry, which is written only after all its tables. Failed or
cancelled attempts may leave orphaned files, but these are never used as a base. Each attempt
writes to its own folder, so it cannot corrupt an earlier backup.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyvault.operators.row_changes import delta_column_name, compute_row_changes
from tidyvault.plans.backups.store import (
    Backup,
    BackupError,
    BackupStore,
    TableCopy,
    format_corruption_message,
)
from tidyvault.plans.monitoring import codes
from tidyvault.plans.monitoring.alerts import raise_alert
from tidyvault.plans.progress import PhaseListener, error_text, ignore_phase
from tidyvault.session import run_concurrently
from tidyvault.sources.files import HadoopPath
from tidyvault.sources.parquet import count_rows, write_measured
from tidyvault.sources.schemas import BACKUP_MESSAGE_WIDTH, CUSTOMER_DATABASE
from tidyvault.sources.scratch import scratch_scope
from tidyvault.sources.tables import StoredTable

logger = logging.getLogger(__name__)

_FOLDER_LABELS = {codes.FULL: "FULL", codes.DIFFERENTIAL: "DIFF", codes.TEST: "TEST"}
_PATH_SAFE_NAME = re.compile(r"[^\W_][\w.-]{0,99}")

Tables = Mapping[str, DataFrame | StoredTable]


@dataclass(frozen=True)
class Attempt:
    """The result of a backup attempt: either the stored ``backup`` or an ``error``."""

    log_id: int
    path: str
    backup: Backup | None = None
    error: Exception | None = None


def back_up(
    store: BackupStore,
    database: str,
    tables: Tables | None,
    folder: str,
    backup_type: str = codes.FULL,
    *,
    raise_on_error: bool = False,
    on_phase: PhaseListener = ignore_phase,
) -> Attempt:
    """Back up the ``tables`` of ``database`` to a new, timestamped folder under ``folder``.

    FULL copies every table. DIFFERENTIAL stores the rows added and removed since the last full
    backup. TEST copies like FULL but is never cataloged; it checks the destination and alerting.

    A failure is logged, triggers an alert and is returned in the result, or re-raised if
    ``raise_on_error`` is set. Passing ``tables=None`` for an unknown database counts as a failure.
    The only phase reported to ``on_phase`` is "copied".
    """
    if backup_type not in _FOLDER_LABELS:
        raise ValueError(f"unknown backup type {backup_type!r}")
    for name in (database, *(tables or ())):
        if not _PATH_SAFE_NAME.fullmatch(name):
            raise ValueError(f"{name!r} cannot be part of a backup path")

    log_id = store.events.next_id()
    started_at = store.clock()
    suffix = f"{_FOLDER_LABELS[backup_type]}_{started_at:%Y-%m-%d_%H-%M-%S}_{log_id}"
    path = f"{folder.rstrip('/')}/{database}_{suffix}"
    attempt_fields = {
        "log_id": log_id,
        "database_name": database,
        "backup_type": backup_type,
        "path": path,
    }

    def record_event(status: str, message: str, event_at: datetime) -> None:
        event_fields = {
            "status": status,
            "message": message[:BACKUP_MESSAGE_WIDTH],
            "event_at": event_at,
        }
        store.events.record([attempt_fields | event_fields])
        if status == codes.FAILED:
            raise_alert(store.alerts, attempt_fields | event_fields)

    record_event(codes.STARTED, "backup started", started_at)
    try:
        if tables is None:
            raise BackupError(f"there is no database named {database}")
        live_tables = {
            name: t.read() if isinstance(t, StoredTable) else t
            for name, t in tables.items()
        }
        target_path = HadoopPath(store.spark, path).qualified()
        if backup_type == codes.DIFFERENTIAL:
            backup = _write_differential_backup(
                store, log_id, store.last_full(database), live_tables, target_path
            )
        else:
            backup = _write_full_backup(
                store, log_id, database, live_tables, target_path
            )
        on_phase("copied")
        finished_at = store.clock()
        if backup_type != codes.TEST:
            _register_in_catalog(store, backup, path, started_at, finished_at)
    except Exception as error:
        logger.error("backup %s of %s failed: %s", log_id, database, error_text(error))
        record_event(codes.FAILED, error_text(error), store.clock())
        if raise_on_error:
            raise
        return Attempt(log_id, path, error=error)
    record_event(codes.SUCCEEDED, "backup completed", finished_at)
    return Attempt(log_id, path, backup)


def back_up_database(
    store: BackupStore,
    databases: Mapping[str, Tables],
    folder: str,
    backup_type: str = codes.FULL,
    database: str = CUSTOMER_DATABASE,
) -> Attempt:
    """Back up one of several ``databases`` by name. An unknown name returns a failed attempt."""
    return back_up(store, database, databases.get(database), folder, backup_type)


def _write_full_backup(
    store: BackupStore,
    log_id: int,
    database: str,
    live_tables: Mapping[str, DataFrame],
    path: str,
) -> Backup:
    def write_table(name: str) -> TableCopy:
        df = live_tables[name]
        target_path = f"{path}/{name}"
        row_count = write_measured(df, target_path)["row_count"]
        return TableCopy(name, target_path, df.schema.json(), row_count, 0)

    copies = run_concurrently(store.spark, write_table, live_tables)
    return Backup(log_id, database, None, dict(zip(live_tables, copies)))


def _write_differential_backup(
    store: BackupStore,
    log_id: int,
    base: Backup,
    live_tables: Mapping[str, DataFrame],
    path: str,
) -> Backup:
    """Diff every table against its copy in ``base`` and write the changed rows.

    The base copy is scanned in full, so a differential that could not be restored fails here.
    """
    base_tables = {name: copy.read(store.spark) for name, copy in base.tables.items()}
    if changed_tables := sorted(
        {
            name
            for name, _ in _schema_signature(base_tables)
            ^ _schema_signature(live_tables)
        }
    ):
        raise BackupError(
            f"the schema of {', '.join(changed_tables)} changed since full backup {base.log_id}; "
            "take a new full backup"
        )

    def write_table_changes(name: str) -> TableCopy:
        base_df = base_tables[name]
        live_df = live_tables[name]
        target_path = f"{path}/{name}"
        if count_rows(base_df) != base.tables[name].added_rows:
            raise BackupError(
                format_corruption_message(base, name, base.tables[name].added_rows)
            )
        delta = F.col(delta_column_name(live_df.columns))
        change_counts = {
            "added": F.greatest(delta, F.lit(0)),
            "removed": F.greatest(-delta, F.lit(0)),
        }
        with scratch_scope():
            changes_df = compute_row_changes(base_df, live_df)
            metrics = write_measured(
                changes_df,
                target_path,
                {k: F.zeroifnull(F.sum(c)) for k, c in change_counts.items()},
            )
        return TableCopy(
            name,
            target_path,
            changes_df.schema.json(),
            metrics["added"],
            metrics["removed"],
        )

    copies = run_concurrently(store.spark, write_table_changes, live_tables)
    return Backup(log_id, base.database, base.log_id, dict(zip(live_tables, copies)))


def _schema_signature(tables: Mapping[str, DataFrame]) -> set[tuple[str, str]]:
    """Return (table name, schema string) pairs, ignoring nullability."""
    return {(name, df.schema.simpleString()) for name, df in tables.items()}


def _register_in_catalog(
    store: BackupStore,
    backup: Backup,
    path: str,
    started_at: datetime,
    finished_at: datetime,
) -> None:
    entry = {
        "database_name": backup.database,
        "type_code": (
            codes.FULL_CODE if backup.base_log_id is None else codes.DIFFERENTIAL_CODE
        ),
        "started_at": started_at,
        "finished_at": finished_at,
        "size_bytes": (
            HadoopPath(store.spark, path).size_bytes() if backup.tables else 0
        ),
        "log_id": backup.log_id,
        "base_log_id": backup.base_log_id,
        "tables": [asdict(copy) for copy in backup.tables.values()],
    }
    store.catalog.record([entry])
