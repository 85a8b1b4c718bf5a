"""Restore a working warehouse using only its backups."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from tidyvault.plans.backups.restore import restore
from tidyvault.plans.backups.store import Backup, BackupStore
from tidyvault.plans.loading.warehouse import Warehouse
from tidyvault.plans.nightly.job import persistent_tables


def recover(
    warehouse: Warehouse,
    store: BackupStore,
    log_id: int | None = None,
    at: datetime | None = None,
) -> Backup:
    """Restore a database backup (the latest by default) into a new warehouse and return the backup.

    Table constraints are preserved, and id sequences resume after the restored ids. The next load
    rebuilds the staging and reject tables.
    """
    tables = persistent_tables(warehouse)
    if any(table.version().number for table in tables.values()):
        raise FileExistsError(f"{warehouse.root} is in use; recover into a new folder")
    backup = store.choose(warehouse.database, log_id, at)
    restore_dir = f"{warehouse.root}/restored-{uuid4().hex}"
    for name in restore(store, backup, restore_dir).keys() & tables.keys():
        tables[name].start_from(f"{restore_dir}/{name}.parquet")
    return backup
