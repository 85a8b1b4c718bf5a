"""Restore tables using only stored backups, and verify backups against live tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyvault.operators.row_changes import apply_changes, compare_rows
from tidyvault.plans.backups.erasures import exclude_erased_rows
from tidyvault.plans.backups.store import (
    Backup,
    BackupError,
    BackupStore,
    format_corruption_message,
)
from tidyvault.session import run_concurrently
from tidyvault.sources.parquet import write_measured
from tidyvault.sources.schemas import CUSTOMER_DATABASE


def read_backup(store: BackupStore, backup: Backup) -> dict[str, tuple[DataFrame, int]]:
    """Return each table as of ``backup``, with its expected row count from the catalog.

    Differentials are cumulative, so each needs only its own changes and its base full backup.
    """
    spark = store.spark
    if backup.base_log_id is None:
        return {
            name: (copy.read(spark), copy.added_rows)
            for name, copy in backup.tables.items()
        }

    tables = {}
    for name, (base_df, base_count) in read_backup(
        store, store.find(backup.base_log_id)
    ).items():
        changes = backup.tables[name]
        restored_df = apply_changes(base_df, changes.read(spark), changes.removed_rows)
        tables[name] = (
            restored_df,
            base_count + changes.added_rows - changes.removed_rows,
        )
    return tables


def restore(store: BackupStore, backup: Backup, folder: str) -> dict[str, DataFrame]:
    """Write every table of ``backup`` to ``<folder>/<table>.parquet`` and read each one back.

    Rows erased since the backup are excluded, and existing data is never overwritten. Raises
    ``BackupError`` if a table's row count in the backup does not match the catalog.
    """
    tables = read_backup(store, backup)

    def restore_table(name: str) -> DataFrame:
        (backup_df, expected_count), path = tables[name], f"{folder}/{name}.parquet"
        filtered_df = exclude_erased_rows(store, backup.database, backup_df)
        written_count = write_measured(filtered_df, path)["row_count"]
        if (
            written_count if filtered_df is backup_df else backup_df.count()
        ) != expected_count:
            raise BackupError(format_corruption_message(backup, name, expected_count))
        return store.spark.read.schema(backup_df.schema).parquet(path)

    return dict(zip(tables, run_concurrently(store.spark, restore_table, tables)))


def restore_database(
    store: BackupStore,
    folder: str,
    database: str = CUSTOMER_DATABASE,
    log_id: int | None = None,
) -> dict[str, DataFrame]:
    """Restore ``database`` from its backup with ``log_id``, defaulting to its latest backup."""
    return restore(store, store.choose(database, log_id), folder)


def verify(
    store: BackupStore, backup: Backup, table_name: str, live_df: DataFrame
) -> DataFrame:
    """Scan a backed-up table in full and return a one-row summary of its diff with ``live_df``.

    Evaluating the result fails if the backup's row count does not match the catalog.
    """
    backup_df, expected_count = read_backup(store, backup)[table_name]
    counts_df = compare_rows(backup_df, live_df).toDF(
        "backup_rows", "live_rows", "only_in_backup", "only_in_live"
    )
    error_message = format_corruption_message(backup, table_name, expected_count)
    row_count_check = F.assert_true(
        F.col("backup_rows") == expected_count, error_message
    )
    is_identical = (F.col("only_in_backup") == 0) & (F.col("only_in_live") == 0)
    return counts_df.filter(row_count_check.isNull()).withColumn(
        "identical", is_identical
    )
