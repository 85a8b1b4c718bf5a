"""Backup queries over the tables in a data directory, each using a new scratch store."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyvault.functions.times import clock_starting_at
from tidyvault.operators.periods import split_by_time
from tidyvault.plans.backups import changes
from tidyvault.plans.backups.restore import restore, restore_database, verify
from tidyvault.plans.backups.store import Backup, BackupStore
from tidyvault.plans.backups.take import back_up, back_up_database
from tidyvault.plans.monitoring.codes import DIFFERENTIAL, FULL
from tidyvault.plans.progress import cancel_after_phase
from tidyvault.session import run_concurrently
from tidyvault.sources.parquet import read_table
from tidyvault.sources.schemas import (
    CLEAN_CUSTOMERS,
    CUSTOMER_DATABASE,
    CUSTOMER_STATES,
    ETL_LOG,
    RAW_CUSTOMERS,
)
from tidyvault.sources.scratch import checkpoint_root, create_scratch_folder

BACKUP_TIME = datetime(2024, 4, 1, 23)
MARCH = datetime(2024, 3, 1)

# The table for which ``customer_states`` holds three snapshots.
WORKING_COPY = "customers"


def customer_state(spark: SparkSession, data_dir: str, state_no: int) -> DataFrame:
    """Return the snapshot of the customers table identified by ``state_no``."""
    states_df = read_table(spark, data_dir, CUSTOMER_STATES)
    return states_df.filter(F.col("state_no") == state_no).drop("state_no")


def full_backup(
    spark: SparkSession, data_dir: str, now: datetime = BACKUP_TIME
) -> DataFrame:
    """Take a full backup of the customer database and return one row of metadata per table.

    The result references the backup paths, so the files are retained after the application exits.
    """
    specs = (RAW_CUSTOMERS, CLEAN_CUSTOMERS, CUSTOMER_STATES, ETL_LOG)
    root = f"{checkpoint_root(spark)}/tidyvault-backup-{uuid4().hex}"
    store = BackupStore(spark, root, clock_starting_at(now))
    _take_backup(
        store, FULL, {spec.name: read_table(spark, data_dir, spec) for spec in specs}
    )
    return (
        store.copies()
        .join(store.log().drop("path"), "log_id")
        .select(
            "table_name",
            "database_name",
            "backup_type",
            "status",
            "started_at",
            F.col("added_rows").alias("row_count"),
            "path",
        )
    )


def differential_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differentials of snapshots 2 and 3 against a full backup of snapshot 1."""
    _, backups = _back_up_states(spark, data_dir)
    return _union_states(
        {n: backups[n].tables[WORKING_COPY].read(spark) for n in (2, 3)}
    )


def restore_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up and restore all three snapshots, then count the occurrences of each distinct row."""
    store, backups = _back_up_states(spark, data_dir)
    restored_by_state = {
        state_no: restore(
            store, store.find(backup.log_id), create_scratch_folder(spark)
        )[WORKING_COPY]
        for state_no, backup in backups.items()
    }
    restored_df = _union_states(restored_by_state)
    return restored_df.groupBy(*restored_df.columns).agg(F.count("*").alias("copies"))


def verify_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each of the three snapshots with a stored full backup of the first."""
    store = BackupStore(spark, create_scratch_folder(spark))
    _take_backup(store, FULL, _state_tables(spark, data_dir, 1))
    backup = store.last_full(CUSTOMER_DATABASE)
    states = {n: customer_state(spark, data_dir, n) for n in (1, 2, 3)}
    return _union_states(
        {
            n: verify(store, backup, WORKING_COPY, live_df)
            for n, live_df in states.items()
        }
    )


def backup_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of five attempts; the second is cancelled and never used as a base."""
    first, second, third = (_state_tables(spark, data_dir, n) for n in (1, 2, 3))
    store = BackupStore(spark, create_scratch_folder(spark))
    _take_backup(store, FULL, first)
    with cancel_after_phase("copied") as listener:
        back_up(
            store, CUSTOMER_DATABASE, second, _backup_folder(store), on_phase=listener
        )

    store = BackupStore(spark, store.root)
    _take_backup(store, DIFFERENTIAL, second)
    _take_backup(store, FULL, second)
    _take_backup(store, DIFFERENTIAL, third)
    return store.history().select(
        "log_id", "backup_type", "status", "base_log_id", "added_rows", "removed_rows"
    )


def multi_database_backup(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH
) -> DataFrame:
    """Run six attempts across databases in one store; return history with restored row counts."""
    raw_df = read_table(spark, data_dir, RAW_CUSTOMERS)
    earlier_dbs, later_dbs = (
        {
            CUSTOMER_DATABASE: {WORKING_COPY: customers_df},
            "branch": _state_tables(spark, data_dir, state_no),
        }
        for customers_df, state_no in (
            (split_by_time(raw_df, "created_at", [cutoff])[0], 1),
            (raw_df, 3),
        )
    )
    store = BackupStore(spark, create_scratch_folder(spark))
    folder = _backup_folder(store)
    attempts = [
        back_up_database(store, earlier_dbs, folder),
        back_up_database(store, earlier_dbs, folder, DIFFERENTIAL, "branch"),
        back_up_database(store, earlier_dbs, folder, FULL, "branch"),
        back_up_database(store, earlier_dbs, folder, FULL, "archive"),
        back_up_database(store, later_dbs, folder, DIFFERENTIAL, CUSTOMER_DATABASE),
        back_up_database(store, later_dbs, folder, DIFFERENTIAL, "branch"),
    ]

    def count_restored_rows(backup: Backup) -> DataFrame:
        tables = restore_database(
            store, create_scratch_folder(spark), backup.database, backup.log_id
        )
        count_df = tables[WORKING_COPY].agg(F.count("*").alias("restored_rows"))
        return count_df.withColumn("log_id", F.lit(backup.log_id))

    count_dfs = run_concurrently(
        spark, count_restored_rows, [a.backup for a in attempts if a.backup]
    )
    return (
        store.history()
        .join(reduce(DataFrame.union, count_dfs), "log_id", "left")
        .select(
            "log_id",
            "database_name",
            "backup_type",
            "status",
            "base_log_id",
            (F.col("added_rows") + F.col("removed_rows")).alias("row_count"),
            "alert_type",
            "restored_rows",
        )
    )


def raw_table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a full backup of the raw table and read it back."""
    store = BackupStore(spark, create_scratch_folder(spark))
    backup = _take_backup(
        store, FULL, {RAW_CUSTOMERS.name: read_table(spark, data_dir, RAW_CUSTOMERS)}
    )
    return backup.tables[RAW_CUSTOMERS.name].read(spark)


def raw_table_differential(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH
) -> DataFrame:
    """Return the raw table's stored differential against a full backup as of ``cutoff``."""
    raw_df = read_table(spark, data_dir, RAW_CUSTOMERS)
    base_df, _ = split_by_time(raw_df, "created_at", [cutoff])
    store = BackupStore(spark, create_scratch_folder(spark))
    _take_backup(store, FULL, {RAW_CUSTOMERS.name: base_df})
    backup = _take_backup(store, DIFFERENTIAL, {RAW_CUSTOMERS.name: raw_df})
    return backup.tables[RAW_CUSTOMERS.name].read(spark)


def changes_since_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers added, removed or changed between snapshots 1 and 3."""
    base_df, current_df = (customer_state(spark, data_dir, n) for n in (1, 3))
    return changes.changes_by_key(base_df, current_df, "customer_id")


def estimate_differential_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of rows changed in each later snapshot relative to the first."""
    base_df = customer_state(spark, data_dir, 1)
    return _union_states(
        {
            n: changes.estimate_change(base_df, customer_state(spark, data_dir, n))
            for n in (2, 3)
        }
    )


def _state_tables(
    spark: SparkSession, data_dir: str, state_no: int
) -> dict[str, DataFrame]:
    return {WORKING_COPY: customer_state(spark, data_dir, state_no)}


def _backup_folder(store: BackupStore) -> str:
    return f"{store.root}/backups"


def _take_backup(
    store: BackupStore, backup_type: str, tables: Mapping[str, DataFrame]
) -> Backup:
    folder = _backup_folder(store)
    attempt = back_up(
        store, CUSTOMER_DATABASE, tables, folder, backup_type, raise_on_error=True
    )
    return attempt.backup


def _back_up_states(
    spark: SparkSession, data_dir: str
) -> tuple[BackupStore, dict[int, Backup]]:
    store = BackupStore(spark, create_scratch_folder(spark))
    schedule = {1: FULL, 2: DIFFERENTIAL, 3: DIFFERENTIAL}
    return store, {
        n: _take_backup(store, backup_type, _state_tables(spark, data_dir, n))
        for n, backup_type in schedule.items()
    }


def _union_states(dfs_by_state: Mapping[int, DataFrame]) -> DataFrame:
    labelled_dfs = [
        df.select(F.lit(n).alias("state_no"), "*") for n, df in dfs_by_state.items()
    ]
    return reduce(DataFrame.union, labelled_dfs)
