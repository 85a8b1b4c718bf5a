"""Queries that run the nightly job in scratch space on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyvault.operators.id_sets import flag_ids
from tidyvault.operators.periods import split_by_time
from tidyvault.plans.backups.queries import customer_state
from tidyvault.plans.backups.restore import restore_database
from tidyvault.plans.backups.store import BackupStore
from tidyvault.plans.backups.take import back_up
from tidyvault.plans.loading.ingest import ingest_new_records
from tidyvault.plans.loading.load import run_load
from tidyvault.plans.loading.warehouse import create_scratch_warehouse
from tidyvault.plans.monitoring.codes import DIFFERENTIAL, FULL
from tidyvault.plans.nightly.erasure import (
    customer_layers,
    deleted_emails,
    erase_emails,
)
from tidyvault.plans.nightly.job import NightlyRun, load_and_back_up, run_nightly
from tidyvault.plans.nightly.recovery import recover
from tidyvault.sources.parquet import read_table
from tidyvault.sources.schemas import RAW_CUSTOMERS
from tidyvault.sources.scratch import create_scratch_folder

FEBRUARY = datetime(2024, 2, 1)
MARCH = datetime(2024, 3, 1)


def load_and_backup(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH
) -> DataFrame:
    """Run the nightly job on two batches split at ``cutoff``.

    Return each table's row count in the full backup and its growth since then.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, "clean", check_widths=False)
    root = warehouse.root
    store = BackupStore(spark, root)
    backlog = split_by_time(
        read_table(spark, data_dir, RAW_CUSTOMERS), "created_at", [cutoff]
    )
    runs = run_nightly(
        warehouse, store, f"{root}/backups", f"{root}/reports", backlog=backlog
    )
    _raise_errors(runs)
    return store.table_changes(runs[-1].attempt.backup)


def disaster_recovery(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[datetime, datetime] = (FEBRUARY, MARCH),
) -> DataFrame:
    """Restore from backups, replay newer rows and return the clean table with each row's origin."""
    raw = read_table(spark, data_dir, RAW_CUSTOMERS)
    original_warehouse = create_scratch_warehouse(
        spark, data_dir, "clean", check_widths=False
    )
    store = BackupStore(spark, create_scratch_folder(spark))
    runs = []
    for batch in split_by_time(raw, "created_at", cutoffs)[:-1]:
        ingest_new_records(original_warehouse, batch)
        runs.append(
            load_and_back_up(original_warehouse, store, f"{store.root}/backups")
        )
    _raise_errors(runs)

    warehouse = create_scratch_warehouse(spark, data_dir, check_widths=False)
    differential = recover(warehouse, store)
    ingest_new_records(warehouse, raw)
    run_load(warehouse, raise_on_error=True)

    backups = {FULL: store.find(differential.base_log_id), DIFFERENTIAL: differential}
    backed_up_ids = [
        backup.tables["clean"]
        .read(spark)
        .select("customer_id", F.lit(backup_type).alias("kind"))
        for backup_type, backup in backups.items()
    ]
    flags = {backup_type: F.col("kind") == backup_type for backup_type in backups}
    flagged = flag_ids(
        warehouse.clean.read(),
        "customer_id",
        reduce(DataFrame.union, backed_up_ids),
        flags,
    )
    origin = F.coalesce(
        *[F.when(F.col(backup_type), backup_type) for backup_type in backups],
        F.lit("REPLAY"),
    )
    return flagged.withColumn("recovered_from", origin).drop(*backups)


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers and count each layer's rows after erasure, restore and reload."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "raw", "clean", check_widths=False
    )
    store = BackupStore(spark, create_scratch_folder(spark))
    layers = customer_layers(warehouse)
    run_load(warehouse, raise_on_error=True)
    back_up(
        store, warehouse.database, layers, f"{store.root}/backups", raise_on_error=True
    )

    before, after = (customer_state(spark, data_dir, state_no) for state_no in (1, 3))
    erased_counts = erase_emails(
        warehouse, store, deleted_emails(before, after, warehouse.staging.read())
    )
    retained_counts = {name: table.count() for name, table in layers.items()}
    restored_tables = restore_database(
        store, create_scratch_folder(spark), warehouse.database
    )
    run_load(warehouse, raise_on_error=True)

    layer_counts = [
        restored_tables[name].agg(
            F.lit(name).alias("table_name"),
            F.lit(erased_counts[name]).cast("long").alias("erased_count"),
            F.lit(retained_counts[name]).cast("long").alias("kept_count"),
            F.count("*").alias("restored_count"),
            F.lit(table.count()).cast("long").alias("reloaded_count"),
        )
        for name, table in layers.items()
    ]
    return reduce(DataFrame.union, layer_counts)


def _raise_errors(runs: Iterable[NightlyRun]) -> None:
    for run in runs:
        if run.error:
            raise run.error
