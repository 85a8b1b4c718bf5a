"""Backup metadata: attempts, completed backups, alerts and erasures."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyvault.functions.times import Clock, timestamp_literal, utc_now
from tidyvault.plans.monitoring.attempts import aggregate_attempt_events
from tidyvault.plans.monitoring.codes import FULL_CODE, has_code
from tidyvault.sources.schemas import (
    BACKUP_EVENTS,
    BACKUP_MANIFESTS,
    ERASED_EMAILS,
    TRACKED_ALERTS,
    TableSpec,
)
from tidyvault.sources.tables import StoredTable


class BackupError(Exception):
    """Raised when a backup cannot be created or used as requested."""


@dataclass(frozen=True)
class TableCopy:
    """Metadata for one backed-up table. A full copy counts all rows as added, none as removed."""

    table_name: str
    path: str
    schema_json: str
    added_rows: int
    removed_rows: int

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the stored rows. In a differential, the last column is the row count delta."""
        schema = StructType.fromJson(json.loads(self.schema_json))
        return spark.read.schema(schema).parquet(self.path)


@dataclass(frozen=True)
class Backup:
    """A completed backup. A differential references its full backup through ``base_log_id``."""

    log_id: int
    database: str
    base_log_id: int | None
    tables: Mapping[str, TableCopy]


def format_corruption_message(
    backup: Backup, table_name: str, expected_count: int
) -> str:
    """Format the error for a backed-up table whose row count does not match the catalog."""
    return f"backup {backup.log_id} is damaged: {table_name} does not have its {expected_count} rows"


class BackupStore:
    """The backup metadata tables under one root folder.

    Metadata is stored separately from backup data, so an attempt is logged even if the backup
    folder is not writable. Instances are stateless: reopen the same root to resume.
    """

    def __init__(self, spark: SparkSession, root: str, clock: Clock = utc_now):
        def open_table(spec: TableSpec) -> StoredTable:
            return StoredTable(spark, f"{root}/{spec.name}", spec, clock)

        self.spark = spark
        self.root = root
        self.clock = clock
        self.events = open_table(BACKUP_EVENTS)
        self.catalog = open_table(BACKUP_MANIFESTS)
        self.alerts = open_table(TRACKED_ALERTS)
        self.erasures = open_table(ERASED_EMAILS)

    def log(self) -> DataFrame:
        """Return one row per attempt. Interrupted attempts remain STARTED."""
        return aggregate_attempt_events(self.events.read())

    def copies(self) -> DataFrame:
        """Return one row per table of each completed backup."""
        return self.catalog.read().select("log_id", "type_code", F.inline("tables"))

    def history(self) -> DataFrame:
        """Return the log with each attempt's base, added and removed row counts, and any alert."""
        counts_df = (
            self.copies()
            .groupBy("log_id")
            .agg(
                F.sum("added_rows").alias("added_rows"),
                F.sum("removed_rows").alias("removed_rows"),
            )
        )
        return (
            self.log()
            .join(self.catalog.read().select("log_id", "base_log_id"), "log_id", "left")
            .join(counts_df, "log_id", "left")
            .join(self.alerts.read().select("log_id", "alert_type"), "log_id", "left")
        )

    def table_changes(self, differential: Backup) -> DataFrame:
        """Return the base, added and removed row counts for each table in a differential."""
        is_full = has_code(FULL_CODE)
        return (
            self.copies()
            .filter(F.col("log_id").isin(differential.log_id, differential.base_log_id))
            .groupBy("table_name")
            .agg(
                F.sum(F.when(is_full, F.col("added_rows"))).alias("full_rows"),
                F.sum(F.when(is_full, 0).otherwise(F.col("added_rows"))).alias(
                    "added_rows"
                ),
                F.sum("removed_rows").alias("removed_rows"),
            )
        )

    def find(self, log_id: int) -> Backup:
        """Return the completed backup with the given ``log_id``."""
        return self._last(
            F.col("log_id") == log_id, f"completed backup with log id {log_id}"
        )

    def last_full(self, database: str) -> Backup:
        """Return the latest completed full backup of ``database``."""
        condition = (F.col("database_name") == database) & has_code(FULL_CODE)
        return self._last(condition, f"completed full backup of {database}")

    def last_by(self, database: str, as_of: datetime) -> Backup:
        """Return the latest backup of ``database``, of either type, completed by ``as_of``."""
        condition = (F.col("database_name") == database) & (
            F.col("finished_at") <= timestamp_literal(as_of)
        )
        return self._last(condition, f"backup of {database} completed by {as_of}")

    def choose(
        self, database: str, log_id: int | None = None, as_of: datetime | None = None
    ) -> Backup:
        """Select a backup of ``database`` by ``as_of`` or ``log_id``, defaulting to the latest."""
        if as_of is not None:
            return self.last_by(database, as_of)
        condition = F.col("database_name") == database
        description = f"completed backup of {database}"
        if log_id is None:
            return self._last(condition, description)
        return self._last(
            condition & (F.col("log_id") == log_id),
            f"{description} with log id {log_id}",
        )

    def _last(self, condition: Column, description: str) -> Backup:
        entries_df = (
            self.catalog.read().filter(condition).drop("started_at", "finished_at")
        )
        entry = entries_df.orderBy(F.desc("log_id")).first()
        if entry is None:
            raise BackupError(f"there is no {description}")
        copies = {copy.table_name: TableCopy(**copy.asDict()) for copy in entry.tables}
        return Backup(entry.log_id, entry.database_name, entry.base_log_id, copies)
