"""Backup catalog queries: inventory, reconciliation, restore planning and retention."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.times import timestamp_literal, seconds_between
from tidyvault.operators.cleansing import decode_codes
from tidyvault.operators.joins import find_hot_keys, salted_join
from tidyvault.operators.ordered import (
    as_of_join,
    nearest_non_null,
    row_count,
    add_running_measures,
)
from tidyvault.plans.monitoring.codes import (
    DIFFERENTIAL_CODE,
    FULL,
    FULL_CODE,
    LOG_CODE,
    SUCCEEDED,
    TEST,
    TYPE_LABELS,
    has_code,
    has_status,
    has_type,
)
from tidyvault.sources.scratch import materialize

MAX_CLOCK_DIFFERENCE_SECONDS = 5

_DATABASE_KEY = ["database_name"]
_FINISH_ORDER = ("finished_at", "catalog_id")


def with_backup_type(catalog: DataFrame) -> DataFrame:
    """Decode ``type_code`` into a ``backup_type`` column. Unknown codes pass through unchanged."""
    return decode_codes(catalog, "type_code", TYPE_LABELS, into="backup_type")


def latest_backups(catalog: DataFrame, database: str) -> DataFrame:
    """Return the latest finish time of each backup type for ``database``."""
    return (
        catalog.filter(F.col("database_name") == database)
        .groupBy("database_name", "type_code")
        .agg(F.max("finished_at").alias("last_backup_at"))
        .transform(with_backup_type)
        .select("database_name", "type_code", "backup_type", "last_backup_at")
        .orderBy("backup_type")
    )


def reconcile(backup_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the mismatches between the log and the catalog as ``log_id, catalog_id, finding``.

    A successful attempt with no catalog entry is MISSING_IN_CATALOG. Each catalog entry gets the
    first finding that applies: NOT_IN_LOG, NOT_SUCCEEDED, REPEATED (a duplicate entry for the same
    attempt), NAME_DIFFERS, TYPE_DIFFERS or TIME_DIFFERS (beyond the allowed clock skew).
    """
    first_entries = catalog.groupBy("log_id").agg(
        F.min("catalog_id").alias("first_catalog_id")
    )
    attempts = backup_log.join(first_entries, "log_id", "left").select(
        "log_id",
        "first_catalog_id",
        has_status(SUCCEEDED).alias("succeeded"),
        F.col("database_name").alias("logged_name"),
        F.when(has_type(TEST), FULL)
        .otherwise(F.col("backup_type"))
        .alias("logged_type"),
        F.col("finished_at").alias("logged_finish"),
    )
    missing = attempts.filter(
        F.col("succeeded") & F.col("first_catalog_id").isNull()
    ).select("log_id", "first_catalog_id", F.lit("MISSING_IN_CATALOG"))

    diff_seconds = F.abs(seconds_between(F.col("finished_at"), F.col("logged_finish")))
    finding = (
        F.when(F.col("first_catalog_id").isNull(), "NOT_IN_LOG")
        .when(~F.col("succeeded"), "NOT_SUCCEEDED")
        .when(F.col("catalog_id") > F.col("first_catalog_id"), "REPEATED")
        .when(_not_true(F.col("database_name") == F.col("logged_name")), "NAME_DIFFERS")
        .when(_not_true(F.col("backup_type") == F.col("logged_type")), "TYPE_DIFFERS")
        .when(_not_true(diff_seconds <= MAX_CLOCK_DIFFERENCE_SECONDS), "TIME_DIFFERS")
    )
    return (
        salted_join(
            with_backup_type(catalog), attempts, ["log_id"], ["catalog_id"], "left"
        )
        .select("log_id", "catalog_id", finding.alias("finding"))
        .dropna(subset="finding")
        .union(missing)
    )


def restore_steps(catalog: DataFrame, target: datetime) -> DataFrame:
    """Return the ordered restore chain that brings each database to the ``target`` time.

    The chain is the latest full backup, the latest differential based on it, and any subsequent
    log backups.
    """
    backups = catalog.filter(F.col("finished_at") <= timestamp_literal(target))
    hot_keys = find_hot_keys(backups, _DATABASE_KEY)
    sort_key = F.struct(*_FINISH_ORDER, "type_code")

    def find_later_backups(type_code: str, base_backups: DataFrame) -> DataFrame:
        candidates = backups.filter(has_code(type_code))
        joined = salted_join(
            candidates, base_backups, _DATABASE_KEY, ["catalog_id"], hot=hot_keys
        )
        return joined.filter(sort_key > F.col("chosen"))

    def get_latest(df: DataFrame, order_col: Column) -> DataFrame:
        return df.groupBy(*_DATABASE_KEY).agg(F.max(order_col).alias("chosen"))

    full = get_latest(
        backups.filter(has_code(FULL_CODE)).dropna(subset=_DATABASE_KEY), sort_key
    )
    is_after_full = F.col("started_at") >= F.col("chosen.finished_at")
    differential = get_latest(
        find_later_backups(DIFFERENTIAL_CODE, full).filter(is_after_full), sort_key
    )
    bases = full.union(differential)
    logs = find_later_backups(LOG_CODE, get_latest(bases, F.col("chosen"))).select(
        *_DATABASE_KEY, sort_key
    )

    steps = materialize(bases.union(logs).select(*_DATABASE_KEY, "chosen.*"))
    return add_running_measures(
        steps, _DATABASE_KEY, _FINISH_ORDER, before={"earlier": row_count()}
    ).select(
        "database_name",
        (F.col("earlier") + 1).alias("step_no"),
        "catalog_id",
        "type_code",
        "finished_at",
    )


def find_differential_bases(catalog: DataFrame) -> DataFrame:
    """Return each differential's base backup and its size relative to that base.

    The base is the latest full backup that had finished when the differential started.
    """
    with_base = as_of_join(
        catalog.filter(has_code(DIFFERENTIAL_CODE)),
        catalog.filter(has_code(FULL_CODE)),
        _DATABASE_KEY,
        row_order=("started_at", "catalog_id"),
        history_order=_FINISH_ORDER,
        measures={"base": nearest_non_null(F.struct("catalog_id", "size_bytes"))},
    )
    return with_base.select(
        "catalog_id",
        "database_name",
        F.col("base.catalog_id").alias("base_catalog_id"),
        F.try_divide("size_bytes", "base.size_bytes").alias("size_ratio"),
    )


def find_expired_backups(catalog: DataFrame, retention_start: datetime) -> DataFrame:
    """Return the backups that are not needed to restore to ``retention_start`` or later.

    A backup is expired if it finished before its database's anchor: the latest full backup as of
    ``retention_start``. Nothing is deleted.
    """
    candidates = catalog.filter(
        F.col("finished_at") <= timestamp_literal(retention_start)
    )
    anchors = (
        candidates.filter(has_code(FULL_CODE))
        .groupBy(*_DATABASE_KEY)
        .agg(F.max(F.struct(*_FINISH_ORDER)).alias("anchor"))
    )
    return (
        salted_join(candidates, anchors, _DATABASE_KEY, ["catalog_id"])
        .filter(F.col("finished_at") < F.col("anchor.finished_at"))
        .select(
            "catalog_id",
            "database_name",
            "size_bytes",
            F.col("anchor.catalog_id").alias("anchor_catalog_id"),
        )
    )


def detect_size_jumps(catalog: DataFrame, factor: int = 2) -> DataFrame:
    """Return full backups that SHRANK or GREW by more than ``factor`` since the previous one."""
    full_backups = catalog.filter(has_code(FULL_CODE)).dropna(
        subset=["database_name", "finished_at", "size_bytes"]
    )
    with_prev_size = add_running_measures(
        full_backups,
        _DATABASE_KEY,
        _FINISH_ORDER,
        before={"previous_size_bytes": nearest_non_null(F.col("size_bytes"))},
    )
    size, prev_size = (
        F.col(c).cast("decimal(19,0)") for c in ("size_bytes", "previous_size_bytes")
    )
    direction = F.when(size * factor < prev_size, "SHRANK").when(
        size > prev_size * factor, "GREW"
    )
    return with_prev_size.select(
        "catalog_id",
        "database_name",
        "size_bytes",
        "previous_size_bytes",
        direction.alias("direction"),
    ).dropna(subset="direction")


def _not_true(condition: Column) -> Column:
    return ~F.coalesce(condition, F.lit(False))
