"""Monitoring queries over the backup log, events, alerts and catalog in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidyvault.operators.ordered import sort_with_row_numbers
from tidyvault.plans.monitoring import (
    alerts,
    attempts,
    catalog,
    forecasts,
    reports,
    schedule,
    timeline,
)
from tidyvault.sources.parquet import read_table
from tidyvault.sources.schemas import (
    BACKUP_ALERTS,
    BACKUP_CATALOG,
    BACKUP_EVENTS,
    BACKUP_LOG,
    CUSTOMER_DATABASE,
    RAW_CUSTOMERS,
    TRACKED_ALERTS,
)
from tidyvault.sources.tables import create_scratch_table

REPORT_TIME = datetime(2024, 4, 1)
RESTORE_TARGET = datetime(2024, 3, 15, 12)
RETENTION_STARTS = datetime(2024, 3, 1)
FORECAST_STARTS = datetime(2024, 3, 1)


def backup_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate start and finish events into one row per backup attempt."""
    return attempts.aggregate_attempt_events(read_table(spark, data_dir, BACKUP_EVENTS))


def backup_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending events into the stored backup log and return the result."""
    log_table = create_scratch_table(spark, BACKUP_LOG.without_widths(), data_dir)
    attempts.merge_events(log_table, read_table(spark, data_dir, BACKUP_EVENTS))
    return log_table.read()


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return alerts for failed backups that do not have one yet."""
    table = create_scratch_table(spark, BACKUP_ALERTS.without_widths(), data_dir)
    return alerts.raise_alerts(table, _read_log(spark, data_dir)).rows


def close_recovered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close alerts whose backup has since succeeded and return the status of every alert."""
    table = create_scratch_table(spark, TRACKED_ALERTS.without_widths(), data_dir)
    alerts.close_recovered_backup_alerts(table, _read_log(spark, data_dir))
    return table.read().select("alert_id", "log_id", "status", "closed_by_log_id")


def backup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count backup attempts by database, type and status."""
    return reports.attempt_counts(_read_log(spark, data_dir))


def last_successful_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful backup time per database and backup type."""
    return reports.last_successes(_read_log(spark, data_dir))


def backup_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, successful and failed attempt counts."""
    return reports.status_counts(_read_log(spark, data_dir))


def backup_log_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all backup attempts, newest first."""
    return sort_with_row_numbers(_read_log(spark, data_dir), "log_id", descending=True)


def alert_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all alerts, newest first."""
    return sort_with_row_numbers(
        read_table(spark, data_dir, BACKUP_ALERTS), "alert_id", descending=True
    )


def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active alerts, newest first."""
    return reports.open_alerts(read_table(spark, data_dir, BACKUP_ALERTS))


def backup_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures by error message, ignoring paths, names and numbers."""
    return reports.failure_causes(_read_log(spark, data_dir))


def approx_backup_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate duration quantiles of successful backups per database and type."""
    return reports.duration_quantiles(_read_log(spark, data_dir))


def overdue_backups(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Report whether each database's backups meet the daily schedule."""
    return schedule.database_health(_read_log(spark, data_dir), as_of)


def missed_backup_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a database missed its daily full backup."""
    return schedule.find_backup_gaps(_read_log(spark, data_dir))


def raw_backup_lag(
    spark: SparkSession, data_dir: str, database: str = CUSTOMER_DATABASE
) -> DataFrame:
    """Return the lag between raw records arriving and being backed up, by arrival date."""
    raw = read_table(spark, data_dir, RAW_CUSTOMERS)
    return schedule.daily_backup_lag(raw, _read_log(spark, data_dir), database)


def worst_data_loss_windows(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the worst-case data loss window for each database."""
    return schedule.data_loss_windows(_read_log(spark, data_dir), as_of)


def backup_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failures into streaks, each with the successful backup that ended it."""
    return timeline.failure_streaks(_read_log(spark, data_dir))


def overlapping_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backups that overlapped another backup of the same database."""
    return timeline.find_overlapping_attempts(_read_log(spark, data_dir))


def backup_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent backups per hour across all databases."""
    return timeline.hourly_peak_concurrency(_read_log(spark, data_dir))


def catalog_backup_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog entry's type code and its label."""
    decoded = catalog.with_backup_type(_read_catalog(spark, data_dir))
    return decoded.select("catalog_id", "type_code", "backup_type")


def catalog_latest_backups(
    spark: SparkSession, data_dir: str, database: str = CUSTOMER_DATABASE
) -> DataFrame:
    """Return the latest backup time per type for ``database`` from the catalog, not the log."""
    return catalog.latest_backups(_read_catalog(spark, data_dir), database)


def catalog_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mismatches between the backup log and the catalog."""
    return catalog.reconcile(_read_log(spark, data_dir), _read_catalog(spark, data_dir))


def restore_plan(
    spark: SparkSession, data_dir: str, target: datetime = RESTORE_TARGET
) -> DataFrame:
    """Return the ordered restore chain that brings each database to the ``target`` time."""
    return catalog.restore_steps(_read_catalog(spark, data_dir), target)


def differential_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each differential's base full backup, to spot orphaned or oversized differentials."""
    return catalog.find_differential_bases(_read_catalog(spark, data_dir))


def expired_backups(
    spark: SparkSession, data_dir: str, retention_start: datetime = RETENTION_STARTS
) -> DataFrame:
    """Return the backups that are not needed to restore to ``retention_start`` or later."""
    return catalog.find_expired_backups(_read_catalog(spark, data_dir), retention_start)


def backup_size_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full backups less than half or more than twice the size of the previous one."""
    return catalog.detect_size_jumps(_read_catalog(spark, data_dir))


def backup_failure_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_STARTS
) -> DataFrame:
    """Predict failure probability for attempts from ``cutoff`` onward, training on earlier ones."""
    return forecasts.predict_failure_risk(_read_log(spark, data_dir), cutoff)


def backup_duration_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_STARTS
) -> DataFrame:
    """Predict the duration of each backup from ``cutoff`` onward and flag unusually slow ones."""
    return forecasts.forecast_durations(_read_log(spark, data_dir), cutoff)


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BACKUP_LOG)


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BACKUP_CATALOG)
