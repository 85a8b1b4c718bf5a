"""Summaries of the backup log and its alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.times import seconds_between
from tidyvault.operators.ordered import sort_with_row_numbers
from tidyvault.plans.monitoring.codes import ACTIVE, FAILED, SUCCEEDED, has_status

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def attempt_counts(backup_log: DataFrame) -> DataFrame:
    """Count backup attempts by database, type and status."""
    keys = ("database_name", "backup_type", "status")
    return backup_log.groupBy(*keys).agg(F.count("*").alias("row_count")).orderBy(*keys)


def last_successes(backup_log: DataFrame) -> DataFrame:
    """Return the latest successful backup time per database and backup type."""
    keys = ("database_name", "backup_type")
    successes = backup_log.filter(has_status(SUCCEEDED))
    return (
        successes.groupBy(*keys)
        .agg(F.max("finished_at").alias("last_backup_at"))
        .orderBy(*keys)
    )


def status_counts(backup_log: DataFrame) -> DataFrame:
    """Count total, successful and failed attempts. The last two are null for an empty log."""
    return backup_log.agg(
        F.count("*").alias("total_count"),
        F.sum(F.when(has_status(SUCCEEDED), 1).otherwise(0)).alias("succeeded_count"),
        F.sum(F.when(has_status(FAILED), 1).otherwise(0)).alias("failed_count"),
    )


def open_alerts(alerts: DataFrame) -> DataFrame:
    """List active alerts, newest first."""
    return sort_with_row_numbers(
        alerts.filter(has_status(ACTIVE)), "alert_id", descending=True
    )


def failure_causes(backup_log: DataFrame) -> DataFrame:
    """Group failures by the error message's first line, with quoted strings and numbers masked."""
    first_line = F.substring_index("message", "\n", 1)
    cause = F.regexp_replace(
        F.regexp_replace(first_line, "'[^']*'", "?"), "[0-9]+", "#"
    )
    return (
        backup_log.filter(has_status(FAILED))
        .groupBy(cause.alias("cause"))
        .agg(
            F.count("*").alias("failure_count"),
            F.count_distinct("database_name").alias("database_count"),
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
        )
    )


def duration_quantiles(backup_log: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 and the maximum duration of successful backups."""
    percentiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    duration = seconds_between(F.col("started_at"), F.col("finished_at"))
    quantiles = F.percentile_approx(
        duration, list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        backup_log.filter(
            has_status(SUCCEEDED) & (F.col("finished_at") >= F.col("started_at"))
        )
        .groupBy("database_name", "backup_type")
        .agg(
            F.count("*").alias("backup_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(percentiles)],
            F.max(duration).alias("max_seconds"),
        )
    )
