"""Daily backup schedule compliance, backup lag and data loss windows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyvault.functions.times import timestamp_literal, seconds_between
from tidyvault.operators.joins import salted_join
from tidyvault.operators.ordered import (
    as_of_join,
    max_measure,
    add_running_measures,
    min_measure,
)
from tidyvault.plans.monitoring.codes import (
    DIFFERENTIAL,
    FAILED,
    FULL,
    STARTED,
    SUCCEEDED,
    has_status,
    has_type,
)
from tidyvault.sources.scratch import materialize


def database_health(
    backup_log: DataFrame, as_of: datetime, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return each database's latest backup times, failures since then and ``health`` at ``as_of``.

    ``health`` is NEVER if there is no full backup, OVERDUE if the latest full or differential
    backup is older than ``max_age``, and CURRENT otherwise.
    """
    in_scope = has_type(FULL, DIFFERENTIAL) & (
        F.col("started_at") <= timestamp_literal(as_of)
    )
    is_complete = (
        in_scope
        & has_status(SUCCEEDED)
        & (F.col("finished_at") <= timestamp_literal(as_of))
    )
    database_stats = backup_log.groupBy("database_name").agg(
        F.max(F.when(is_complete, F.col("finished_at"))).alias("last_backup_at"),
        F.max(F.when(is_complete & has_type(FULL), F.col("finished_at"))).alias(
            "last_full_at"
        ),
        F.count_if(in_scope & has_status(STARTED)).alias("unfinished_count"),
    )
    last_backup_at = F.col("last_backup_at")
    recent_failures = (
        salted_join(
            backup_log.filter(in_scope & has_status(FAILED)),
            database_stats,
            ["database_name"],
            ["log_id"],
        )
        .filter(last_backup_at.isNull() | (F.col("started_at") > last_backup_at))
        .groupBy("database_name")
        .count()
    )
    health = (
        F.when(F.col("last_full_at").isNull(), "NEVER")
        .when(last_backup_at < timestamp_literal(as_of - max_age), "OVERDUE")
        .otherwise("CURRENT")
    )
    return database_stats.join(recent_failures, "database_name", "left").select(
        "database_name",
        "last_backup_at",
        "last_full_at",
        F.zeroifnull("count").alias("failures_since"),
        "unfinished_count",
        health.alias("health"),
    )


def find_backup_gaps(backup_log: DataFrame) -> DataFrame:
    """Find date ranges with no successful full backup between a database's first and last attempt.

    Attempts are first aggregated to one row per database and day, which bounds each window
    partition by the number of calendar days. A gap runs from one covered day to the next,
    exclusive, so no rows need to be generated for days without attempts.
    """
    day, is_covered = F.col("day"), F.col("covered")
    daily_stats = backup_log.groupBy(
        "database_name", F.col("started_at").cast("date").alias("day")
    ).agg(
        F.bool_or(has_type(FULL) & has_status(SUCCEEDED)).alias("covered"),
        F.count_if(has_type(FULL) & has_status(FAILED)).alias("failures"),
    )
    window = Window.partitionBy("database_name").orderBy("day")
    gaps = (
        daily_stats.withColumn(
            "last_covered", F.max(F.when(is_covered, day)).over(window)
        )
        .withColumn("until", F.coalesce(F.date_sub(F.lead(day).over(window), 1), day))
        .groupBy("database_name", "last_covered")
        .agg(
            F.coalesce(F.date_add("last_covered", 1), F.min(day)).alias("first_day"),
            F.max("until").alias("last_day"),
            F.sum(F.when(is_covered, 0).otherwise(F.col("failures"))).alias(
                "failed_count"
            ),
        )
    )
    day_count = (F.datediff("last_day", "first_day") + 1).cast("long")
    return gaps.filter(day_count > 0).select(
        "database_name",
        "first_day",
        "last_day",
        day_count.alias("day_count"),
        "failed_count",
    )


def daily_backup_lag(raw: DataFrame, backup_log: DataFrame, database: str) -> DataFrame:
    """Return the lag until raw records were included in a backup of ``database``, by arrival date.

    A backup contains the records that arrived before it started. Backups can overlap, so the lag
    runs to the earliest finish of any later backup, which may not be the next one to start.
    """
    with_backup_time = as_of_join(
        raw.select("created_at", "raw_id").dropna(subset="created_at"),
        _filter_restorable(backup_log).filter(F.col("database_name") == database),
        [],
        row_order=("created_at", "raw_id"),
        history_order=("started_at", "log_id"),
        measures={"protected_at": min_measure(F.col("finished_at"))},
        forward=True,
    )
    lag = seconds_between(F.col("created_at"), F.col("protected_at"))
    return with_backup_time.groupBy(
        F.col("created_at").cast("date").alias("received_on")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("protected_at").isNull()).alias("unprotected_count"),
        F.avg(lag).alias("mean_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
    )


def data_loss_windows(
    backup_log: DataFrame, as_of: datetime, rpo: timedelta = timedelta(hours=26)
) -> DataFrame:
    """Return each database's worst-case data loss window and RPO breach count up to ``as_of``.

    Potential loss peaks just before a backup finishes and at ``as_of``. It is measured from the
    latest start time of the backups finished by then. Before the first backup all data is at risk,
    so it is measured from the database's first attempt. A database that still has no backup is
    flagged ``is_unprotected``. The default ``rpo`` (recovery point objective) is one day plus the
    time to take a backup.
    """
    backups = _filter_restorable(backup_log).filter(
        F.col("finished_at") <= timestamp_literal(as_of)
    )
    first_seen = F.least(F.min("started_at"), timestamp_literal(as_of))

    def make_sentinel(tiebreaker: int, timestamp: Column) -> Column:
        time_cols = (timestamp.alias("started_at"), timestamp.alias("finished_at"))
        return F.struct(F.lit(tiebreaker).alias("turn"), *time_cols)

    sentinels = (
        backup_log.groupBy("database_name")
        .agg(
            F.array(
                make_sentinel(-1, first_seen),
                make_sentinel(1, timestamp_literal(as_of)),
            ).alias("edges")
        )
        .select("database_name", F.inline("edges"))
    )
    timeline = backups.withColumn("turn", F.lit(0)).select(*sentinels.columns, "log_id")
    loss_windows = add_running_measures(
        timeline.unionByName(materialize(sentinels), allowMissingColumns=True),
        ["database_name"],
        ["finished_at", "turn", "log_id"],
        before={"safe_until": max_measure(F.col("started_at"))},
    )
    loss_seconds = seconds_between(F.col("safe_until"), F.col("finished_at"))
    sort_key = F.when(loss_seconds.isNotNull(), F.struct(-loss_seconds, "finished_at"))
    return loss_windows.groupBy("database_name").agg(
        F.count("log_id").alias("backup_count"),
        F.max(loss_seconds).alias("worst_loss_seconds"),
        F.min_by("finished_at", sort_key).alias("worst_until"),
        F.count_if(loss_seconds > rpo.total_seconds()).alias("breach_count"),
        (F.count("log_id") == 0).alias("is_unprotected"),
    )


def _filter_restorable(backup_log: DataFrame) -> DataFrame:
    """Return successful full and differential backups with a non-negative duration."""
    has_valid_times = F.col("finished_at") >= F.col("started_at")
    return backup_log.filter(
        has_status(SUCCEEDED) & has_type(FULL, DIFFERENTIAL) & has_valid_times
    )
