"""Timeline analysis of backup attempts: failure streaks, overlaps and peak concurrency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.times import hour_start
from tidyvault.operators.ordered import nearest_non_null, add_running_measures, total
from tidyvault.plans.monitoring.codes import (
    FAILED,
    SUCCEEDED,
    TEST,
    has_status,
    has_type,
)
from tidyvault.sources.scratch import materialize


def failure_streaks(backup_log: DataFrame) -> DataFrame:
    """Return each database's streaks of consecutive failures, with the success that ended each.

    Failures are grouped into streaks by their next successful attempt.
    """
    attempts = backup_log.filter(has_status(FAILED, SUCCEEDED) & ~has_type(TEST))
    next_success = nearest_non_null(
        F.when(has_status(SUCCEEDED), F.struct("log_id", "finished_at"))
    )
    order_cols = ["started_at", "log_id"]
    return (
        add_running_measures(
            attempts, ["database_name"], order_cols, after={"recovery": next_success}
        )
        .filter(has_status(FAILED))
        .groupBy("database_name", "recovery")
        .agg(
            F.min(F.struct(*order_cols)).alias("first"),
            F.count("*").alias("failure_count"),
        )
        .select(
            "database_name",
            F.col("first.log_id").alias("first_log_id"),
            F.col("first.started_at").alias("first_failed_at"),
            "failure_count",
            F.col("recovery.log_id").alias("recovery_log_id"),
            F.col("recovery.finished_at").alias("recovered_at"),
        )
    )


def find_overlapping_attempts(backup_log: DataFrame) -> DataFrame:
    """Return attempts that overlap others for the same database, with their overlap counts.

    Running totals avoid a self-join: an attempt overlaps every attempt that starts before it ends,
    except itself and those that had ended by the time it started.
    """
    is_start = F.col("change") > 0
    events = _timed(backup_log).select(
        "database_name",
        "log_id",
        _explode_concurrency_deltas(
            (F.col("started_at"), 1), (F.col("finished_at"), -1)
        ),
    )
    running_totals = add_running_measures(
        events,
        ["database_name"],
        ["at", "change", "log_id"],
        before={
            "starts": total(is_start.cast("int")),
            "ends": total((~is_start).cast("int")),
        },
    )
    overlap_count = (
        F.sum(F.when(is_start, -F.col("ends")).otherwise(F.col("starts"))) - 1
    )
    return (
        running_totals.groupBy("log_id", "database_name")
        .agg(overlap_count.alias("overlap_count"))
        .filter(F.col("overlap_count") > 0)
    )


def hourly_peak_concurrency(backup_log: DataFrame) -> DataFrame:
    """Return the peak concurrency and when it occurred for each hour in which a backup starts.

    Concurrency is a running total of starts (+1) and ends (-1). A zero delta at the top of the
    hour ensures that concurrency carried over from the previous hour is considered for the peak.
    """
    start = F.col("started_at")
    end = F.col("finished_at")
    deltas = materialize(
        _timed(backup_log)
        .select(
            _explode_concurrency_deltas((start, 1), (end, -1), (hour_start(start), 0))
        )
        .groupBy("at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    running_totals = add_running_measures(
        deltas, [], ["at"], before={"earlier": total(F.col("change"))}
    )
    concurrency = F.col("earlier") + F.col("change")
    return (
        running_totals.groupBy(hour_start(F.col("at")).alias("hour_start"))
        .agg(
            F.sum("starts").alias("started_count"),
            F.max(concurrency).alias("peak_running"),
            F.min_by("at", F.struct(-concurrency, "at")).alias("peak_at"),
        )
        .filter(F.col("started_count") > 0)
    )


def _timed(backup_log: DataFrame) -> DataFrame:
    return backup_log.filter(F.col("finished_at") > F.col("started_at"))


def _explode_concurrency_deltas(*deltas: tuple[Column, int]) -> Column:
    """Explode (timestamp, concurrency delta) pairs into ``at, change`` rows."""
    structs = [
        F.struct(ts.alias("at"), F.lit(delta).alias("change")) for ts, delta in deltas
    ]
    return F.inline(F.array(*structs))
