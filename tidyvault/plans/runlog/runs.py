"""Derive runs, step durations and audit findings from a step log that has no run id."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.text import look_up
from tidyvault.functions.times import seconds_between
from tidyvault.operators.ordered import nearest_non_null, add_running_measures, total
from tidyvault.operators.quantiles import exact_summary
from tidyvault.plans.runlog import steps
from tidyvault.sources.scratch import materialize


def assign_runs(log_df: DataFrame) -> DataFrame:
    """Add each row's ``start_log_id`` (null outside a run) and the ``previous`` log row.

    A run begins at a START row and lasts until an END or ERROR row, or else until the next START.
    A non-START row therefore belongs to a run only when the nearest preceding boundary is a START.
    """
    step, boundary = F.col("step"), F.col("boundary")
    is_boundary = step.isin(steps.START, steps.END, steps.ERROR)
    lagged_df = add_running_measures(
        log_df,
        [],
        ["log_id"],
        before={
            "boundary": nearest_non_null(
                F.when(is_boundary, F.struct("step", "log_id"))
            ),
            "previous": nearest_non_null(F.struct("step", "created_at")),
        },
    )
    start_log_id = F.when(step == steps.START, F.col("log_id")).when(
        boundary["step"] == steps.START, boundary["log_id"]
    )
    return lagged_df.withColumn("start_log_id", start_log_id).drop("boundary")


def number_steps(log_df: DataFrame) -> DataFrame:
    """Add ``run_no`` and ``step_no``. Assumes consecutive log ids, as written by a load."""
    is_start = F.col("step") == steps.START
    running_counts_df = add_running_measures(
        log_df,
        [],
        ["log_id"],
        before={
            "starts": total(is_start.cast("int")),
            "start_log_id": nearest_non_null(F.when(is_start, F.col("log_id"))),
        },
    )
    step_no = F.when(is_start, 1).otherwise(F.col("log_id") - F.col("start_log_id") + 1)
    return running_counts_df.select(
        (F.col("starts") + is_start.cast("int")).cast("int").alias("run_no"),
        step_no.cast("int").alias("step_no"),
        *log_df.columns,
    )


def run_history(log_df: DataFrame) -> DataFrame:
    """Summarize each run's outcome (SUCCEEDED, FAILED or INTERRUPTED), timestamps and counts."""
    outcome = (
        F.when(_has_step(steps.END), "SUCCEEDED")
        .when(_has_step(steps.ERROR), "FAILED")
        .otherwise("INTERRUPTED")
    )
    return (
        _filter_rows_in_runs(assign_runs(log_df))
        .groupBy("start_log_id")
        .agg(
            outcome.alias("outcome"),
            F.min_by("created_at", "log_id").alias("started_at"),
            F.max_by("created_at", "log_id").alias("ended_at"),
            F.count("*").alias("step_count"),
            _last_row_count_for_step(steps.LOAD_STAGING).alias("staged_count"),
            _last_row_count_for_step(steps.LOAD_REJECT).alias("reject_count"),
            _last_row_count_for_step(steps.LOAD_CLEAN).alias("loaded_count"),
            F.max(F.when(F.col("step") == steps.ERROR, F.col("description"))).alias(
                "error_text"
            ),
        )
    )


def step_durations(log_df: DataFrame) -> DataFrame:
    """Summarize each step's duration, measured from the previous log row.

    Negative durations caused by the clock moving backward are ignored.
    """
    seconds = seconds_between(F.col("previous.created_at"), F.col("created_at"))
    durations_df = (
        _filter_rows_in_runs(assign_runs(log_df))
        .select("step", seconds.alias("seconds"))
        .filter((F.col("step") != steps.START) & (F.col("seconds") >= 0))
    )
    return exact_summary(durations_df, ["step"], "seconds").toDF(
        "step", "duration_count", "mean_seconds", "median_seconds", "max_seconds"
    )


def audit_findings(log_df: DataFrame) -> DataFrame:
    """Find appends made outside any load, and completed loads with inconsistent steps or counts.

    - OUTSIDE_INSERT: an INSERT_AUDIT row that belongs to no run.
    - BAD_SEQUENCE: a run ended with END without logging exactly the ten steps in order.
    - VALIDATE_MISMATCH: a run's validated row count differs from its staged row count.
    - AUDIT_MISMATCH: a run's audited insert count differs from its reported load count.
    - CARRY_MISMATCH: a run's cleared row counts differ from those the previous run wrote.

    The last three checks compare only runs with a valid step sequence. Run-level findings are
    keyed by the id of the run's START row.
    """
    assigned_df = assign_runs(log_df)
    is_outside_insert = F.col("start_log_id").isNull() & (
        F.col("step") == steps.INSERT_AUDIT
    )
    expected_step = look_up(F.col("previous.step"), dict(pairwise(steps.LOAD_STEPS)))
    is_valid_sequence = (F.count("*") == len(steps.LOAD_STEPS)) & (
        F.count_if(F.col("step") == expected_step) == len(steps.LOAD_STEPS) - 1
    )
    counts = F.struct(
        *[_last_row_count_for_step(step).alias(step) for step in steps.LOAD_STEPS]
    )
    entries_df = materialize(
        assigned_df.filter(F.col("start_log_id").isNotNull() | is_outside_insert)
        .groupBy(F.coalesce("start_log_id", "log_id").alias("first_log_id"))
        .agg(
            _has_step(steps.START).alias("is_run"),
            _has_step(steps.END).alias("ended"),
            F.when(is_valid_sequence, counts).alias("counts"),
        )
        .withColumnRenamed("first_log_id", "log_id")
    )

    previous_run = nearest_non_null(F.when(F.col("is_run"), F.struct("counts")))
    current_counts = F.col("counts")
    previous_counts = F.col("run_before.counts")
    checks = {
        "OUTSIDE_INSERT": ~F.col("is_run"),
        "BAD_SEQUENCE": F.col("ended") & current_counts.isNull(),
        "VALIDATE_MISMATCH": current_counts[steps.VALIDATE]
        != current_counts[steps.LOAD_STAGING],
        "AUDIT_MISMATCH": current_counts[steps.INSERT_AUDIT]
        != current_counts[steps.LOAD_CLEAN],
        "CARRY_MISMATCH": (
            current_counts[steps.CLEAR_STAGING] != previous_counts[steps.LOAD_STAGING]
        )
        | (current_counts[steps.CLEAR_REJECT] != previous_counts[steps.LOAD_REJECT]),
    }
    findings = F.array(*[F.when(condition, name) for name, condition in checks.items()])
    return (
        add_running_measures(
            entries_df, [], ["log_id"], before={"run_before": previous_run}
        )
        .select("log_id", F.explode(findings).alias("finding"))
        .filter(F.col("finding").isNotNull())
    )


def _filter_rows_in_runs(df: DataFrame) -> DataFrame:
    return df.filter(F.col("start_log_id").isNotNull())


def _has_step(step: str) -> Column:
    return F.count_if(F.col("step") == step) > 0


def _last_row_count_for_step(step: str) -> Column:
    """Return the ``row_count`` of a run's last log row for ``step``."""
    return F.max_by("row_count", F.when(F.col("step") == step, F.col("log_id")))
