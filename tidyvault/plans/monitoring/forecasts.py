"""Failure risk and duration models trained on the backup log.

Features are point-in-time correct: they use only data available when the attempt started. An
outcome becomes available at the later of its attempt's start and finish times, so a backward clock
adjustment cannot leak an attempt's outcome into its own features.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.times import timestamp_literal, seconds_between
from tidyvault.operators.linear_models import fit_linear, fit_logistic
from tidyvault.operators.ordered import (
    Measure,
    as_of_join,
    nearest_non_null,
    row_count,
    total,
)
from tidyvault.plans.monitoring.codes import (
    DIFFERENTIAL,
    FAILED,
    FULL,
    SUCCEEDED,
    has_status,
    has_type,
)
from tidyvault.sources.scratch import materialize

SLOW_FACTOR = 3
HOUR_SECONDS = 3_600

# Smoothing pseudocounts, which set the prior failure odds for a database with no history.
PRIOR_FAILURES = 0.5
PRIOR_SUCCESSES = 5.0


def predict_failure_risk(backup_log: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on attempts started before ``cutoff``; predict ``failure_probability`` for later ones.

    Failures occur in bursts caused by either the database or the destination folder, so the
    features cover the history of both.
    """
    is_failed = has_status(FAILED)
    attempts = backup_log.filter(has_type(FULL, DIFFERENTIAL)).select(
        "log_id",
        "database_name",
        "backup_type",
        F.regexp_extract("path", r"(?s)\A(.*)[/\\]", 1).alias("folder"),
        "status",
        "started_at",
        "finished_at",
    )
    outcomes = attempts.filter(has_status(SUCCEEDED, FAILED))
    database_measures = {
        "failures": total(is_failed.cast("int")),
        "successes": total((~is_failed).cast("int")),
        "last_failed": nearest_non_null(is_failed),
        "last_failure_at": nearest_non_null(F.when(is_failed, F.col("known_at"))),
        "last_success_at": nearest_non_null(F.when(~is_failed, F.col("known_at"))),
    }
    folder_measures = {
        "folder_last_failed": nearest_non_null(is_failed),
        "folder_last_failure_at": nearest_non_null(
            F.when(is_failed, F.col("known_at"))
        ),
    }
    enriched = _with_history(attempts, outcomes, ["database_name"], database_measures)
    enriched = _with_history(enriched, outcomes, ["folder"], folder_measures)

    failure_odds = (F.col("failures") + PRIOR_FAILURES) / (
        F.col("successes") + PRIOR_SUCCESSES
    )
    features = {
        "log odds of failure so far": F.log(failure_odds),
        "last attempt failed": F.col("last_failed"),
        "failed within hours": _recency("last_failure_at", hours=2),
        "failed within days": _recency("last_failure_at", hours=48),
        "succeeded within a day": _recency("last_success_at", hours=24),
        "last attempt in folder failed": F.col("folder_last_failed"),
        "folder failed within the hour": _recency("folder_last_failure_at", hours=1),
        "is full": has_type(FULL),
    }
    is_before_cutoff = F.col("started_at") < timestamp_literal(cutoff)
    model = fit_logistic(
        enriched.filter(is_before_cutoff & has_status(SUCCEEDED, FAILED)),
        features,
        is_failed,
    )
    return enriched.filter(~is_before_cutoff).select(
        "log_id", model.probability(features).alias("failure_probability")
    )


def forecast_durations(backup_log: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on backups finished before ``cutoff``; predict later durations and flag slow backups.

    Durations vary multiplicatively, so the model is fitted on a log scale. It uses the mean and
    latest log duration for the same database and backup type, and falls back to the type alone
    when there is no history.
    """
    backups = backup_log.filter(
        has_status(SUCCEEDED)
        & has_type(FULL, DIFFERENTIAL)
        & (F.col("finished_at") > F.col("started_at"))
    ).select(
        "log_id",
        "database_name",
        "backup_type",
        "started_at",
        "finished_at",
        seconds_between(F.col("started_at"), F.col("finished_at")).alias(
            "actual_seconds"
        ),
    )
    log_seconds = F.log("actual_seconds")
    measures = {
        "runs": row_count(),
        "log_total": total(log_seconds),
        "log_last": nearest_non_null(log_seconds),
    }
    enriched = _with_history(
        backups, backups, ["database_name", "backup_type"], measures
    )

    is_first_run = F.col("runs") == 0
    features = {
        "usual duration": F.try_divide("log_total", "runs"),
        "last duration": F.col("log_last"),
        "is full": has_type(FULL),
        "is first": is_first_run,
        "is first full": is_first_run & has_type(FULL),
    }
    model = fit_linear(
        enriched.filter(F.col("finished_at") < timestamp_literal(cutoff)),
        features,
        log_seconds,
    )
    return (
        enriched.filter(F.col("started_at") >= timestamp_literal(cutoff))
        .select(
            "log_id",
            "actual_seconds",
            F.exp(model.margin(features)).alias("predicted_seconds"),
        )
        .withColumn(
            "is_slow",
            F.col("actual_seconds") > SLOW_FACTOR * F.col("predicted_seconds"),
        )
    )


def _with_history(
    attempts: DataFrame,
    outcomes: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add ``measures`` over the outcomes known before each attempt started, joined on ``keys``."""
    known_outcomes = outcomes.dropna(subset="finished_at").withColumn(
        "known_at", F.greatest("started_at", "finished_at")
    )
    return materialize(
        as_of_join(
            attempts,
            known_outcomes,
            keys,
            row_order=("started_at", "log_id"),
            history_order=("known_at", "log_id"),
            measures=measures,
            inclusive=False,
        )
    )


def _recency(time_column: str, hours: int) -> Column:
    """Return a recency weight that decays exponentially from 1 with time constant ``hours``."""
    elapsed = seconds_between(F.col(time_column), F.col("started_at"))
    return F.exp(-elapsed / (hours * HOUR_SECONDS))
