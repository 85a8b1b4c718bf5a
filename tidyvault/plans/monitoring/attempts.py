"""The backup log, one row per attempt, derived from start and finish events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.times import timestamp_literal
from tidyvault.plans.monitoring.codes import STARTED, has_status
from tidyvault.sources.tables import StoredTable

_REPORTED_COLUMNS = ("database_name", "backup_type", "path", "status", "message")
_OUTCOME_COLUMNS = ("status", "message", "finished_at")


def aggregate_attempt_events(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per attempt, tolerating out-of-order and duplicate events.

    The latest finish event determines the outcome. Ties are broken alphabetically by status, so
    FAILED takes precedence over SUCCEEDED. An attempt with no finish event stays STARTED.
    """
    is_start = has_status(STARTED)
    event_time = F.col("event_at")
    latest_first = timestamp_literal(datetime(1970, 1, 1)) - event_time
    precedence = F.struct(is_start, latest_first, "status")
    return (
        events.groupBy("log_id")
        .agg(
            F.min_by(F.struct(*_REPORTED_COLUMNS), precedence).alias("deciding"),
            F.min(F.when(is_start, event_time)).alias("started_at"),
            F.max(F.when(~is_start, event_time)).alias("finished_at"),
        )
        .select("log_id", "deciding.*", "started_at", "finished_at")
    )


def upsert_attempts(log: DataFrame, events: DataFrame) -> DataFrame:
    """Return the log with new attempts inserted and open ones updated with their outcome.

    Finished attempts are never modified.
    """
    columns = [column for column in log.columns if column != "log_id"]
    existing = F.col("logged")
    incoming = F.col("reported")
    inserted = incoming.withField(
        "started_at", F.coalesce(incoming["started_at"], incoming["finished_at"])
    )
    completed = F.struct(
        *[
            (incoming if c in _OUTCOME_COLUMNS else existing)[c].alias(c)
            for c in columns
        ]
    )
    merged = (
        F.when(existing.isNull(), inserted)
        .when(
            (existing["status"] == STARTED) & (incoming["status"] != STARTED), completed
        )
        .otherwise(existing)
    )
    attempts = aggregate_attempt_events(events).select(
        "log_id", F.struct(*columns).alias("reported")
    )
    return (
        log.select("log_id", F.struct(*columns).alias("logged"))
        .join(attempts, "log_id", "full")
        .select("log_id", merged.alias("merged"))
        .select("log_id", "merged.*")
    )


def merge_events(log: StoredTable, events: DataFrame) -> None:
    """Merge events into the stored log. The merge is atomic and idempotent."""
    log.replace(upsert_attempts(log.read(), events), check_keys=False)
