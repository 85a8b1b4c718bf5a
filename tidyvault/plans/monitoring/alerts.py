"""Raise an alert for each failed backup and close it once a later backup succeeds."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyvault.operators.joins import salted_join
from tidyvault.operators.keys import filter_new_keys
from tidyvault.operators.ordered import as_of_join, nearest_non_null
from tidyvault.plans.monitoring.codes import (
    ACTIVE,
    CLOSED,
    FAILED,
    SUCCEEDED,
    TEST,
    has_status,
    has_type,
)
from tidyvault.sources.schemas import BACKUP_MESSAGE_WIDTH
from tidyvault.sources.scratch import materialize, scratch_scope
from tidyvault.sources.tables import StoredTable, WriteResult

BACKUP_ERROR = "BACKUP_ERROR"
TEST_ERROR = "TEST_ERROR"
_FAILURE_MESSAGE_INFIX = " backup failed: "


def raise_alert(alerts: StoredTable, failure: Mapping[str, Any]) -> None:
    """Write the alert for a single new FAILED event without running a Spark job."""
    description = failure["backup_type"] + _FAILURE_MESSAGE_INFIX + failure["message"]
    alert = {
        "log_id": failure["log_id"],
        "database_name": failure["database_name"],
        "alert_type": TEST_ERROR if failure["backup_type"] == TEST else BACKUP_ERROR,
        "description": description[:BACKUP_MESSAGE_WIDTH],
        "created_at": failure["event_at"],
    }
    alerts.record([alert])


def describe_failures(
    attempts: DataFrame, width: int | None = BACKUP_MESSAGE_WIDTH
) -> DataFrame:
    """Return failed attempts with an ``alert_type`` and a ``description`` truncated to ``width``."""
    description = F.concat(
        "backup_type", F.lit(_FAILURE_MESSAGE_INFIX), F.coalesce("message", F.lit(""))
    )
    return (
        attempts.filter(has_status(FAILED))
        .withColumn(
            "alert_type", F.when(has_type(TEST), TEST_ERROR).otherwise(BACKUP_ERROR)
        )
        .withColumn(
            "description", F.substring(description, 1, width) if width else description
        )
        .drop("backup_type", "path", "status", "message")
    )


def missing_alerts(failures: DataFrame, existing_alerts: DataFrame) -> DataFrame:
    """Return the ``failures`` (from ``describe_failures``) that have no alert yet."""
    return filter_new_keys(
        failures, existing_alerts.select("log_id").distinct(), "log_id"
    )


def raise_alerts(alerts: StoredTable, attempts: DataFrame) -> WriteResult:
    """Append an alert for each failed attempt that does not have one yet.

    New alerts are ACTIVE and use the current time unless ``attempts`` has a ``created_at`` column.
    """
    with scratch_scope():
        new_alerts = materialize(
            missing_alerts(describe_failures(attempts), alerts.read())
        )
        return alerts.append(new_alerts, id_order=["log_id"])


def find_recoveries(log: DataFrame) -> DataFrame:
    """Match each failed attempt to the next success for the same database and backup type.

    Failures with no later success are omitted.
    """
    join_keys = ["database_name", "backup_type"]
    order_by = ("started_at", "log_id")
    with_next_success = as_of_join(
        log.filter(has_status(FAILED)).select(*join_keys, *order_by),
        log.filter(has_status(SUCCEEDED)),
        join_keys,
        row_order=order_by,
        history_order=order_by,
        measures={"recovery_log_id": nearest_non_null(F.col("log_id"))},
        forward=True,
        inclusive=False,
    )
    return with_next_success.select("log_id", "recovery_log_id").dropna()


def close_recovered_backup_alerts(alerts: StoredTable, log: DataFrame) -> None:
    """Close active alerts whose backup has since succeeded, recording that attempt's log id."""
    is_recovered = has_status(ACTIVE) & F.col("recovery_log_id").isNotNull()
    closed_by_log_id = F.when(is_recovered, F.col("recovery_log_id")).otherwise(
        F.col("closed_by_log_id")
    )
    updated = salted_join(
        alerts.read(), find_recoveries(log), ["log_id"], ["alert_id"], "left"
    )
    updated = updated.withColumns(
        {
            "status": F.when(is_recovered, CLOSED).otherwise(F.col("status")),
            "closed_by_log_id": closed_by_log_id,
        }
    )
    alerts.replace(updated, check_keys=False)
