"""Streaming jobs that process incoming backup events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidyvault.operators.keys import filter_new_keys
from tidyvault.plans.monitoring.alerts import describe_failures
from tidyvault.plans.monitoring.attempts import aggregate_attempt_events
from tidyvault.sources.revisions import MergeOnReadTable
from tidyvault.sources.schemas import RUNNING_BACKUPS, STALLED_BACKUPS, STREAM_CLOCK
from tidyvault.sources.tables import StoredTable
from tidyvault.sources.versions import MicroBatch
from tidyvault.streaming.memory import (
    ExternalKeyTracker,
    deduplicate_across_batches,
    for_each_batch_with_totals,
    for_each_update,
)


def upsert_backup_log(
    events: DataFrame, log_table: MergeOnReadTable
) -> DataStreamWriter:
    """Upsert one row per backup attempt. Events may arrive out of order."""
    return for_each_update(
        aggregate_attempt_events(events),
        log_table,
        lambda updates_df, batch: log_table.upsert(updates_df, once=batch),
    )


def alert_on_failures(events: DataFrame, alerts_table: StoredTable) -> DataStreamWriter:
    """Append an alert, stamped with the event time, for each failed attempt that has none yet."""
    key_tracker = ExternalKeyTracker(alerts_table, "log_id")

    def append_alerts(
        batch_df: DataFrame, totals_df: DataFrame, batch: MicroBatch
    ) -> None:
        key_tracker.append(
            deduplicate_across_batches(batch_df, totals_df, ["log_id"]),
            ["log_id"],
            batch,
        )

    failures_df = describe_failures(events).withColumnRenamed("event_at", "created_at")
    return for_each_batch_with_totals(
        failures_df, ["log_id"], alerts_table, append_alerts, also=key_tracker.initial()
    )


class StalledBackupMonitor:
    """Detects backups that take longer than ``limit``, storing its tables under ``root``.

    The current time is the maximum event time seen. Only attempts still within the limit can change
    status without a new event of their own, so only those are re-evaluated as time advances.
    """

    def __init__(
        self, spark: SparkSession, root: str, limit: timedelta = timedelta(hours=1)
    ):
        self.limit = limit
        self.settled = MergeOnReadTable(
            spark, f"{root}/settled", STALLED_BACKUPS, "log_id"
        )
        self.running = StoredTable(spark, f"{root}/running", RUNNING_BACKUPS)
        self.clock = StoredTable(spark, f"{root}/clock", STREAM_CLOCK)

    def findings(self) -> DataFrame:
        """Return stalled attempts: SLOW if they finished late, UNFINISHED if they are overdue."""
        return self.settled.current().dropna(subset="stall_type")

    def watch(self, events: DataFrame) -> DataStreamWriter:
        """Return a writer that tracks stalled attempts. Late events correct or retract results."""
        attempts_df = aggregate_attempt_events(events).select(*RUNNING_BACKUPS.columns)
        return for_each_update(attempts_df, self.settled, self._update)

    def _update(self, updates_df: DataFrame, batch: MicroBatch) -> None:
        times_df = self.clock.read().union(
            updates_df.select(F.greatest("started_at", "finished_at"))
        )
        now = self.clock.replace(
            times_df.agg(F.max("event_at").alias("event_at"))
        ).rows.scalar()

        deadline = F.col("started_at") + F.lit(self.limit)
        finished_at = F.col("finished_at")
        unchanged_df = filter_new_keys(self.running.read(), updates_df, "log_id")
        candidates_df = unchanged_df.union(updates_df).filter(deadline.isNotNull())
        is_running = finished_at.isNull() & (now <= deadline)
        stall_type = F.when(finished_at.isNull(), "UNFINISHED").when(
            finished_at > deadline, "SLOW"
        )
        classified_df = candidates_df.filter(~is_running).withColumn(
            "stall_type", stall_type
        )
        self.settled.upsert(classified_df, once=batch)
        self.running.replace(candidates_df.filter(is_running), once=batch)
