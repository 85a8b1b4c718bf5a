"""Jobs that update the backup log and alerts are idempotent."""

from datetime import timedelta

from tests.comparing import assert_same_rows
from tests.frames import rows, values
from tidyvault.functions.times import utc_now
from tidyvault.plans.monitoring import alerts, attempts
from tidyvault.sources.parquet import read_table
from tidyvault.sources.schemas import (
    BACKUP_ALERTS,
    BACKUP_EVENTS,
    BACKUP_LOG,
    TRACKED_ALERTS,
)
from tidyvault.sources.tables import create_scratch_table


def test_merge_events_is_idempotent(spark, awkward_data):
    log = create_scratch_table(spark, BACKUP_LOG, awkward_data)
    events = read_table(spark, awkward_data, BACKUP_EVENTS)
    attempts.merge_events(log, events)
    merged = rows(log.read())
    attempts.merge_events(log, events)
    assert_same_rows(rows(log.read()), merged)


def test_alerts_are_appended_once_with_current_timestamp(spark, awkward_data):
    table = create_scratch_table(spark, BACKUP_ALERTS, awkward_data)
    existing = rows(table.read())
    log = read_table(spark, awkward_data, BACKUP_LOG)
    raised = alerts.raise_alerts(table, log)

    [raised_at] = set(values(raised.rows, "created_at"))
    assert timedelta(0) <= utc_now() - raised_at < timedelta(minutes=5)
    assert alerts.raise_alerts(table, log).row_count == 0
    assert_same_rows(rows(table.read()), existing + rows(raised.rows))


def test_closing_alerts_preserves_other_columns_and_is_idempotent(spark, awkward_data):
    table = create_scratch_table(spark, TRACKED_ALERTS, awkward_data)
    before = table.read()
    log = read_table(spark, awkward_data, BACKUP_LOG)
    alerts.close_recovered_backup_alerts(table, log)
    after = table.read()
    alerts.close_recovered_backup_alerts(table, log)

    assert after.filter("closed_by_log_id IS NOT NULL").count() > 0
    assert_same_rows(
        *[rows(df.drop("status", "closed_by_log_id")) for df in (after, before)]
    )
    assert_same_rows(rows(table.read()), rows(after))
