"""Check reports on synthetic rows against hand-computed results for ties, nulls and boundaries."""

from datetime import date, datetime, timedelta

import pytest

from tests.awkward_tables import write_tables
from tests.frames import record, rows
from tidyvault.registry import all_queries

OK, BAD, OPEN = "SUCCEEDED", "FAILED", "STARTED"
FULL, DIFF = "FULL", "DIFFERENTIAL"
APRIL = datetime(2024, 4, 1)
IDES = datetime(2024, 3, 15, 12)
MARCH = datetime(2024, 3, 1)


def at(hours, origin=APRIL):
    return None if hours is None else origin + timedelta(hours=hours)


def make_backup_log(*entries):
    """Build log rows with IDs from 1, given (database, type, status, start hour, finish hour)."""
    return [
        (log_id, database, backup_type, "", status, None, at(start), at(finish))
        for log_id, (database, backup_type, status, start, finish) in enumerate(
            entries, 1
        )
    ]


def catalog(origin, *entries):
    """Build catalog rows with IDs from 1, given (database, type code, start hour, finish hour)."""
    return [
        (
            catalog_id,
            database,
            type_code,
            at(start, origin),
            at(finish, origin),
            10 * catalog_id,
        )
        for catalog_id, (database, type_code, start, finish) in enumerate(entries, 1)
    ]


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: sorted(
        rows(all_queries()[name](spark, write_tables(tmp_path, tables)))
    )


def test_data_loss_windows_with_no_success_one_success_and_long_final_gap(report):
    log = make_backup_log(
        ("never", FULL, BAD, -100, -99),
        ("never", "TEST", OK, -50, -49),
        ("never", FULL, OK, -1, 1),
        ("once", FULL, OK, -26, -24),
        ("stopped", FULL, OK, -200, -199),
        ("stopped", DIFF, OK, -174, -173),
        ("too new", FULL, OK, 1, 2),
    )
    assert report("worst_data_loss_windows", backup_log=log) == [
        ("never", 0, 100 * 3600, APRIL, 1, True),
        ("once", 1, 26 * 3600, APRIL, 0, False),
        ("stopped", 2, 174 * 3600, APRIL, 2, False),
        ("too new", 0, 0, APRIL, 0, True),
    ]


def test_restore_plan(report):
    entries = catalog(
        IDES,
        ("a", "D", -11, -10),
        ("a", "D", -12, -10),
        ("a", "L", -9, -9),
        ("a", "I", -10, -8),
        ("a", "I", -11, -7),
        ("a", "I", None, -6),
        ("a", "L", -1, 0),
        ("a", "D", -1, 1),
        ("A", "L", -2, -1),
        (None, "D", -2, -1),
    )
    assert report("restore_plan", backup_catalog=entries) == [
        ("a", 1, 2, "D", at(-10, IDES)),
        ("a", 2, 4, "I", at(-8, IDES)),
        ("a", 3, 7, "L", IDES),
    ]


def test_expired_backups(report):
    entries = catalog(
        MARCH,
        ("a", "D", -9, -8),
        ("a", "X", -2, -1),
        ("a", "D", -1, 0),
        ("a", "D", -2, 0),
        ("a", "D", 0, 1),
        ("a", "I", -9, None),
        ("b", "I", -9, -8),
        (None, "D", -9, -8),
        (None, "D", -2, -1),
    )
    assert report("expired_backups", backup_catalog=entries) == [
        (1, "a", 10, 4),
        (2, "a", 20, 4),
    ]


def test_overdue_backups(report):
    log = make_backup_log(
        ("edge", FULL, OK, -60, -59),
        ("edge", DIFF, OK, -25, -24),
        ("edge", FULL, BAD, -24, -23),
        ("edge", FULL, BAD, 0, 1),
        ("late", FULL, OK, -26, -25),
        ("late", FULL, OK, -1, 1),
        ("late", DIFF, OPEN, 0, None),
        ("none", DIFF, BAD, -3, None),
        ("none", "TEST", OK, -2, -1),
    )
    assert report("overdue_backups", backup_log=log) == [
        ("edge", at(-24), at(-59), 1, 0, "CURRENT"),
        ("late", at(-25), at(-25), 0, 1, "OVERDUE"),
        ("none", None, None, 1, 0, "NEVER"),
    ]


def test_missed_backup_days(report):
    log = make_backup_log(
        ("a", FULL, BAD, 23, 24),
        ("a", FULL, BAD, 24, 25),
        ("a", FULL, OK, 47, 49),
        ("a", DIFF, BAD, 96, 97),
        ("b", FULL, OK, 0, None),
    )
    assert report("missed_backup_days", backup_log=log) == [
        ("a", date(2024, 4, 1), date(2024, 4, 1), 1, 1),
        ("a", date(2024, 4, 3), date(2024, 4, 5), 3, 0),
    ]


def test_backup_peak_load(report):
    log = make_backup_log(
        ("a", FULL, OK, 0.25, 2.25),
        ("b", FULL, BAD, 0.5, 0.75),
        ("c", "TEST", OK, 0.75, 2.5),
        ("d", FULL, OK, 2.5, 3),
        ("e", FULL, OK, 5, 5),
        ("f", FULL, OPEN, 6, None),
    )
    expected = [(at(0), 3, 2, at(0.5)), (at(2), 1, 2, at(2))]
    assert report("backup_peak_load", backup_log=log) == expected


def test_overlapping_backups(report):
    log = make_backup_log(
        ("a", FULL, OK, 0, 900),
        ("a", DIFF, BAD, 1, 2),
        ("a", DIFF, OK, 1, 2),
        ("a", DIFF, OK, 2, 3),
        ("a", DIFF, OK, 900, 901),
        ("a", DIFF, OK, 5, 4),
        ("A", FULL, OK, 0, 9),
    )
    expected = [(1, "a", 3), (2, "a", 2), (3, "a", 2), (4, "a", 1)]
    assert report("overlapping_backups", backup_log=log) == expected


def test_backup_failure_streaks(report):
    log = make_backup_log(
        ("a", FULL, BAD, 3, 4),
        ("a", FULL, OK, 3, None),
        ("a", FULL, BAD, 3, 5),
        ("a", DIFF, BAD, 0, 1),
        ("a", "TEST", OK, 1, 2),
        ("a", FULL, OPEN, 2, None),
        ("b", FULL, OK, 9, 10),
    )
    expected = [("a", 3, at(3), 1, None, None), ("a", 4, at(0), 2, 2, None)]
    assert report("backup_failure_streaks", backup_log=log) == expected


def test_daily_reject_trend(report):
    reject_counts_by_day = {1: 5, 8: 10, 9: 21, 17: 30, None: 40}
    records = [
        record(
            100 * (day or 0) + i,
            first_name=None if i < reject_count else "Ece",
            created_at=day and datetime(2024, 3, day, 23, 59),
        )
        for day, reject_count in reject_counts_by_day.items()
        for i in range(40)
    ]
    trend = report("daily_reject_trend", raw_customers=records)
    assert len(trend) == 4 * 8
    assert [
        (day.day, *metrics)
        for day, reason, *metrics in trend
        if reason == "FIRST_NAME_MISSING"
    ] == [
        (1, 40, 5, 5 / 40, None, False),
        (8, 40, 10, 10 / 40, 5 / 40, False),
        (9, 40, 21, 21 / 40, 10 / 40, True),
        (17, 40, 30, 30 / 40, None, False),
    ]
