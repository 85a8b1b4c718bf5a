import os
from collections import Counter
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pytest

from tests.frames import SEED_ROWS, create_df, create_raw_df, rows, values
from tidyvault.plans.backups.restore import restore, verify
from tidyvault.plans.backups.store import BackupError, BackupStore
from tidyvault.plans.backups.take import back_up
from tidyvault.plans.loading.warehouse import Warehouse
from tidyvault.plans.monitoring import catalog, reports
from tidyvault.plans.nightly.erasure import erase_emails
from tidyvault.plans.nightly.job import SUMMARIES, load_and_back_up, run_nightly
from tidyvault.plans.nightly.recovery import recover
from tidyvault.plans.progress import cancel_after_phase
from tidyvault.sources.schemas import STRING, TableSpec
from tidyvault.sources.tables import StoredTable

START = datetime(2024, 4, 1, 23)
NOTES_SPEC = TableSpec("notes", {"text": STRING})


@pytest.fixture
def store(spark, tmp_path):
    minutes = count()
    return BackupStore(
        spark, str(tmp_path / "store"), lambda: START + timedelta(minutes=next(minutes))
    )


@pytest.fixture
def notes(spark):
    return lambda *texts: create_df(spark, NOTES_SPEC, [(text,) for text in texts])


@pytest.fixture
def take(store, tmp_path):
    def take_backup(
        backup_type, table, backup_dir=tmp_path / "backups", database="db", **options
    ):
        return back_up(
            store, database, {"notes": table}, f"{backup_dir}/", backup_type, **options
        )

    return take_backup


def test_reports_reflect_full_differential_and_failed_backups(
    store, take, notes, tmp_path
):
    (tmp_path / "file").write_text("")
    full_attempt = take("FULL", notes("a"))
    take("DIFFERENTIAL", notes("a"))
    failed_attempt = take("TEST", notes("a"), backup_dir=tmp_path / "file")

    assert full_attempt.path == f"{tmp_path}/backups/db_FULL_2024-04-01_23-00-00_1"
    assert failed_attempt.backup is None and failed_attempt.error is not None
    log = store.log()
    assert rows(reports.status_counts(log)) == [(3, 2, 1)]
    assert (
        reports.attempt_counts(log).count()
        == log.filter("finished_at > started_at").count()
        == 3
    )
    latest_backups_df = catalog.latest_backups(store.catalog.read(), "db").drop(
        "type_code"
    )
    assert len(rows(latest_backups_df)) == 2 and rows(latest_backups_df) == rows(
        reports.last_successes(log)
    )
    assert rows(catalog.reconcile(log, store.catalog.read())) == []
    [alert] = reports.open_alerts(store.alerts.read()).collect()
    assert (alert.log_id, alert.alert_type, alert.status) == (3, "TEST_ERROR", "ACTIVE")
    assert alert.description.startswith("TEST backup failed: ")


def test_differentials_are_cumulative_and_restore_exactly(
    spark, store, take, notes, tmp_path
):
    snapshots = [
        ("a", "a", None),
        ("a", "a", None),
        ("a", None, None),
        ("a", None, None, "", "A"),
    ]
    backup_types = ["FULL", "DIFFERENTIAL", "DIFFERENTIAL", "DIFFERENTIAL"]
    attempts = [
        take(backup_type, notes(*snapshot))
        for backup_type, snapshot in zip(backup_types, snapshots)
    ]

    deltas = [
        dict(rows(attempt.backup.tables["notes"].read(spark)))
        for attempt in attempts[1:]
    ]
    assert deltas == [{}, {"a": -1, None: 1}, {"a": -1, None: 1, "": 1, "A": 1}]
    reopened_store = BackupStore(spark, store.root)
    for attempt, snapshot in zip(attempts, snapshots):
        tables = restore(
            reopened_store,
            reopened_store.find(attempt.log_id),
            f"{tmp_path}/as-of-{attempt.log_id}",
        )
        assert Counter(values(tables["notes"], "text")) == Counter(snapshot)


def test_restores_insert_only_differential(store, take, notes, tmp_path):
    take("FULL", notes("a"))
    differential = take("DIFFERENTIAL", notes("a", "a", "b", "b")).backup
    assert sorted(
        values(restore(store, differential, str(tmp_path))["notes"], "text")
    ) == list("aabb")
    with pytest.raises(Exception, match="already exists"):
        restore(store, differential, str(tmp_path))


def test_stored_table_and_dataframe_produce_same_differential(
    spark, take, notes, tmp_path
):
    table = StoredTable(spark, str(tmp_path / "notes"), NOTES_SPEC)
    table.append(notes("a", "b"))
    take("FULL", table)

    def take_differentials():
        backups = [
            take("DIFFERENTIAL", source).backup for source in (table, table.read())
        ]
        return [dict(rows(backup.tables["notes"].read(spark))) for backup in backups]

    table.append(notes("a", None, None))
    assert take_differentials() == 2 * [{"a": 1, None: 2}]
    table.replace(notes("a", "c"))
    assert take_differentials() == 2 * [{"b": -1, "c": 1}]


def test_differential_requires_completed_full_backup_of_same_database(
    store, take, notes
):
    take("FULL", notes("a"), database="other")
    take("TEST", notes("a"))
    with cancel_after_phase("copied") as listener:
        take("FULL", notes("a"), on_phase=listener)
    with pytest.raises(BackupError, match="no completed full backup of db"):
        take("DIFFERENTIAL", notes("a"), raise_on_error=True)

    statuses = values(store.log().orderBy("log_id"), "status")
    assert statuses == ["SUCCEEDED", "SUCCEEDED", "STARTED", "FAILED"]
    assert values(store.catalog.read(), "log_id") == [1]


def test_differential_fails_when_schema_or_table_set_changes(
    store, take, notes, tmp_path
):
    take("FULL", notes("1"))
    changed_type_attempt = take(
        "DIFFERENTIAL", notes("1").selectExpr("int(text) AS text")
    )
    added_table_attempt = back_up(
        store, "db", {"notes": notes(), "more": notes()}, str(tmp_path), "DIFFERENTIAL"
    )
    assert "schema of notes" in str(
        changed_type_attempt.error
    ) and "schema of more" in str(added_table_attempt.error)
    assert sorted(rows(store.alerts.read(), "alert_id", "log_id")) == [(1, 2), (2, 3)]


def test_catalog_stores_absolute_paths_and_unknown_uri_scheme_fails(
    take, notes, tmp_path
):
    attempt = take("FULL", notes("a"), backup_dir=os.path.relpath(tmp_path))
    assert attempt.backup.tables["notes"].path.startswith(f"file:{tmp_path}/db_FULL_")
    assert take("FULL", notes("a"), backup_dir="nowhere://at/all").error is not None


def test_selects_latest_backup_as_of_timestamp(store, take, notes):
    take("FULL", notes())
    take("DIFFERENTIAL", notes())
    full_ts, differential_ts = values(store.log().orderBy("log_id"), "finished_at")
    assert [store.last_by("db", ts).log_id for ts in (full_ts, differential_ts)] == [
        1,
        2,
    ]
    with pytest.raises(BackupError):
        store.last_by("db", START)


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "x*"])
def test_rejects_path_unsafe_database_names(take, notes, name):
    with pytest.raises(ValueError):
        take("FULL", notes(), database=name)


def test_verify_and_restore_detect_missing_backup_file(store, take, notes, tmp_path):
    source_df = notes("a", "b")
    backup = take("FULL", source_df).backup
    assert rows(verify(store, backup, "notes", notes("b", "c", "c"))) == [
        (2, 3, 1, 2, False)
    ]

    # Deliberately corrupt the backup by deleting a data file.
    sorted(tmp_path.glob("backups/*/notes/*.parquet"))[-1].unlink()
    with pytest.raises(Exception, match="damaged"):
        verify(store, backup, "notes", source_df).count()
    with pytest.raises(BackupError, match="damaged"):
        restore(store, backup, str(tmp_path / "restored"))


@pytest.mark.parametrize(
    "damage", [Path.unlink, lambda path: path.write_text("garbage")]
)
def test_differential_on_corrupt_base_fails_and_alerts(
    store, take, notes, tmp_path, damage
):
    table = StoredTable(store.spark, str(tmp_path / "notes"), NOTES_SPEC)
    table.append(notes("a", "b"))
    take("FULL", table)
    table.append(notes("c"))

    # Deliberately corrupt the full backup.
    damage(sorted(tmp_path.glob("backups/*/notes/*.parquet"))[-1])
    assert take("DIFFERENTIAL", table).error is not None
    outcomes = rows(store.history().orderBy("log_id"), "status", "alert_type")
    assert outcomes == [("SUCCEEDED", None), ("FAILED", "BACKUP_ERROR")]


def test_nightly_job_loads_backs_up_and_publishes_reports(spark, store, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    backlog = [create_raw_df(spark, SEED_ROWS[:5]), create_raw_df(spark, SEED_ROWS[5:])]
    runs = run_nightly(
        warehouse, store, f"{tmp_path}/backups", f"{tmp_path}/reports", backlog=backlog
    )

    assert [run.error for run in runs] == [None, None]
    changes = sorted(rows(store.table_changes(runs[1].attempt.backup)))
    assert changes == [("clean", 2, 5, 0), ("log", 10, 10, 0), ("raw", 5, 8, 0)]
    published_reports = {
        path.stem: rows(spark.read.parquet(str(path)))
        for path in tmp_path.glob("reports/*")
    }
    assert set(published_reports) == set(SUMMARIES)
    assert published_reports["layer_summary"] == [(13, 13, 7, 7)]
    assert published_reports["backup_status_counts"] == [(2, 2, 0)]

    run_nightly(
        warehouse,
        store,
        f"{tmp_path}/backups",
        f"{tmp_path}/again",
        backlog=backlog[1:],
    )
    assert (
        warehouse.raw.count(),
        warehouse.rejects.count(),
        warehouse.clean.count(),
    ) == (13, 7, 7)


def test_recovery_excludes_erased_customers(spark, store, tmp_path):
    warehouse, recovered = (
        Warehouse(spark, str(tmp_path / name)) for name in ("old", "new")
    )
    warehouse.raw.append(create_raw_df(spark, SEED_ROWS))
    load_and_back_up(warehouse, store, f"{tmp_path}/backups")
    emails_to_erase = [" EMRE@example.com", "cem@example.com", "cem@example.com", None]
    emails_df = spark.createDataFrame(zip(emails_to_erase), "email string")

    erased_counts = erase_emails(warehouse, store, emails_df)
    assert erased_counts == {
        "raw": 3,
        "staging": 3,
        "reject": 2,
        "clean": 1,
        "file_records": 0,
    }
    version = warehouse.raw.version()
    assert not any(erase_emails(warehouse, store, emails_df).values())
    assert warehouse.raw.version() == version and store.erasures.count() == 2

    recover(recovered, store)
    assert (
        recovered.raw.count(),
        recovered.clean.count(),
        recovered.log.next_id(),
    ) == (10, 5, 11)
    with pytest.raises(FileExistsError):
        recover(recovered, store)
