from tests.awkward_tables import write_rows
from tests.frames import SEED_ROWS, record
from tidyvault.cli import main
from tidyvault.sources.schemas import CUSTOMER_BATCHES, RAW_CUSTOMERS


def run_cli(*args):
    return main([str(arg) for arg in args])


def test_end_to_end_ingest_backup_and_restore(spark, tmp_path, capsys):
    warehouse = ("--warehouse", tmp_path / "w")
    store = ("--store", tmp_path / "s")
    backups = ("--to", tmp_path / "backups")
    write_rows(tmp_path / "seed.parquet", RAW_CUSTOMERS, SEED_ROWS)
    write_rows(tmp_path / "in" / "batch.parquet", CUSTOMER_BATCHES, [(1, *record(14))])

    assert run_cli("backup", *warehouse, *store, *backups) == 1
    assert run_cli("init", *warehouse, "--raw", tmp_path / "seed.parquet") == 0
    assert run_cli("load", *warehouse) == 0
    assert run_cli("restore", *store, "--to", tmp_path / "restored") == 1
    assert (
        run_cli("backup", *warehouse, *store, *backups, "--type", "differential") == 1
    )
    assert run_cli("backup", *warehouse, *store, *backups) == 0
    assert run_cli("ingest-batches", *warehouse, tmp_path / "in") == 0
    assert run_cli("verify", *warehouse, *store) == 1
    assert (
        run_cli(
            "nightly", *warehouse, *store, *backups, "--reports", tmp_path / "reports"
        )
        == 0
    )
    assert run_cli("verify", *warehouse, *store) == 0
    assert run_cli("restore", *store, "--to", tmp_path / "restored") == 0
    assert spark.read.parquet(str(tmp_path / "restored" / "clean.parquet")).count() == 7

    capsys.readouterr()
    assert run_cli("report", "active_alerts", *warehouse, *store) == 0
    assert "DIFFERENTIAL backup failed" in capsys.readouterr().out
    assert run_cli("update-alerts", *store) == 0
    assert capsys.readouterr().out == "0 raised, 0 still active\n"
    assert run_cli("unused", *warehouse) == 0
    # The first load's staged and rejected data was replaced; the refused_batches write was empty.
    reclaimable = [path.split("/")[-3] for path in capsys.readouterr().out.splitlines()]
    assert reclaimable == ["refused_batches", "rejected_customers", "staged_customers"]


def test_two_databases_share_a_backup_store(spark, tmp_path):
    store = ("--store", tmp_path / "s")
    for name, records in (("north", SEED_ROWS[:2]), ("south", SEED_ROWS[2:])):
        warehouse = ("--warehouse", tmp_path / name)
        seed_path = tmp_path / f"{name}.parquet"
        write_rows(seed_path, RAW_CUSTOMERS, records)
        assert run_cli("init", *warehouse, "--raw", seed_path) == 0
        assert (
            run_cli(
                "backup", *warehouse, *store, "--database", name, "--to", tmp_path / "b"
            )
            == 0
        )

    north_args = (*store, "--database", "north")
    assert run_cli("restore", *store, "--to", tmp_path / "out") == 1
    assert run_cli("restore", *north_args, "--log-id", 2, "--to", tmp_path / "out") == 1
    assert run_cli("restore", *north_args, "--to", tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out" / "raw.parquet")).count() == 2
    recovery_args = ("--warehouse", tmp_path / "new", *store, "--database", "south")
    assert run_cli("recover", *recovery_args) == run_cli("verify", *recovery_args) == 0


def test_stream_resumes_after_restart(spark, tmp_path):
    command = (
        "stream",
        "customer-load",
        "--warehouse",
        tmp_path / "w",
        "--inbox",
        tmp_path / "in",
    )
    for raw_id in (1, 2):
        write_rows(
            tmp_path / "in" / f"{raw_id}.parquet", RAW_CUSTOMERS, [record(raw_id)]
        )
        assert run_cli(*command) == 0
    path_args = ("--warehouse", tmp_path / "w", "--store", tmp_path / "s")
    assert (
        run_cli("report", "customer-load", *path_args, "--output", tmp_path / "out")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_lists_and_runs_built_in_queries(spark, sample_data, tmp_path, capsys):
    assert run_cli("queries") == 0
    assert "backup_status_counts: " in capsys.readouterr().out
    assert (
        run_cli(
            "query", "backup_status_counts", sample_data, "--output", tmp_path / "out"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
