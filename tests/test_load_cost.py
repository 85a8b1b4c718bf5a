"""Ingestion, loads and differentials avoid unnecessary shuffles and writes."""

from tests.frames import SEED_ROWS, create_raw_df
from tests.shuffles import get_shuffled_columns, create_shuffle_session, capture_writes
from tidyvault.operators import row_changes
from tidyvault.plans.loading.ingest import ingest_new_records
from tidyvault.plans.loading.load import run_load
from tidyvault.plans.loading.warehouse import Warehouse
from tidyvault.sources import scratch, tables


def test_records_reach_staging_without_being_shuffled(spark, tmp_path, monkeypatch):
    session = create_shuffle_session(spark)
    warehouse = Warehouse(session, str(tmp_path))
    warehouse.raw.append(create_raw_df(session, SEED_ROWS[:5]))
    written = capture_writes(monkeypatch, tables)

    assert (
        ingest_new_records(warehouse, create_raw_df(session, SEED_ROWS)).row_count == 8
    )
    run_load(warehouse, raise_on_error=True)
    assert (warehouse.rejects.count(), warehouse.clean.count()) == (7, 6)
    ingested, staged = written[:2]
    assert "phone" not in get_shuffled_columns(ingested) | get_shuffled_columns(staged)


def test_row_diff_skips_digests_when_growth_exceeds_broadcast_limit(spark, monkeypatch):
    base, current = (scratch.materialize(spark.range(size)) for size in (10, 30))
    monkeypatch.setattr(row_changes, "MIN_ROWS_TO_NARROW", 1)
    monkeypatch.setattr(row_changes, "MAX_BROADCAST_KEYS", 5)
    written = capture_writes(monkeypatch, scratch)
    changes = row_changes.compute_row_changes(base, current)
    assert sorted(changes.collect()) == [(n, 1) for n in range(10, 30)]
    assert not written
