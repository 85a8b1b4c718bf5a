from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import write_rows
from tests.frames import create_df, rows, values
from tidyvault.operators.constraints import Constraints, ConstraintViolation
from tidyvault.sources import revisions, schemas, tables
from tidyvault.sources.files import HadoopPath
from tidyvault.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, TableSpec
from tidyvault.sources.scratch import (
    checkpoint_root,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tidyvault.sources.tables import StoredTable, full_refresh
from tidyvault.sources.versions import MicroBatch

NOW = datetime(2024, 1, 2, 3, 4, 5, 6)
SPEC = TableSpec(
    "things",
    {"id": LONG, "name": STRING, "state": STRING, "created_at": TIMESTAMP_NTZ},
    identity="id",
    constraints=Constraints(
        ("id",), required=("name",), unique=("name",), widths={"name": 3}
    ),
    defaults={"state": "NEW"},
)
KEYED_TABLES = [
    schemas.RAW_CUSTOMERS,
    schemas.STAGED_CUSTOMERS,
    schemas.REJECTED_CUSTOMERS,
    schemas.CLEAN_CUSTOMERS,
    schemas.ETL_LOG,
    schemas.BACKUP_LOG,
    schemas.BACKUP_ALERTS,
]


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "things"), SPEC, clock=lambda: NOW)


@pytest.fixture
def things(spark):
    return lambda *records: create_df(spark, SPEC, records)


def test_omitted_columns_get_defaults_and_explicit_nulls_are_preserved(table, things):
    table.append(things((None, "b"), (None, "a")).select("name"), id_order=["name"])
    table.append(things((7, "c")))
    assert sorted(rows(table.read())) == [
        (1, "a", "NEW", NOW),
        (2, "b", "NEW", NOW),
        (7, "c", None, None),
    ]


def test_identity_sequence_continues_from_existing_data_after_full_refresh(
    table, things, tmp_path
):
    write_rows(tmp_path / "existing.parquet", SPEC, [(2**40, "a"), (-1, "b")])
    table.start_from(str(tmp_path / "existing.parquet"))
    assert full_refresh(things((1, "c")), table) == (2, 1)
    assert (table.clear(), table.count(), table.next_id()) == (1, 0, 2**40 + 1)
    assert (tmp_path / "existing.parquet").exists()


@pytest.mark.parametrize(
    "row, breach",
    [
        ((1, "x"), ("PRIMARY_KEY", "id")),
        ((3, None), ("NOT_NULL", "name")),
        ((3, "a"), ("UNIQUE", "name")),
        ((3, "wide"), ("WIDTH", "name")),
    ],
)
def test_single_constraint_violation_rejects_entire_write(table, things, row, breach):
    table.append(things((1, "a")))
    with pytest.raises(ConstraintViolation) as exc_info:
        table.append(things((2, "🙂🙂🙂"), row))
    assert exc_info.value.breaches == {breach: 1}
    assert values(table.read(), "name") == ["a"]


def test_failed_write_preserves_existing_data(spark, table, things):
    table.append(things((1, "a")))
    name = F.when(F.col("id") < 99, F.col("id").cast("string")).otherwise(
        F.raise_error("lost")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(spark.range(100).withColumn("name", name))
    assert values(table.read(), "name") == ["a"]


def test_read_returns_snapshot_that_can_overwrite_source_table(table, things):
    table.append(things((1, "a")))
    table.append(things((2, "b")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("name", F.upper("name")))
    assert sorted(values(snapshot_df, "name")) == ["a", "b"]
    assert sorted(values(table.read(), "name")) == ["A", "B"]


def test_unreferenced_folders_include_replaced_and_rejected_writes(
    spark, table, things, tmp_path
):
    def list_unreferenced():
        return list(tables.find_unreferenced_folders(spark, str(tmp_path)))

    table.append(things((1, "a")))
    with pytest.raises(ConstraintViolation):
        table.append(things((2, "a")))
    assert list_unreferenced() == []
    table.replace(things((3, "b")))
    [current_folder] = table.version().folders
    assert [folder.endswith(current_folder) for folder in list_unreferenced()] == [
        False,
        False,
    ]


def test_compaction_merges_only_small_folders(table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    table.record([{"name": name} for name in "abcdef"])
    [large_folder] = table.version().folders
    for name in "ghi":
        table.record([{"name": name}])
    table.compact()

    assert (
        sorted(table.version().folders.values()) == [3, 6]
        and large_folder in table.version().folders
    )
    assert sorted(rows(table.read(), "id", "name")) == list(
        enumerate("abcdefghi", start=1)
    )


def test_record_triggers_no_spark_jobs_even_above_folder_limit(spark, table):
    tracker = spark.sparkContext.statusTracker()
    jobs_before = set(tracker.getJobIdsForGroup())
    for i in range(tables.MAX_FOLDERS + 1):
        table.record([{"name": str(i)}])
    assert set(tracker.getJobIdsForGroup()) <= jobs_before
    assert len(table.version().folders) == tables.MAX_FOLDERS + 1


def test_record_and_start_from_enforce_constraints(table, tmp_path):
    with pytest.raises(ConstraintViolation, match="things refused.*WIDTH on name: 1"):
        table.record([{"name": "a"}, {"name": "wide"}])
    write_rows(tmp_path / "existing.parquet", SPEC, [(1, "a"), (1, "b")])
    with pytest.raises(ConstraintViolation, match="PRIMARY_KEY on id: 2"):
        table.start_from(str(tmp_path / "existing.parquet"))
    assert table.version().number == 0


@pytest.mark.parametrize("spec", KEYED_TABLES, ids=lambda spec: spec.name)
def test_append_rejects_null_duplicate_or_existing_primary_keys(spark, tmp_path, spec):
    def create_df_with_ids(*ids):
        def make_row(index, row_id):
            values_by_type = {
                LONG: index,
                STRING: f"{ids}{index}"[-9:],
                TIMESTAMP_NTZ: NOW,
            }
            return (
                row_id,
                *[
                    values_by_type.get(dtype)
                    for dtype in list(spec.columns.values())[1:]
                ],
            )

        return create_df(spark, spec, [make_row(*entry) for entry in enumerate(ids)])

    table = StoredTable(spark, str(tmp_path), spec)
    assert tables.try_append(table, create_df_with_ids(1, 2)) == (2, 0, 0, True, 2)
    assert tables.try_append(table, create_df_with_ids(2, 3, 3, None, 4)) == (
        5,
        4,
        0,
        False,
        2,
    )


def test_read_for_filters_by_small_materialized_key_set(table, things):
    table.record([{"name": name} for name in "abcdefghi"])
    keys_df = things((None, "b"), (None, "z"))
    assert table.read_for(keys_df, ["name"]).count() == 9
    assert values(table.read_for(materialize(keys_df), ["name"]), "name") == ["b"]
    with pytest.raises(ConstraintViolation, match="UNIQUE on name: 1"):
        table.append(things((10, "b")))


def test_writes_are_visible_across_table_instances(spark, table):
    assert table.count() == 0
    StoredTable(spark, table.path, SPEC).record([{"name": "a"}])
    assert (table.count(), table.next_id()) == (1, 2)


def test_micro_batch_writes_are_idempotent_per_stream(table, things):
    table.append(things((1, "a")), once=MicroBatch("s", 0))
    retry_result = table.append(things((2, "b"), (3, "c")), once=MicroBatch("s", 0))
    table.record([{"name": "d"}], once=MicroBatch("s", 0))
    table.append(things((5, "e")), once=MicroBatch("other", 0))
    assert (retry_result.row_count, values(retry_result.rows, "name")) == (1, ["a"])
    assert sorted(values(table.read(), "name")) == ["a", "e"]


def test_published_file_is_never_overwritten(spark, tmp_path):
    path = HadoopPath(spark, str(tmp_path / "note"))
    path.publish_text("ilk ş")
    with pytest.raises(FileExistsError):
        path.publish_text("second")
    assert path.read_text() == "ilk ş"


def test_merge_on_read_returns_latest_rows_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    spec = TableSpec("pairs", {"id": LONG, "name": STRING})
    table = revisions.MergeOnReadTable(spark, str(tmp_path), spec, "id")
    for update in ([(1, "a"), (2, "a")], [(2, None), (3, "b")], [(3, "c")], [(1, "d")]):
        table.upsert(create_df(spark, spec, update))

    assert sorted(rows(table.current())) == [(1, "d"), (2, None), (3, "c")]
    table.compact()
    assert sorted(rows(table.current())) == [(1, "d"), (2, None), (3, "c")]
    assert len(table.version().folders) == 2 and table.count() < 6


def test_scratch_scope_uses_checkpoint_root_and_deletes_only_its_own_folders(spark):
    def to_local_path(uri):
        return Path(urlparse(uri).path)

    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dir = to_local_path(create_scratch_folder(spark))
        assert (
            scoped_dir.parent == to_local_path(checkpoint_root(spark))
            and scoped_dir.is_dir()
        )
    assert not scoped_dir.exists()
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
