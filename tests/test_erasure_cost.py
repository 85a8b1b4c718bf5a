"""Tests that erasure shuffles only affected records and that tables and backups are compressed."""

import pyarrow.parquet as pq

from tests.frames import SEED_ROWS, create_raw_df, record, values
from tests.shuffles import count_shuffled_rows, create_shuffle_session
from tidyvault.plans.backups.store import BackupStore
from tidyvault.plans.backups.take import back_up
from tidyvault.plans.loading.warehouse import Warehouse
from tidyvault.plans.nightly.erasure import deleted_emails
from tidyvault.plans.staging.standardize import stage


def test_only_records_with_deleted_emails_are_shuffled(spark):
    session = create_shuffle_session(spark)
    shared_email_rows = [
        record(n, email="none@example.com", birth_date=f"{1950 + n}-01-01")
        for n in range(21)
    ]
    staged_df = stage(
        create_raw_df(session, shared_email_rows + [record(n) for n in range(21, 1000)])
    )
    customer_rows = [
        (1, "none@example.com"),
        (2, " USER30@example.com"),
        (3, "user31@example.com"),
    ]
    before_df = session.createDataFrame(customer_rows, "customer_id long, email string")
    emails_df = deleted_emails(
        before_df, before_df.filter("customer_id = 3"), staged_df
    )
    assert count_shuffled_rows(emails_df) < 100
    assert values(emails_df, "email") == ["user30@example.com"]


def test_tables_and_backups_are_compressed_with_zstandard(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.raw.append(create_raw_df(spark, SEED_ROWS))
    store = BackupStore(spark, str(tmp_path / "store"))
    back_up(
        store,
        "db",
        {"raw": warehouse.raw},
        str(tmp_path / "backups"),
        raise_on_error=True,
    )
    for directory in ("warehouse", "backups"):
        file_metadata = [
            pq.read_metadata(path)
            for path in (tmp_path / directory).rglob("part-*.parquet")
        ]
        assert {
            f.row_group(0).column(0).compression for f in file_metadata if f.num_rows
        } == {"ZSTD"}
