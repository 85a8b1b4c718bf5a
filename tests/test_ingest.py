from datetime import datetime

import pytest

from tests.awkward_tables import write_rows
from tests.frames import create_df, create_raw_df, record, rows, values
from tidyvault.plans.loading.ingest import ingest_batches
from tidyvault.plans.loading.warehouse import Warehouse
from tidyvault.plans.nightly.job import load_delivered_files
from tidyvault.plans.progress import cancel_after_phase
from tidyvault.sources.csv_files import parse_lines, read_lines
from tidyvault.sources.schemas import CUSTOMER_BATCHES
from tidyvault.streaming import runner
from tidyvault.streaming.jobs import run_named_stream

NOW = datetime(2024, 4, 20)
HEADER = "first_name,last_name,email,phone,birth_date,city"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), clock=lambda: NOW)


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_batches_are_deduplicated_and_ingested_in_order_or_rejected_atomically(
    spark, warehouse
):
    warehouse.raw_view("ingested")
    warehouse.raw.append(create_raw_df(spark, [record(40)]))
    batch_rows = [
        (2, 1, " c "),
        (1, 7, ""),
        (1, 3, None),
        (1, 7, ""),
        (3, 1, "fits"),
        (3, 2, "x" * 51, None, None, "1" * 31),
    ]
    ingested, rejected = ingest_batches(
        warehouse, create_df(spark, CUSTOMER_BATCHES, batch_rows)
    )

    stored = rows(ingested.rows.orderBy("raw_id"), "raw_id", "first_name", "created_at")
    assert stored == [(41, None, NOW), (42, "", NOW), (43, " c ", NOW)]
    assert rows(rejected.rows) == [(3, "first_name,phone", NOW)]
    assert rows(spark.sql("SELECT count(*), count(created_at) FROM ingested")) == [
        (4, 3)
    ]


def test_csv_lines_are_parsed_strictly(spark, tmp_path):
    long_text = 'a""' * 20_000
    well_formed = {
        ',"",NULL': (None, "", "NULL"),
        ' a ,"b,""c""",d\\': (" a ", 'b,"c"', "d\\"),
        ",,": (None, None, None),
        '"a","b","c"': ("a", "b", "c"),
        '"""", ,🙂': ('"', " ", "🙂"),
        f'"{long_text}",,': (long_text.replace('""', '"'), None, None),
    }
    # These lines are malformed on purpose.
    malformed = [
        "a,b",
        "a,b,c,",
        'a"b,c,d',
        '"a"b,c,d',
        ' "a",b,c',
        '"a,b,c',
        "a;b;c",
        " ",
    ]
    text = "a,b,c\r\n\n" + "\n".join([*well_formed, "a,b,c", *malformed]) + "\ra,b"
    write_file(tmp_path / "file_id=7" / "part.csv", text)

    records, bad_lines = parse_lines(
        read_lines(spark.read, str(tmp_path)), ["a", "b", "c"]
    )
    assert rows(records.drop("file_path")) == [
        (7, k, *v) for k, v in well_formed.items()
    ]
    assert rows(bad_lines.drop("file_path")) == [
        (7, line) for line in [*malformed, "a,b"]
    ]


def test_redelivered_batch_is_not_ingested_twice(warehouse, tmp_path):
    for day, batch_rows in enumerate(
        [[(1, 1, "a"), (2, 1, "x" * 51)], [(1, 1, "a"), (3, 1, "a")]]
    ):
        write_rows(
            tmp_path / str(day) / "batches.parquet", CUSTOMER_BATCHES, batch_rows
        )
        run_named_stream("ingest-batches", warehouse, str(tmp_path / str(day)))
    assert sorted(rows(warehouse.raw.read(), "raw_id", "first_name")) == [
        (1, "a"),
        (2, "a"),
    ]
    assert values(warehouse.refused_batches.read(), "batch_id") == [2]


def test_csv_lines_are_ingested_or_quarantined_exactly_once(warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    write_file(
        inbox / "monday.csv", f"{HEADER}\nEce,Er,e@example.com,1,2,Van\ncut off,\n"
    )
    run_named_stream("ingest-csv", warehouse, str(inbox))
    write_file(inbox / "later" / "tuesday.csv", f"Efe,,,,,\nEfe,,,,,\n{'x' * 51},,,,,")
    run_named_stream("ingest-csv", warehouse, f"{inbox}/")

    assert warehouse.file_records.count() == 3
    raw = warehouse.raw.read()
    assert sorted(values(raw, "raw_id")) == [1, 2, 3]
    assert sorted(values(raw, "first_name")) == ["Ece", "Efe", "Efe"]
    quarantine = sorted(
        rows(warehouse.bad_lines.read(), "reason", "bad_line", "file_path")
    )
    assert [
        (reason, line, path.rpartition("/")[2]) for reason, line, path in quarantine
    ] == [
        ("MALFORMED", "cut off,", "monday.csv"),
        ("TOO_WIDE", f"{'x' * 51},,,,,", "tuesday.csv"),
    ]


def test_multi_file_batch_is_rejected_atomically(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "MAX_INCREMENT_BYTES", 1)
    batch_rows = [(1, 1, "fits"), (1, 2, "x" * 51), (2, 1, "other"), (1, 3, "late")]
    for delivery in (batch_rows[:3], batch_rows[3:]):
        for row in delivery:
            write_rows(
                tmp_path / "in" / f"{row[0]}-{row[1]}.parquet", CUSTOMER_BATCHES, [row]
            )
        run_named_stream("ingest-batches", warehouse, str(tmp_path / "in"))
    assert values(warehouse.raw.read(), "first_name") == ["other"]


def test_file_load_is_idempotent_after_cancellation_and_redelivery(
    spark, warehouse, tmp_path
):
    inbox = tmp_path / "inbox"
    text = "Ece,Er,e@example.com,05000000001,1990-01-02,Van\ncut off"
    write_file(inbox / "first" / "file_id=4" / "part.csv", text)
    with cancel_after_phase("clean") as listener:
        load_delivered_files(warehouse, str(inbox), listener)
    write_file(inbox / "again" / "file_id=4" / "part.csv", text)
    load_delivered_files(Warehouse(spark, warehouse.root), str(inbox))

    assert [table.count() for table in (warehouse.raw, warehouse.bad_lines)] == [1, 1]
    assert values(warehouse.staging.read(), "staging_id") == [2]
    audits = warehouse.log.read().filter("step = 'INSERT_AUDIT'").orderBy("log_id")
    assert values(audits, "row_count") == [warehouse.clean.count(), 0] == [1, 0]
