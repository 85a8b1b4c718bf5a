from collections import Counter
from datetime import date, datetime

import pytest

from tests.awkward_tables import write_rows
from tests.comparing import assert_same_rows, run_sql
from tests.folders import run_on_all_datasets
from tests.frames import SEED_ROWS, create_df, create_raw_df, record, rows, values
from tidyvault.operators.constraints import ConstraintViolation
from tidyvault.plans.loading import clean, queries
from tidyvault.plans.loading.load import run_load
from tidyvault.plans.loading.warehouse import Warehouse, create_scratch_warehouse
from tidyvault.plans.progress import cancel_after_phase
from tidyvault.plans.quality import layers
from tidyvault.plans.runlog.runs import audit_findings, run_history
from tidyvault.plans.runlog.steps import LOAD_STEPS
from tidyvault.plans.staging.rules import validate_fields, filter_valid_records
from tidyvault.plans.staging.standardize import stage
from tidyvault.sources.parquet import read_table
from tidyvault.sources.schemas import CLEAN_CUSTOMERS, CUSTOMER_BATCHES
from tidyvault.sql import build_query_sql, prepend_ctes

NOW = datetime(2024, 5, 1, 2)


@pytest.fixture
def warehouse(spark, tmp_path):
    seeded = Warehouse(spark, str(tmp_path), clock=lambda: NOW)
    seeded.raw.append(create_raw_df(spark, SEED_ROWS))
    return seeded


def logged(warehouse, column):
    return values(warehouse.log.read().orderBy("log_id"), column)


def test_initial_load_populates_all_layers(warehouse):
    assert run_load(warehouse).error is None

    customers = warehouse.clean.read().orderBy("customer_id")
    assert rows(customers, "customer_id", "source_raw_id", "phone") == [
        (n, raw_id, f"05{raw_id:09}")
        for n, raw_id in enumerate([1, 7, 8, 11, 12, 13], start=1)
    ]
    first_customer = (
        "Emre",
        "Işık",
        "emre@example.com",
        "05000000001",
        date(1985, 2, 14),
        "İstanbul",
    )
    assert rows(customers)[0] == (1, *first_customer, 1, NOW)
    staged = warehouse.staging.read().filter("raw_id = 2")
    assert rows(staged, "last_name", "birth_date") == [("Unknown", date(1987, 4, 3))]
    assert rows(warehouse.rejects.read().filter("raw_id = 2")) == [
        (2, *SEED_ROWS[1], "EMAIL_INVALID", NOW)
    ]

    sizes = layers.stored_layer_sizes(warehouse)
    assert rows(sizes) == [(13, 13, 6, 7)]
    assert rows(layers.compare_layer_sizes(sizes)) == [
        ("raw", 13),
        ("clean", 6),
        ("reject", 7),
    ]
    assert rows(layers.count_invalid_fields(warehouse.staging.read())) == [(2, 3, 1)]
    cities = rows(layers.customers_per_city(warehouse.clean.read()))
    assert cities == [("Ankara", 2), ("İstanbul", 2), ("Adana", 1), ("İzmir", 1)]
    assert rows(layers.count_reject_reasons(warehouse.rejects.read())) == [
        ("EMAIL_DUPLICATE", 2),
        ("EMAIL_INVALID", 1),
        ("EMAIL_MISSING", 1),
        ("FIRST_NAME_MISSING", 1),
        ("PHONE_MISSING", 1),
        ("PHONE_NOT_NUMERIC", 1),
    ]


def test_second_load_inserts_nothing_and_logged_counts_reconcile(warehouse):
    run_load(warehouse)
    second_run = run_load(warehouse)

    assert (second_run.first_log_id, second_run.last_log_id) == (11, 20)
    assert logged(warehouse, "step") == 2 * list(LOAD_STEPS)
    assert logged(warehouse, "row_count")[:10] == [0, 0, 0, 13, 5, 13, 7, 6, 6, 0]
    assert logged(warehouse, "row_count")[10:] == [0, 13, 7, 13, 5, 13, 7, 0, 0, 0]
    assert rows(audit_findings(warehouse.log.read())) == []


def test_late_duplicate_rejects_both_records_but_keeps_existing_customer(
    spark, warehouse
):
    run_load(warehouse)
    warehouse.raw.append(create_raw_df(spark, [record(14, email="ECE@example.com")]))
    run_load(warehouse)

    assert {7, 14} <= set(values(warehouse.rejects.read(), "raw_id"))
    assert sorted(values(warehouse.clean.read(), "source_raw_id")) == [
        1,
        7,
        8,
        11,
        12,
        13,
    ]


def test_width_violation_fails_the_run_and_leaves_tables_unchanged(spark, warehouse):
    run_load(warehouse)
    too_wide_row = record(15, phone="1" * 21, first_name=None)
    warehouse.raw.append(create_raw_df(spark, [record(14), too_wide_row]))
    result = run_load(warehouse)

    assert result.too_wide_rows == 1
    assert logged(warehouse, "step")[10:] == ["START", "ERROR"]
    assert logged(warehouse, "row_count")[-1] == 0
    assert "WIDTH on phone" in logged(warehouse, "description")[-1]
    tables = (warehouse.staging, warehouse.rejects, warehouse.clean)
    assert [table.read().count() for table in tables] == [13, 7, 6]
    with pytest.raises(ConstraintViolation):
        run_load(warehouse, raise_on_error=True)


def test_logged_spark_error_fits_column_width(warehouse, tmp_path):
    # The raw files are corrupted on purpose.
    for path in tmp_path.glob("raw_customers/data/*/*.parquet"):
        path.write_text("not Parquet")
    assert run_load(warehouse).error is not None
    assert logged(warehouse, "step") == ["START", "ERROR"]
    assert 0 < len(logged(warehouse, "description")[-1]) <= 300


def test_next_run_completes_a_load_interrupted_after_any_phase(spark, warehouse):
    for phase in ("staging", "rejects", "clean"):
        with cancel_after_phase(phase) as listener:
            run_load(Warehouse(spark, warehouse.root), on_phase=listener)
    run_load(Warehouse(spark, warehouse.root))

    assert sorted(values(warehouse.clean.read(), "customer_id")) == [1, 2, 3, 4, 5, 6]
    assert rows(layers.stored_layer_sizes(warehouse)) == [(13, 13, 6, 7)]
    outcomes = values(
        run_history(warehouse.log.read()).orderBy("start_log_id"), "outcome"
    )
    assert outcomes == ["INTERRUPTED", "INTERRUPTED", "INTERRUPTED", "SUCCEEDED"]
    audits = warehouse.log.read().filter("step = 'INSERT_AUDIT'").orderBy("log_id")
    assert values(audits, "row_count") == [6, 0]
    assert sorted(values(warehouse.staging.read(), "staging_id")) == list(range(40, 53))


def test_upsert_updates_attributes_preserves_ids_and_is_idempotent(spark, warehouse):
    previous_load_time = datetime(2020, 1, 1)
    existing_rows = [
        (
            5,
            "Ece",
            "Er",
            "ece@example.com",
            "05000000007",
            None,
            "Van",
            99,
            previous_load_time,
        ),
        (
            9,
            "Efe",
            "Su",
            "efe@example.org",
            "05000000008",
            date(1979, 8, 4),
            "Adana",
            98,
            previous_load_time,
        ),
    ]
    warehouse.clean.append(create_df(spark, CLEAN_CUSTOMERS, existing_rows))
    valid_records = filter_valid_records(stage(warehouse.raw.read()))

    actions = dict(rows(clean.upsert_customers(warehouse, valid_records)))
    assert actions == {5: "UPDATED"} | dict.fromkeys([10, 11, 12, 13], "INSERTED")
    merged = rows(warehouse.clean.read().orderBy("customer_id"))
    updated = (
        "Ece",
        "Çam",
        "ece@example.com",
        "05000000007",
        date(2001, 9, 23),
        "İstanbul",
    )
    assert merged[:2] == [(5, *updated, 7, previous_load_time), existing_rows[1]]
    assert {row[-1] for row in merged[2:]} == {NOW}

    version = warehouse.clean.version()
    assert rows(clean.upsert_customers(warehouse, valid_records)) == []
    assert warehouse.clean.version() == version
    assert logged(warehouse, "row_count") == [4, 1, 0, 0]


def test_existing_duplicate_email_does_not_block_upsert_or_load(warehouse, tmp_path):
    duplicate_rows = [
        (n, "Ece", "Er", "ece@example.com", "1", None, None, 99) for n in (1, 2)
    ]
    write_rows(tmp_path / "inherited.parquet", CLEAN_CUSTOMERS, duplicate_rows)
    warehouse.clean.start_from(str(tmp_path / "inherited.parquet"))

    run_load(warehouse, raise_on_error=True)
    actions = clean.upsert_customers(
        warehouse, filter_valid_records(stage(warehouse.raw.read()))
    )
    assert sorted(rows(actions)) == [(1, "UPDATED"), (2, "UPDATED")]
    assert warehouse.clean.count() == 7


def test_unvalidated_insert_is_atomic(spark, warehouse):
    def insert_and_get_violations(*records):
        batch = create_df(spark, CUSTOMER_BATCHES, [(1, *row) for row in records])
        return rows(
            clean.insert_unvalidated(warehouse, batch).filter("violation_count > 0")
        )

    assert insert_and_get_violations(record(1), record(2, first_name=" ")) == [
        ("NOT_NULL", "first_name", 1)
    ]
    assert warehouse.clean.count() == 0
    assert insert_and_get_violations(record(1), record(2, phone="unjudged")) == []
    assert insert_and_get_violations(record(3), record(2)) == [("UNIQUE", "email", 1)]
    assert warehouse.clean.count() == 2 and logged(warehouse, "row_count") == [2]


@run_on_all_datasets
def test_bulk_batch_append_matches_sequential_appends(spark, data_dir):
    batches = read_table(spark, data_dir, CUSTOMER_BATCHES)
    validated_rows = set(validate_fields(stage(batches)).collect())
    seen_emails = {
        email for (email,) in run_sql(data_dir, "SELECT email FROM clean_customers")
    }
    expected = []
    for batch_id in sorted({row.batch_id for row in validated_rows}):
        batch_rows = [row for row in validated_rows if row.batch_id == batch_id]
        email_counts = Counter(row.email for row in batch_rows)
        valid_emails = {
            row.email
            for row in batch_rows
            if not row.reject_reason and email_counts[row.email] == 1
        }
        expected.append(
            (
                batch_id,
                len(batch_rows),
                len(valid_emails),
                len(valid_emails - seen_emails),
            )
        )
        seen_emails |= valid_emails

    warehouse = create_scratch_warehouse(spark, data_dir, "clean", check_widths=False)
    assert_same_rows(rows(clean.append_batches(warehouse, batches)), expected)
    assert sorted(values(warehouse.clean.read(), "email")) == sorted(seen_emails)
    audit_rows = rows(warehouse.log.read().orderBy("log_id"), "step", "row_count")
    assert audit_rows == [
        ("INSERT_AUDIT", appended_count) for *_, appended_count in expected
    ]


@run_on_all_datasets
def test_load_after_ingest_fails_iff_a_phone_exceeds_column_width(spark, data_dir):
    [(too_wide_count,)] = run_sql(
        data_dir,
        prepend_ctes(
            "-- uses: raw_ingest\n"
            "SELECT count(*) FROM raw_ingest "
            "WHERE length(regexp_replace(phone, '[ ().-]', '', 'g')) > 20"
        ),
    )
    customer_count = len(run_sql(data_dir, build_query_sql("customer_load")))
    first_run, second_run = rows(
        queries.customer_load_failure(spark, data_dir).orderBy("run_no")
    )

    assert first_run == (1, "END", 0, customer_count, None)
    assert second_run[:4] == (
        2,
        "ERROR" if too_wide_count else "END",
        too_wide_count,
        customer_count,
    )
    assert bool(second_run[4]) == bool(too_wide_count)
