from datetime import date

from tests.comparing import run_sql
from tests.folders import run_on_all_datasets
from tests.frames import create_raw_df, record, rows, values
from tidyvault.plans.quality.queries import repairable_rejects
from tidyvault.plans.quality.repairs import propose_repairs
from tidyvault.plans.staging.rules import validate_fields
from tidyvault.plans.staging.standardize import stage
from tidyvault.sources.schemas import CUSTOMER_FIELDS
from tidyvault.sql import build_query_sql

PHONE = "05321234567"

# Synthetic, deliberately malformed inputs: (field, raw value, expected repair or None).
CASES = [
    ("phone", "+90 532 123 45 67", PHONE),
    ("phone", "00905321234567", PHONE),
    ("phone", "905321234567", PHONE),
    ("phone", "O5321234567", PHONE),
    ("phone", "Tel:5321234567", PHONE),
    ("phone", "0532/1234567", PHONE),
    ("phone", "\t5321234567\xa0", PHONE),
    ("phone", "٥٣٢١٢٣٤٥٦٧", PHONE),
    ("birth_date", "31-12-1990\n", date(1990, 12, 31)),
    ("phone", "+445321234567", None),
    ("phone", "532123456", None),
    ("phone", PHONE, None),
    ("birth_date", "31-02-1990", None),
    ("email", "nobody", None),
]


def test_only_formatting_errors_are_repaired(spark):
    raw_df = create_raw_df(
        spark, [record(i, **{case[0]: case[1]}) for i, case in enumerate(CASES)]
    )
    repairs_by_id = {row.raw_id: row for row in propose_repairs(raw_df).collect()}
    assert {
        i: (row.repaired_columns, row[CASES[i][0]]) for i, row in repairs_by_id.items()
    } == {i: (field, repair) for i, (field, _, repair) in enumerate(CASES) if repair}


def test_repair_is_flagged_if_email_duplicates_existing_or_repaired_email(spark):
    emails = [
        template.format("@example.com")
        for template in ("a{}", "A{}", "\tb{}", "b{}\t", "c{}")
    ]
    records = [
        record(i, email=email, phone=f"+90{PHONE[i > 0:]}")
        for i, email in enumerate(emails)
    ]
    flags = dict(
        rows(
            propose_repairs(create_raw_df(spark, records)),
            "raw_id",
            "has_repeated_email",
        )
    )
    assert flags == {1: True, 2: True, 3: True, 4: False}


@run_on_all_datasets
def test_repaired_rejects_pass_validation_unchanged_when_resubmitted(spark, data_dir):
    proposals_df = repairable_rejects(spark, data_dir)
    validation_results = set(run_sql(data_dir, build_query_sql("validate_customers")))
    assert set(rows(proposals_df, "raw_id", "reject_reason")) <= validation_results

    strings_df = proposals_df.selectExpr(
        *[f"string({field}) AS {field}" for field in CUSTOMER_FIELDS]
    )
    resubmitted_df = validate_fields(stage(strings_df))
    assert rows(resubmitted_df, *CUSTOMER_FIELDS) == rows(
        proposals_df, *CUSTOMER_FIELDS
    )
    assert not any(values(resubmitted_df, "reject_reason"))
