from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import edit_distance
from tests.comparing import assert_same_rows, run_sql
from tests.folders import run_on_all_datasets
from tests.frames import create_raw_df, record, rows, values
from tidyvault.functions.contacts import matches_email_pattern
from tidyvault.functions.dates import date_format_to_regex
from tidyvault.plans.staging import queries
from tidyvault.plans.staging.rules import validate_records, filter_valid_records
from tidyvault.plans.staging.standardize import StandardizationConfig, stage
from tidyvault.sql import build_query_sql

NEW_YEARS_EVE = date(1990, 12, 31)

# Each case is (field, raw value, staged value, reject reason for an otherwise valid row).
CASES = [
    ("first_name", "   ", None, "FIRST_NAME_MISSING"),
    ("first_name", "\t", "\t", None),
    ("last_name", " ", "Unknown", None),
    ("email", " İIı@X.Y ", "iiı@x.y", None),
    ("email", "a b@@c..", "a b@@c..", None),
    ("email", "a@.c", "a@.c", "EMAIL_INVALID"),
    ("email", "", None, "EMAIL_MISSING"),
    ("email", None, None, "EMAIL_MISSING"),
    ("phone", "12345", "12345", "PHONE_BAD_LENGTH"),
    ("phone", "+905000000001", "+905000000001", "PHONE_NOT_NUMERIC"),
    ("phone", "5000000001\n", "5000000001\n", "PHONE_NOT_NUMERIC"),
    ("phone", "(-.)", "", "PHONE_MISSING"),
    ("phone", "0500000001", "00500000001", None),
    ("phone", "15000000001", "15000000001", None),
    ("birth_date", "31.12.1990", NEW_YEARS_EVE, None),
    ("birth_date", "19901231", NEW_YEARS_EVE, None),
    ("birth_date", "12/31/1990", NEW_YEARS_EVE, None),
    ("birth_date", "05/06/1977", date(1977, 6, 5), None),
    ("birth_date", "2024-3-10 2:30:00", date(2024, 3, 10), None),
    ("birth_date", "2021-02-30", None, "BIRTH_DATE_INVALID"),
    ("birth_date", "31.12.90", None, "BIRTH_DATE_INVALID"),
    ("birth_date", "", None, "BIRTH_DATE_INVALID"),
    ("city", " trabzon ", "trabzon", None),
    ("city", " ", "", None),
    ("city", None, None, None),
    ("city", "İZMIR", "İzmir", None),
]


def test_single_field_standardization_and_validation(spark):
    raw_df = create_raw_df(
        spark, [record(i, **{case[0]: case[1]}) for i, case in enumerate(CASES)]
    )
    validated_rows = validate_records(stage(raw_df)).orderBy("raw_id").collect()
    actual = [
        (*case[:2], row[case[0]], row.reject_reason)
        for case, row in zip(CASES, validated_rows)
    ]
    assert actual == CASES


def test_duplicate_email_is_rejected_even_if_first_record_is_invalid(spark):
    records = [
        record(1, email="a@b.c", first_name=None),
        record(2, email=" A@b.c"),
        record(3),
    ]
    staged_df = stage(create_raw_df(spark, records))
    reasons = values(validate_records(staged_df).orderBy("raw_id"), "reject_reason")
    assert reasons == ["FIRST_NAME_MISSING", "EMAIL_DUPLICATE", None]
    assert values(filter_valid_records(staged_df), "raw_id") == [3]


def test_stage_uses_custom_standardization_config(spark):
    config = StandardizationConfig("?", ["d-M-yyyy"], date(1900, 1, 1), ["Iğdır"])
    records = [
        record(1, last_name=None, birth_date=" ", city="iğdir"),
        record(2, birth_date="31-12-1990"),
    ]
    assert rows(
        stage(create_raw_df(spark, records), config), "last_name", "birth_date", "city"
    ) == [
        ("?", date(1900, 1, 1), "Iğdır"),
        ("Er", NEW_YEARS_EVE, "Bursa"),
    ]


def test_unsupported_date_format_tokens_raise_error():
    with pytest.raises(ValueError, match="yy"):
        date_format_to_regex("d.M.yy")


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("a@.\n🙂", max_size=8), min_size=100, max_size=300))
def test_email_pattern_matches_reference_implementation(spark, emails):
    def is_valid_email(text):
        indices = range(1, len(text) - 1)
        return any(
            text[i] == "@" and text[j] == "." and j > i + 1
            for i in indices
            for j in indices
        )

    df = spark.createDataFrame([(email,) for email in emails], "email string")
    assert rows(df.select(matches_email_pattern(F.col("email")))) == [
        (is_valid_email(e),) for e in emails
    ]


@run_on_all_datasets
def test_city_suggestions_match_brute_force(spark, data_dir):
    def normalize(text):
        return text.strip(" ").upper().replace("İ", "I")

    cities = [
        city
        for (city,) in run_sql(data_dir, "SELECT DISTINCT city FROM city_spellings")
    ]
    canonicalized = run_sql(data_dir, build_query_sql("canonicalize_cities"))
    unmapped = [
        normalize(city) for _, city, outcome in canonicalized if outcome == "UNMAPPED"
    ]
    expected = []
    for spelling in set(unmapped):
        distance, city = min(
            (edit_distance(spelling, normalize(city)), city) for city in cities
        )
        suggestion = (city, distance) if distance <= 2 else (None, None)
        expected.append((spelling, unmapped.count(spelling), *suggestion))
    assert_same_rows(rows(queries.suggest_city_spellings(spark, data_dir)), expected)
