"""End-to-end and single-step staging and validation queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyvault.operators import cleansing
from tidyvault.operators.keys import DUPLICATE, find_duplicate_keys, flag_duplicates
from tidyvault.operators.validation import REASON, flag_failures, build_reject_rows
from tidyvault.plans.staging import cities
from tidyvault.plans.staging.rules import (
    field_rules,
    validate_records,
    filter_valid_records,
)
from tidyvault.plans.staging.standardize import detect_birth_date_formats, stage
from tidyvault.sources.parquet import read_table
from tidyvault.sources.schemas import CITY_SPELLINGS, CUSTOMER_FIELDS, RAW_CUSTOMERS


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw records with the six customer fields standardized and typed."""
    return stage(_read_raw_customers(spark, data_dir))


def parse_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's birth date and report which accepted format it matched."""
    return detect_birth_date_formats(_read_raw_customers(spark, data_dir))


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rule each record fails, or null if it passes all eight."""
    return validate_staged_records(spark, data_dir).select("raw_id", REASON)


def canonicalize_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's city to its canonical name using the spellings lookup table."""
    return cities.map_cities(
        _read_raw_customers(spark, data_dir),
        read_table(spark, data_dir, CITY_SPELLINGS),
    )


def suggest_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spellings to add to the lookup table, each with its closest known city."""
    spellings_df = read_table(spark, data_dir, CITY_SPELLINGS)
    return cities.suggest_spellings(_read_raw_customers(spark, data_dir), spellings_df)


def trim_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim first names and convert blank values to null."""
    return stage_customers(spark, data_dir).select("raw_id", "first_name")


def fill_missing_last_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim last names and fill missing values with the placeholder."""
    return stage_customers(spark, data_dir).select("raw_id", "last_name")


def normalize_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize emails for comparison."""
    return stage_customers(spark, data_dir).select("raw_id", "email")


def strip_phone_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove punctuation from phone numbers."""
    return cleansing.strip_phone(_read_raw_customers(spark, data_dir), "phone").select(
        "raw_id", "phone"
    )


def prefix_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip phone punctuation, then add a leading zero to ten-digit numbers and flag them."""
    return cleansing.prefix_phone(
        strip_phone_punctuation(spark, data_dir), "phone", flag="phone_prefixed"
    )


def standardize_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert birth dates to the date type, with null for unparseable values."""
    return stage_customers(spark, data_dir).select("raw_id", "birth_date")


def standardize_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's city, using the canonical spelling for the eight known cities."""
    return stage_customers(spark, data_dir).select("raw_id", "city")


def flag_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records with a missing first name, email or phone number."""
    return _select_rule_flags(
        spark, data_dir, "first_name_missing", "email_missing", "phone_missing"
    )


def flag_malformed_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records with a malformed email."""
    return _select_rule_flags(spark, data_dir, "email_invalid")


def flag_non_numeric_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records whose phone number contains non-digit characters."""
    return _select_rule_flags(spark, data_dir, "phone_not_numeric")


def flag_invalid_phone_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records whose phone number has an invalid length."""
    return _select_rule_flags(spark, data_dir, "phone_bad_length")


def flag_invalid_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records with a missing or unparseable birth date."""
    return _select_rule_flags(spark, data_dir, "birth_date_invalid")


def find_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized emails that appear in more than one record."""
    return find_duplicate_keys(stage_customers(spark, data_dir), "email")


def flag_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records that share an email with another record."""
    flagged_df = flag_duplicates(stage_customers(spark, data_dir), "email", "raw_id")
    return flagged_df.select("raw_id", DUPLICATE)


def validate_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged records with their reject reasons."""
    return validate_records(stage_customers(spark, data_dir))


def accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged records that pass all validation rules."""
    return filter_valid_records(stage_customers(spark, data_dir))


def rejected_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected records with their raw values and reject reasons."""
    return build_reject_rows(
        _read_raw_customers(spark, data_dir),
        validate_staged_records(spark, data_dir),
        "raw_id",
    )


def _read_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_CUSTOMERS).select("raw_id", *CUSTOMER_FIELDS)


def _select_rule_flags(
    spark: SparkSession, data_dir: str, *flag_columns: str
) -> DataFrame:
    return flag_failures(stage_customers(spark, data_dir), field_rules()).select(
        "raw_id", *flag_columns
    )
