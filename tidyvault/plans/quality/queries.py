"""Data quality reports on the customer tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyvault.plans.quality import junk, layers, profiles, rejects, repairs, sketches
from tidyvault.plans.staging.rules import validate_records
from tidyvault.plans.staging.standardize import stage
from tidyvault.sources.parquet import read_table
from tidyvault.sources.schemas import CLEAN_CUSTOMERS, CUSTOMER_FIELDS, RAW_CUSTOMERS


def reject_reason_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records per reason, most frequent first."""
    return layers.count_reject_reasons_after_load(_stage_raw_customers(spark, data_dir))


def layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, staging, clean and reject row counts after a load, as a single row."""
    return layers.sizes_after_load(
        _stage_raw_customers(spark, data_dir), _read_clean(spark, data_dir)
    )


def layer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, clean and reject row counts after a load, one row per layer."""
    return layers.compare_layer_sizes(layer_summary(spark, data_dir))


def city_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean customers per city after a load, largest first."""
    customers_df = layers.clean_after_load(
        _stage_raw_customers(spark, data_dir), _read_clean(spark, data_dir)
    )
    return layers.customers_per_city(customers_df)


def invalid_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with an invalid email, phone or birth date, regardless of rule order."""
    return layers.count_invalid_fields(_stage_raw_customers(spark, data_dir))


def invalid_email_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with a missing or malformed email. Reads only that column."""
    return invalid_field_counts(spark, data_dir).select("invalid_email_count")


def invalid_phone_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records whose phone number is not eleven digits. Reads only that column."""
    return invalid_field_counts(spark, data_dir).select("invalid_phone_count")


def invalid_date_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with a missing or unparseable birth date. Reads only that column."""
    return invalid_field_counts(spark, data_dir).select("invalid_date_count")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's load outcome, including valid ones skipped as existing customers."""
    return layers.reconcile(
        _stage_raw_customers(spark, data_dir), _read_clean(spark, data_dir)
    )


def rule_failure_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per combination of failed rules."""
    return rejects.failure_combinations(_stage_raw_customers(spark, data_dir))


def daily_reject_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejects by reason and date received, and flag spikes."""
    return rejects.daily_trend(validate_records(_stage_raw_customers(spark, data_dir)))


def reject_rate_by_city_and_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reject rates by city, by email domain, by both and overall."""
    return rejects.reject_rates_by_origin(
        validate_records(_stage_raw_customers(spark, data_dir))
    )


def reject_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 100 rejected records per reason."""
    return rejects.sample_rejects(_read_raw(spark, data_dir))


def repairable_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected records that pass after an automatic fix, such as dropping a country code."""
    return repairs.propose_repairs(_read_raw(spark, data_dir))


def revalidate_clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table rows that a load would change or reject."""
    return rejects.revalidate(_read_clean(spark, data_dir))


def cleansing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per field that standardization keeps, rewrites, sets to null or fills."""
    return profiles.cleansing_impact(_read_raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw fields: null, blank, padded and distinct counts, max length and top value."""
    return profiles.column_profile(_read_raw(spark, data_dir), CUSTOMER_FIELDS)


def value_pattern_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw phone and date formats, showing which remain invalid after cleansing."""
    return profiles.value_patterns(_read_raw(spark, data_dir))


def approx_distinct_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct email and phone counts per day, per month and overall."""
    return sketches.estimate_distinct_contacts(_stage_raw_customers(spark, data_dir))


def frequent_contact_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely placeholder emails, phones and birth dates by their high frequency."""
    return sketches.frequent_contacts(_stage_raw_customers(spark, data_dir))


def detect_junk_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid records by anomaly score to identify likely fake data."""
    return junk.rank_junk(_stage_raw_customers(spark, data_dir))


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_CUSTOMERS)


def _stage_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(_read_raw(spark, data_dir))


def _read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLEAN_CUSTOMERS)
