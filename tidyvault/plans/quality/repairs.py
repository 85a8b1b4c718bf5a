"""Identify rejected records that can be repaired automatically.

The load is intentionally strict and applies none of these corrections. This report shows what each
would recover, so that reviewers can approve the repaired records or fix the upstream input form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.text import concat_matching_names
from tidyvault.operators.filters import filter_without_pushdown
from tidyvault.operators.validation import REASON
from tidyvault.plans.staging.rules import validate_fields
from tidyvault.plans.staging.standardize import stage, with_raw_fields
from tidyvault.sources.schemas import CUSTOMER_FIELDS
from tidyvault.sources.scratch import materialize

COUNTRY_CODE = "90"

# The digits 0 to 9 in Arabic-Indic, Persian and full-width form.
NON_ASCII_DIGITS = "٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹０１２３４５６７８９"


def propose_repairs(raw_df: DataFrame) -> DataFrame:
    """Return records that fail field validation as received but pass after repair.

    Each row has its current reject reason, ``repaired_columns`` and the repaired staged fields.
    If ``has_repeated_email`` is true, a load would still reject the record as a duplicate.
    """
    repaired_df = materialize(_apply_repairs(raw_df))
    unique_emails_df = (
        stage(raw_df)
        .select("raw_id", "email")
        .union(repaired_df.select("raw_id", "email"))
        .groupBy("email")
        .agg(
            F.min("raw_id").alias("raw_id"),
            (F.min("raw_id") == F.max("raw_id")).alias("is_sole"),
        )
        .filter("is_sole")
    )
    return repaired_df.join(unique_emails_df, ["raw_id", "email"], "left").select(
        *repaired_df.columns, F.col("is_sole").isNull().alias("has_repeated_email")
    )


def _apply_repairs(raw_df: DataFrame) -> DataFrame:
    invalid_df = filter_without_pushdown(
        validate_fields(stage(with_raw_fields(raw_df))), F.col(REASON).isNotNull()
    )
    raw_cols = {field: F.col("received")[field] for field in CUSTOMER_FIELDS}
    corrected_cols = {field: _strip_padding(value) for field, value in raw_cols.items()}
    corrected_cols["phone"] = _to_national_number(corrected_cols["phone"])
    corrected_cols["birth_date"] = _normalize_day_first_date(
        corrected_cols["birth_date"]
    )
    corrected_df = invalid_df.select(
        "raw_id",
        F.col(REASON).alias("first_reason"),
        F.struct(*CUSTOMER_FIELDS).alias("first_try"),
        *[value.alias(field) for field, value in corrected_cols.items()],
    )
    change_flags = {
        f: ~F.col(f).eqNullSafe(F.col("first_try")[f]) for f in CUSTOMER_FIELDS
    }
    return filter_without_pushdown(
        validate_fields(stage(corrected_df)), F.col(REASON).isNull()
    ).select(
        "raw_id",
        F.col("first_reason").alias(REASON),
        concat_matching_names(change_flags).alias("repaired_columns"),
        *CUSTOMER_FIELDS,
    )


def _strip_padding(text: Column) -> Column:
    """Trim whitespace, including the tabs, newlines and non-breaking spaces that staging keeps."""
    return F.btrim(text, F.lit(" \t\r\n\xa0"))


def _to_national_number(phone: Column) -> Column:
    """Convert digits to ASCII, drop a ``tel:`` or country code prefix and fix a leading O typo."""
    digits = F.regexp_replace(
        F.translate(phone, NON_ASCII_DIGITS, "0123456789" * 3), "[ ().\\-/]", ""
    )
    prefix_pattern = rf"(?i:tel:)?(?:(?:\+|00)?{COUNTRY_CODE}|[0Oo])?"
    return F.regexp_replace(digits, rf"\A{prefix_pattern}([0-9]{{10}})\z", "0$1")


def _normalize_day_first_date(date: Column) -> Column:
    return F.regexp_replace(
        date, r"\A([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z", "$1.$2.$3"
    )
