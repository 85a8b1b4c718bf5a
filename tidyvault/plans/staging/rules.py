"""The eight ordered validation rules for staged customer records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.contacts import PHONE_LENGTH, is_valid_email, is_valid_phone
from tidyvault.operators.keys import DUPLICATE, flag_duplicates, filter_unique_key_rows
from tidyvault.operators.validation import (
    REASON,
    Rule,
    check_date_parsed,
    check_digits_only,
    check_email_shape,
    check_length,
    check_required,
    add_reject_reason,
)

EMAIL_DUPLICATE = "EMAIL_DUPLICATE"


def field_rules() -> list[Rule]:
    """Return the row-level rules (1 to 7). The first failure determines the reject reason."""
    return [
        check_required("first_name", "FIRST_NAME_MISSING"),
        check_required("email", "EMAIL_MISSING"),
        check_email_shape("email", "EMAIL_INVALID"),
        check_required("phone", "PHONE_MISSING"),
        check_digits_only("phone", "PHONE_NOT_NUMERIC"),
        check_length("phone", PHONE_LENGTH, "PHONE_BAD_LENGTH"),
        check_date_parsed("birth_date", "BIRTH_DATE_INVALID"),
    ]


def duplicate_rule() -> Rule:
    """Return rule 8 (email uniqueness), which applies to the output of ``flag_duplicates``.

    Every record with a duplicate email fails, even if the other records are already invalid.
    """
    return Rule(EMAIL_DUPLICATE, F.col(DUPLICATE))


def all_rules() -> list[Rule]:
    """Return all eight rules in priority order."""
    return [*field_rules(), duplicate_rule()]


def validate_fields(staged_df: DataFrame) -> DataFrame:
    """Add ``reject_reason`` using rules 1 to 7. Requires no shuffle and supports streaming."""
    return add_reject_reason(staged_df, field_rules())


def validate_uniqueness(
    validated_df: DataFrame, id_column: str = "raw_id"
) -> DataFrame:
    """Apply the email uniqueness rule to rows already checked against the field rules."""
    flagged_df = flag_duplicates(validated_df, "email", id_column)
    return add_reject_reason(flagged_df, [duplicate_rule()]).drop(DUPLICATE)


def validate_records(staged_df: DataFrame, id_column: str = "raw_id") -> DataFrame:
    """Add ``reject_reason`` using all eight rules; it is null for valid rows."""
    return validate_uniqueness(validate_fields(staged_df), id_column)


def filter_valid_records(staged_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the rows that would pass ``validate_records``, using one shuffle and no join.

    If ``within`` is given, email uniqueness is checked per group of those columns.
    """
    return filter_unique_key_rows(
        validate_fields(staged_df), [*within, "email"], F.col(REASON).isNull()
    ).drop(REASON)


def unusable_fields() -> dict[str, Column]:
    """Return an independent predicate per checked field, true if its staged value is invalid."""
    return {
        "email": ~is_valid_email(F.col("email")),
        "phone": ~is_valid_phone(F.col("phone")),
        "date": F.col("birth_date").isNull(),
    }


def invalid_field_counts() -> list[Column]:
    """Return an ``invalid_<field>_count`` aggregate for each entry in ``unusable_fields``."""
    return [
        F.count_if(is_invalid).alias(f"invalid_{name}_count")
        for name, is_invalid in unusable_fields().items()
    ]
