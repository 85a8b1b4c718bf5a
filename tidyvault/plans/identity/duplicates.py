"""Summarize, merge and build contact history from records with duplicate emails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.text import empty_to_null
from tidyvault.operators.filters import filter_without_pushdown
from tidyvault.operators.ordered import (
    nearest_non_null,
    row_count,
    add_running_measures,
)
from tidyvault.operators.validation import REASON
from tidyvault.plans.staging.rules import validate_fields
from tidyvault.plans.staging.standardize import UNKNOWN_LAST_NAME
from tidyvault.sources.scratch import materialize


def summarize_duplicate_emails(staged_df: DataFrame) -> DataFrame:
    """Return each duplicate email with its distinct phone and birth date counts.

    Grouping sets count every record twice: once by phone and once by birth date. Two distinct
    counts in a single aggregate would shuffle each record three times.
    """
    with_email_df = filter_without_pushdown(staged_df, F.col("email").isNotNull())
    return (
        with_email_df.withColumn("phone", empty_to_null(F.col("phone")))
        .groupingSets(
            [["email", "phone"], ["email", "birth_date"]],
            "email",
            "phone",
            "birth_date",
        )
        .agg(
            F.count("*").alias("rows"),
            F.min("raw_id").alias("low"),
            F.max("raw_id").alias("high"),
        )
        .groupBy("email")
        .agg(
            F.expr("sum(rows) div 2").alias("row_count"),
            F.min("low").alias("first_raw_id"),
            F.max("high").alias("last_raw_id"),
            F.count("phone").alias("phone_count"),
            F.count("birth_date").alias("birth_date_count"),
        )
        .filter(F.col("row_count") > 1)
    )


def merge_duplicates(staged_df: DataFrame) -> DataFrame:
    """Merge rows rejected only as duplicates into one record per email.

    Keep the latest row, filling a missing last name or city from the latest row that has one.
    Conflicting birth dates may indicate different people, so they set ``needs_review``.
    """
    is_valid = F.col(REASON).isNull()

    def get_latest(value: Column, condition: Column) -> Column:
        return F.max_by(value, F.when(condition, F.struct("created_at", "raw_id")))

    birth_date = F.when(is_valid, F.col("birth_date"))
    has_last_name = F.col("last_name") != UNKNOWN_LAST_NAME
    return (
        validate_fields(staged_df)
        .groupBy("email")
        .agg(
            F.count("*").alias("holders"),
            F.count_if(is_valid).alias("merged_count"),
            get_latest(
                F.struct("raw_id", "first_name", "phone", "birth_date"), is_valid
            ).alias("row"),
            get_latest(F.col("last_name"), is_valid & has_last_name).alias("last_name"),
            get_latest(F.col("city"), is_valid & (F.col("city") != "")).alias("city"),
            (F.min(birth_date) != F.max(birth_date)).alias("needs_review"),
        )
        .filter((F.col("holders") > 1) & (F.col("merged_count") > 0))
        .select(
            "row.first_name",
            F.coalesce("last_name", F.lit(UNKNOWN_LAST_NAME)).alias("last_name"),
            "email",
            "row.phone",
            "row.birth_date",
            "city",
            F.col("row.raw_id").alias("source_raw_id"),
            "merged_count",
            "needs_review",
        )
    )


def contact_history(staged_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of phone and city per email from records with valid fields.

    The first pass detects changes. The second, over the changed records only, numbers the versions
    and sets ``valid_to`` from the next one. A version's record count is the difference between its
    ``records_left`` and that of the next version.
    """
    order_cols = ["created_at", "raw_id"]
    contact = F.struct("phone", "city")
    validated_df = validate_fields(staged_df.dropna(subset="created_at"))
    valid_df = filter_without_pushdown(validated_df, F.col(REASON).isNull())
    with_previous_df = add_running_measures(
        materialize(valid_df.select("email", "phone", "city", *order_cols)),
        ["email"],
        order_cols,
        before={"previous": nearest_non_null(contact)},
        after={"records_left": row_count()},
    )
    versions_df = add_running_measures(
        materialize(
            with_previous_df.filter(~contact.eqNullSafe(F.col("previous"))).drop(
                "previous"
            )
        ),
        ["email"],
        order_cols,
        before={"older_versions": row_count()},
        after={"next": nearest_non_null(F.struct("created_at", "records_left"))},
    )
    return versions_df.select(
        "email",
        (F.col("older_versions") + 1).alias("version_no"),
        "phone",
        "city",
        F.col("created_at").alias("valid_from"),
        F.col("next.created_at").alias("valid_to"),
        (F.col("records_left") - F.coalesce("next.records_left", F.lit(-1))).alias(
            "record_count"
        ),
    )
