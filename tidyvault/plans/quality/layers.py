"""Standard load reports, computed from stored tables or as a dry run before loading."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyvault.operators.joins import salted_join
from tidyvault.operators.keys import DUPLICATE, filter_new_keys
from tidyvault.operators.tallies import stack, aggregate_by_label
from tidyvault.operators.validation import REASON, add_reject_reason
from tidyvault.plans.loading.warehouse import Warehouse
from tidyvault.plans.staging import rules
from tidyvault.sources.schemas import CUSTOMER_FIELDS


def stored_layer_sizes(warehouse: Warehouse) -> DataFrame:
    """Return a single row with each layer's row count as of the last load."""
    tables = {
        "raw_count": warehouse.raw,
        "staged_count": warehouse.staging,
        "clean_count": warehouse.clean,
        "reject_count": warehouse.rejects,
    }
    layer_dfs = [
        table.read().select(F.lit(name).alias("layer"))
        for name, table in tables.items()
    ]
    counts = [F.count_if(F.col("layer") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, layer_dfs).agg(*counts)


def sizes_after_load(staged_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Preview ``stored_layer_sizes`` after a load, using one shuffle on email and no writes.

    A record is valid if it passes the field rules and its email is unique in staging, so three
    counts per email determine the size of every layer.
    """
    validated_df = rules.validate_fields(staged_df).select(
        "email", F.col(REASON).isNull().alias("passes")
    )
    email_counts_df = (
        validated_df.unionByName(clean_df.select("email"), allowMissingColumns=True)
        .groupBy("email")
        .agg(
            F.count("passes").alias("records"),
            F.count_if("passes").alias("passing"),
            F.count_if(F.col("passes").isNull()).alias("customers"),
        )
    )
    record_count = F.col("records")
    customer_count = F.col("customers")
    valid_count = F.when(record_count == 1, F.col("passing")).otherwise(0)
    sizes = {
        "raw_count": record_count,
        "staged_count": record_count,
        "clean_count": F.greatest(customer_count, valid_count),
        "reject_count": record_count - valid_count,
    }
    return email_counts_df.agg(
        *[F.zeroifnull(F.sum(size)).alias(name) for name, size in sizes.items()]
    )


def compare_layer_sizes(sizes_df: DataFrame) -> DataFrame:
    """Unpivot the raw, clean and reject counts into one row per layer."""
    layers = {
        name: {"row_count": F.col(f"{name}_count")}
        for name in ("raw", "clean", "reject")
    }
    return sizes_df.select(stack("layer", layers))


def count_reject_reasons(rejected_df: DataFrame) -> DataFrame:
    """Count rejects per reason, most frequent first."""
    return _count_by_key_desc(rejected_df, REASON, "row_count")


def count_reject_reasons_after_load(staged_df: DataFrame) -> DataFrame:
    """Preview ``count_reject_reasons`` after a load, using one shuffle on email and no join."""
    codes = [rule.code for rule in rules.field_rules()]
    reason = F.col(REASON)
    email_counts_df = (
        rules.validate_fields(staged_df)
        .groupBy("email")
        .agg(
            *[F.count_if(reason == code).alias(code) for code in codes],
            F.when(F.count("*") > 1, F.count_if(reason.isNull())).alias(
                rules.EMAIL_DUPLICATE
            ),
        )
    )
    totals = {
        code: {"row_count": F.sum(code)} for code in [*codes, rules.EMAIL_DUPLICATE]
    }
    reason_counts_df = aggregate_by_label(email_counts_df, REASON, totals).filter(
        F.col("row_count") > 0
    )
    return reason_counts_df.orderBy(F.desc("row_count"), REASON)


def clean_after_load(staged_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return the six customer fields for every row the clean table will hold after a load."""
    new_customers_df = filter_new_keys(
        rules.filter_valid_records(staged_df), clean_df, "email"
    )
    return clean_df.select(*CUSTOMER_FIELDS).union(
        new_customers_df.select(*CUSTOMER_FIELDS)
    )


def customers_per_city(clean_df: DataFrame) -> DataFrame:
    """Count clean customers per city, largest first. Null and empty cities are separate groups."""
    return _count_by_key_desc(clean_df, "city", "customer_count")


def count_invalid_fields(staged_df: DataFrame) -> DataFrame:
    """Count rows with an invalid email, phone or birth date. A row can count toward all three."""
    return staged_df.agg(*rules.invalid_field_counts())


def reconcile(staged_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return the load outcome of each raw record: REJECTED, SKIPPED_KNOWN or LOADED."""
    email_lookup_df = (
        staged_df.select("email", "raw_id")
        .unionByName(clean_df.select("email", "customer_id"), allowMissingColumns=True)
        .groupBy("email")
        .agg(
            (F.count("raw_id") > 1).alias(DUPLICATE),
            F.min("customer_id").alias("known_customer_id"),
        )
        .filter(F.col(DUPLICATE) | F.col("known_customer_id").isNotNull())
    )
    joined_df = salted_join(
        rules.validate_fields(staged_df), email_lookup_df, ["email"], ["raw_id"], "left"
    )
    outcome = (
        F.when(F.col(REASON).isNotNull(), "REJECTED")
        .when(F.col("known_customer_id").isNotNull(), "SKIPPED_KNOWN")
        .otherwise("LOADED")
    )
    validated_df = add_reject_reason(joined_df, [rules.duplicate_rule()])
    return validated_df.select(
        "raw_id", outcome.alias("outcome"), REASON, "known_customer_id"
    )


def _count_by_key_desc(df: DataFrame, key: str, count_name: str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.count("*").alias(count_name))
        .orderBy(F.desc(count_name), key)
    )
