"""Analysis of rejected records: failure combinations, trends, sources and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyvault.functions.contacts import mail_domain
from tidyvault.functions.text import concat_matching_names
from tidyvault.operators.keys import flag_duplicates
from tidyvault.operators.sampling import stratified_sample
from tidyvault.operators.tallies import stack
from tidyvault.operators.validation import (
    REASON,
    flag_failures,
    build_reject_rows,
    filter_by_validity,
)
from tidyvault.plans.staging.rules import (
    all_rules,
    duplicate_rule,
    field_rules,
    validate_records,
)
from tidyvault.plans.staging.standardize import stage, standardize_text_fields
from tidyvault.sources.schemas import CUSTOMER_FIELDS

BASELINE_DAYS = 7
SPIKE_MIN_REJECTS = 10
SPIKE_FACTOR = 2

MAX_BROADCAST_IDS = 100_000


def failure_combinations(staged_df: DataFrame) -> DataFrame:
    """Count rows per combination of failed rules; the reject reason shows only the first."""
    flagged_df = (
        flag_failures(staged_df, field_rules())
        .transform(flag_duplicates, "email", "raw_id")
        .transform(flag_failures, [duplicate_rule()])
    )
    flags = {rule.code: F.col(rule.code.lower()) for rule in all_rules()}
    return (
        flagged_df.groupBy(*flags.values())
        .agg(F.count("*").alias("row_count"))
        .select(
            concat_matching_names(flags).alias("broken_rules"),
            sum(flag.cast("int") for flag in flags.values()).alias("rule_count"),
            "row_count",
        )
    )


def daily_trend(validated_df: DataFrame) -> DataFrame:
    """Compute the daily reject rate per reason and flag spikes against a rolling baseline.

    The baseline is the pooled rate over the preceding ``BASELINE_DAYS`` calendar days. A spike
    requires at least ``SPIKE_MIN_REJECTS`` rejects and a rate above ``SPIKE_FACTOR`` times the
    baseline, compared using exact decimal arithmetic.
    """
    codes = [rule.code for rule in all_rules()]
    daily_df = (
        validated_df.filter(F.col("created_at").isNotNull())
        .groupBy(F.col("created_at").cast("date").alias("received_on"))
        .agg(
            F.count("*").alias("day_count"),
            *[F.count_if(F.col(REASON) == code).alias(code) for code in codes],
        )
        .select(
            "received_on",
            "day_count",
            stack(REASON, {code: {"reject_count": F.col(code)} for code in codes}),
        )
    )
    # There is one row per day and reason, so window partition size is bounded by the day count.
    baseline_window = (
        Window.partitionBy(REASON)
        .orderBy(F.unix_date("received_on"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    rejects = F.col("reject_count")
    rows = F.col("day_count")
    baseline_rejects = F.sum(rejects).over(baseline_window)
    baseline_rows = F.sum(rows).over(baseline_window)
    decimal_type = "decimal(38,0)"
    exceeds_threshold = (
        rejects.cast(decimal_type) * baseline_rows
        > baseline_rejects.cast(decimal_type) * rows * SPIKE_FACTOR
    )
    return daily_df.select(
        "received_on",
        REASON,
        "day_count",
        "reject_count",
        (rejects / rows).alias("reject_share"),
        (baseline_rejects / baseline_rows).alias("baseline_share"),
        F.coalesce(
            (rejects >= SPIKE_MIN_REJECTS) & exceeds_threshold, F.lit(False)
        ).alias("is_spike"),
    )


def reject_rates_by_origin(validated_df: DataFrame) -> DataFrame:
    """Compute reject rates by city, by email domain, by both and overall.

    Counts are pre-aggregated at the finest grain, so the cube expands groups instead of records.
    """
    counts_df = validated_df.groupBy(
        "city", mail_domain(F.col("email")).alias("mail_domain")
    ).agg(F.count("*").alias("rows"), F.count(REASON).alias("rejects"))
    grain = F.get(
        F.lit(["city_domain", "city", "domain", "total"]), F.grouping_id().cast("int")
    )
    return (
        counts_df.cube("city", "mail_domain")
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("row_count"),
            F.sum("rejects").alias("reject_count"),
            (F.sum("rejects") / F.sum("rows")).alias("reject_rate"),
        )
        .select(
            "grain", "city", "mail_domain", "row_count", "reject_count", "reject_rate"
        )
    )


def sample_rejects(raw_df: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Randomly sample ``size`` rejected records per reason and return their raw values."""
    rejected_df = filter_by_validity(
        validate_records(stage(raw_df)), valid=False
    ).select("raw_id", REASON)
    sample_df = stratified_sample(rejected_df, REASON, "raw_id", size, seed)
    if size * len(all_rules()) <= MAX_BROADCAST_IDS:
        sample_df = F.broadcast(sample_df)
    return build_reject_rows(raw_df, sample_df, "raw_id").select(
        "raw_id", REASON, *CUSTOMER_FIELDS
    )


def revalidate(clean_df: DataFrame) -> DataFrame:
    """Return clean customers that a load would reject or change, such as manual entries."""
    fields = [field for field in CUSTOMER_FIELDS if field != "birth_date"]
    change_flags = {
        field: ~F.col(field).eqNullSafe(F.col("stored")[field]) for field in fields
    }
    staged_df = standardize_text_fields(
        clean_df.withColumn("stored", F.struct(*fields))
    )
    return (
        validate_records(
            staged_df.withColumn(
                "changed_columns", concat_matching_names(change_flags)
            ),
            "customer_id",
        )
        .filter(F.col(REASON).isNotNull() | (F.col("changed_columns") != ""))
        .select("customer_id", REASON, "changed_columns")
    )
