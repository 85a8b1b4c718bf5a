"""A classifier, trained on labelled pairs, that predicts whether two records are the same person.

Each field of a pair compares as same, near, different or unknown. Logistic regression learns a
weight for each outcome, in the spirit of Fellegi and Sunter's record linkage (1969).
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyvault.functions.contacts import is_valid_email
from tidyvault.functions.text import empty_to_null, to_ascii_lower
from tidyvault.functions.times import timestamp_literal
from tidyvault.operators.id_sets import flag_ids
from tidyvault.operators.joins import lookup_join, salted_join
from tidyvault.operators.linear_models import LinearModel, fit_logistic
from tidyvault.plans.staging.standardize import UNKNOWN_LAST_NAME
from tidyvault.sources.parquet import create_local_df
from tidyvault.sources.schemas import CUSTOMER_FIELDS
from tidyvault.sources.scratch import materialize

SAME = "same"
NEAR = "near"
DIFFERENT = "different"
OUTCOMES = (SAME, NEAR, DIFFERENT)

# Maximum edit distance for a near match, per field.
NEAR_EDITS = {
    "first_name": 2,
    "last_name": 2,
    "email": 2,
    "phone": 1,
    "birth_date": 1,
    "city": 2,
}

PERSONAL_FIELDS = ("first_name", "last_name", "birth_date")

# An email or phone is a placeholder if it has more distinct identities (name and birth date) than
# this, so frequent repeat customers are not flagged. Real birth dates are also widely shared, so
# a placeholder date must additionally account for this fraction of the identities born that year.
MAX_RECORDS_PER_CONTACT = 12
PLACEHOLDER_SHARE_OF_YEAR = 0.05

SUBSCRIBER_DIGITS = 10


def build_match_profiles(staged_df: DataFrame) -> DataFrame:
    """Return ``raw_id`` and the six normalized match fields, with unusable values set to null."""

    def normalize_text(text: Column) -> Column:
        return empty_to_null(F.regexp_replace(to_ascii_lower(text), r"\P{L}+", ""))

    phone_digits = F.regexp_replace("phone", "[^0-9]+", "")
    # Dates such as 05/06 are ambiguous, so ignore the order of day and month.
    year = F.year("birth_date")
    month = F.month("birth_date")
    day = F.day("birth_date")
    birth_date_key = year * 10_000 + F.least(month, day) * 100 + F.greatest(month, day)
    profiles_df = materialize(
        staged_df.select(
            "raw_id",
            normalize_text(F.col("first_name")).alias("first_name"),
            normalize_text(F.nullif("last_name", F.lit(UNKNOWN_LAST_NAME))).alias(
                "last_name"
            ),
            F.when(is_valid_email(F.col("email")), F.col("email")).alias("email"),
            F.regexp_substr(
                phone_digits, F.lit(rf"[0-9]{{{SUBSCRIBER_DIGITS}}}\z")
            ).alias("phone"),
            birth_date_key.cast("string").alias("birth_date"),
            normalize_text(F.col("city")).alias("city"),
        )
    )
    return materialize(_nullify_placeholders(profiles_df))


def outcome(field: str, left: Column, right: Column) -> Column:
    """Classify two values as same, near or different by edit distance; null if either is null."""
    distance = F.levenshtein(left, right, NEAR_EDITS[field])
    return (
        F.when(distance == 0, SAME)
        .when(distance > 0, NEAR)
        .when(distance < 0, DIFFERENT)
    )


def compare_pairs(pairs_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Replace each pair's raw ids with per-field comparison outcomes, null if unknown.

    Both records are looked up in one join, and only profiles referenced by a pair are shuffled.
    """
    passthrough_cols = [
        column for column in pairs_df.columns if column not in ("raw_id_a", "raw_id_b")
    ]
    endpoints_df = pairs_df.select(
        *passthrough_cols, F.explode(F.array("raw_id_a", "raw_id_b")).alias("raw_id")
    )
    flagged_df = flag_ids(profiles_df, "raw_id", endpoints_df, {"_paired": F.lit(True)})

    def compare_field(field: str) -> Column:
        return F.when(
            F.count(field) == 2, outcome(field, F.min(field), F.max(field))
        ).alias(field)

    return (
        salted_join(
            endpoints_df, flagged_df.filter("_paired"), ["raw_id"], ["pair_id"], "left"
        )
        .groupBy(*passthrough_cols)
        .agg(*[compare_field(field) for field in CUSTOMER_FIELDS])
    )


def train_matcher(comparisons_df: DataFrame) -> LinearModel:
    """Fit a logistic regression on the compared pairs that have a ``same_person`` label.

    Pairs with identical outcomes are aggregated first, leaving at most a few thousand weighted
    examples regardless of input size. Two synthetic examples (all same, all different) act as a
    prior when labels are scarce.
    """
    counts_df = (
        comparisons_df.dropna(subset="same_person")
        .groupBy(*CUSTOMER_FIELDS, "same_person")
        .count()
    )
    synthetic_examples = [
        {
            **dict.fromkeys(CUSTOMER_FIELDS, outcome),
            "same_person": outcome == SAME,
            "count": 1,
        }
        for outcome in (SAME, DIFFERENT)
    ]
    training_df = counts_df.union(
        create_local_df(
            comparisons_df.sparkSession, synthetic_examples, counts_df.schema
        )
    )
    return fit_logistic(training_df, _features(), F.col("same_person"), F.col("count"))


def score_pairs(comparisons_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return each pair's ``match_probability`` and ``is_match`` flag (probability >= 0.5)."""
    scored_df = comparisons_df.select(
        "pair_id", model.probability(_features()).alias("match_probability")
    )
    return scored_df.withColumn("is_match", F.col("match_probability") >= 0.5)


def is_match(model: LinearModel) -> Column:
    """Return a boolean column that is true where the model classifies a pair as a match."""
    return model.margin(_features()) >= 0


def score_newer_pairs(
    pairs_df: DataFrame, staged_df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on pairs queued before ``cutoff`` and score those queued at or after it."""
    comparisons_df = materialize(
        compare_pairs(pairs_df, build_match_profiles(staged_df))
    )
    is_training = F.col("queued_at") < timestamp_literal(cutoff)
    return score_pairs(
        comparisons_df.filter(~is_training),
        train_matcher(comparisons_df.filter(is_training)),
    )


def _nullify_placeholders(profiles_df: DataFrame) -> DataFrame:
    fields = ("email", "phone", "birth_date")
    hashed_df = profiles_df.withColumn("holder", F.xxhash64(*PERSONAL_FIELDS))

    def unpivot_fields(*names: str) -> DataFrame:
        values_df = hashed_df.unpivot(
            ["raw_id", "holder"], list(names), "field", "value"
        )
        return values_df.filter(F.col("value").isNotNull())

    def count_identities(values_df: DataFrame) -> DataFrame:
        return values_df.groupBy("field", "value").agg(
            F.count_distinct("holder").alias("holders")
        )

    # Row count bounds the distinct identity count, so counting by hash prunes nearly all contacts.
    contacts_df = unpivot_fields("email", "phone").withColumn(
        "value_hash", F.xxhash64("value")
    )
    hash_counts_df = contacts_df.groupBy("value_hash").count()
    frequent_hashes_df = materialize(
        hash_counts_df.filter(F.col("count") > MAX_RECORDS_PER_CONTACT).drop("count")
    )
    frequent_contacts_df = lookup_join(
        contacts_df, frequent_hashes_df, ["value_hash"], ["raw_id"], "left_semi"
    )
    identity_count = F.col("holders")
    year_window = Window.partitionBy(F.floor(F.col("value").try_cast("long") / 10_000))
    frequent_dates_df = (
        count_identities(unpivot_fields("birth_date"))
        .withColumn("share", identity_count / F.sum(identity_count).over(year_window))
        .filter(F.col("share") >= PLACEHOLDER_SHARE_OF_YEAR)
        .drop("share")
    )
    candidates_df = count_identities(frequent_contacts_df).union(frequent_dates_df)
    placeholders_df = materialize(
        candidates_df.filter(identity_count > MAX_RECORDS_PER_CONTACT)
    )

    cleaned_df = profiles_df
    for field in fields:
        lookup_df = (
            placeholders_df.filter(F.col("field") == field)
            .drop("field")
            .toDF(field, "holders")
        )
        cleaned_df = lookup_join(cleaned_df, lookup_df, [field], ["raw_id"])
        cleaned_df = cleaned_df.withColumn(
            field, F.when(identity_count.isNull(), F.col(field))
        ).drop("holders")
    return cleaned_df.select(*profiles_df.columns)


def _features() -> Mapping[str, Column]:
    return {
        f"{field} {result}": F.col(field) == result
        for field in CUSTOMER_FIELDS
        for result in OUTCOMES
    }
