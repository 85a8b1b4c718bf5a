"""Anomaly detection for records that pass validation but are likely fake.

Baselines are learned from the table itself: character trigram frequencies in names, records per
phone number and the birth date distribution. Each record is scored by its most anomalous signal.
Only software-generated placeholders for missing values are hardcoded, because their spelling can
be indistinguishable from a real name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyvault.functions.text import to_ascii_lower
from tidyvault.operators.joins import find_hot_keys, salted_join
from tidyvault.operators.ordered import row_count, add_running_measures
from tidyvault.operators.tallies import stack
from tidyvault.plans.staging.rules import filter_valid_records
from tidyvault.plans.staging.standardize import UNKNOWN_LAST_NAME
from tidyvault.sources.schemas import CUSTOMER_FIELDS
from tidyvault.sources.scratch import materialize

SIGNALS = (
    "FIRST_NAME_UNUSUAL",
    "LAST_NAME_UNUSUAL",
    "PHONE_SHARED",
    "PHONE_REPETITIVE",
    "BIRTH_DATE_SHARED",
    "BIRTH_DECADE_RARE",
)

# Signals are in bits and scores in standard deviations. The minimum standard deviation prevents
# a low-variance signal from turning tiny differences into large scores.
SUSPECT_SCORE = 5.0
MIN_DEVIATION = 0.5

PLACEHOLDER_NAMES = ("null", "none", "n/a", "undefined", "unknown")
PLACEHOLDER_SCORE = 10.0

# Additive smoothing pseudocount, so a trigram found in no other name has a nonzero count.
UNSEEN_TRIGRAM_NAMES = 0.1


def rank_junk(staged_df: DataFrame) -> DataFrame:
    """Rank all valid records by descending ``junk_score``, with each score's ``main_signal``."""
    valid_df = materialize(
        filter_valid_records(staged_df.select("raw_id", *CUSTOMER_FIELDS))
    )
    signals_df = materialize(
        _with_birth_date_signals(_with_phone_signals(valid_df), valid_df).join(
            _name_rarity_signals(valid_df), "raw_id", "left"
        )
    )
    scores = {**_z_scores(signals_df), "NAME_PLACEHOLDER": _placeholder_score()}
    top_signal = F.greatest(
        *[
            F.struct(score.alias("junk_score"), F.lit(signal).alias("main_signal"))
            for signal, score in scores.items()
        ]
    )
    scored_df = signals_df.select(
        "raw_id", *CUSTOMER_FIELDS, top_signal.alias("oddest")
    )
    scored_df = scored_df.withColumn("normality", -F.col("oddest.junk_score"))
    ranked_df = add_running_measures(
        scored_df, [], ["normality", "raw_id"], before={"odder": row_count()}, sort=True
    )
    return ranked_df.select(
        (F.col("odder") + 1).alias("junk_rank"),
        "raw_id",
        "oddest.*",
        (F.col("oddest.junk_score") >= SUSPECT_SCORE).alias("is_suspect"),
        *CUSTOMER_FIELDS,
    )


def _placeholder_score() -> Column:
    first = F.lower("first_name")
    last = F.lower(F.nullif("last_name", F.lit(UNKNOWN_LAST_NAME)))
    return F.when(
        first.isin(*PLACEHOLDER_NAMES) | last.isin(*PLACEHOLDER_NAMES),
        PLACEHOLDER_SCORE,
    )


def _name_rarity_signals(df: DataFrame) -> DataFrame:
    """Score each name by the mean rarity, in bits, of its trigrams among other names.

    Frequencies come from distinct names, so repeated junk does not skew the baseline. With only
    30 symbols, there are at most 27,000 trigrams per field, so the model is safe to broadcast.
    """
    fields = {
        "FIRST_NAME_UNUSUAL": F.col("first_name"),
        "LAST_NAME_UNUSUAL": F.nullif("last_name", F.lit(UNKNOWN_LAST_NAME)),
    }
    names_df = df.select(
        "raw_id",
        stack(
            "signal",
            {signal: {"name": _normalize_name(c)} for signal, c in fields.items()},
        ),
    )
    smoothed_count = F.count("*") - 1 + UNSEEN_TRIGRAM_NAMES
    model_df = (
        _trigrams(names_df.drop("raw_id").distinct())
        .filter(F.col("is_first_in_name"))
        .groupBy("signal", "trigram")
        .agg((-F.log2(smoothed_count)).alias("bits"))
    )
    return (
        _trigrams(names_df)
        .join(F.broadcast(model_df), ["signal", "trigram"])
        .groupBy("raw_id")
        .agg(
            *[
                F.avg(F.when(F.col("signal") == s, F.col("bits"))).alias(s)
                for s in fields
            ]
        )
    )


def _normalize_name(name: Column) -> Column:
    """Normalize a name to a-z, map digits to 9 and anything else to ?, and add boundary markers."""
    unaccented = F.regexp_replace(to_ascii_lower(name), r"\p{M}", "")
    symbols = F.regexp_replace(
        F.regexp_replace(unaccented, "[0-9]", "9"), "[^a-z9]", "?"
    )
    return F.concat(F.lit("^^"), symbols, F.lit("$"))


def _trigrams(names_df: DataFrame) -> DataFrame:
    name, start = F.col("name"), F.col("start")
    return (
        names_df.withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.length(name) - 2))
        )
        .withColumn("trigram", name.substr(start, F.lit(3)))
        .withColumn("is_first_in_name", F.position("trigram", name) == start)
    )


def _with_phone_signals(df: DataFrame) -> DataFrame:
    shared_phones_df = df.groupBy("phone").count().filter(F.col("count") > 1)
    # Redundancy is the number of bits saved by encoding the phone with only its distinct digits.
    distinct_digit_count = F.size(F.array_distinct(F.split("phone", "")))
    redundancy = F.length("phone") * F.log2(10 / distinct_digit_count)
    return (
        salted_join(df, shared_phones_df, ["phone"], ["raw_id"], "left")
        .withColumn("PHONE_SHARED", F.log2(F.coalesce("count", F.lit(1))))
        .withColumn("PHONE_REPETITIVE", redundancy)
        .drop("count")
    )


def _with_birth_date_signals(df: DataFrame, valid_df: DataFrame) -> DataFrame:
    # The window input has one row per date, so each partition holds at most ten years of dates.
    decade_window = Window.partitionBy(F.floor(F.year("birth_date") / 10))
    date_signals_df = (
        valid_df.groupBy("birth_date")
        .count()
        .select(
            "birth_date",
            F.log2("count").alias("BIRTH_DATE_SHARED"),
            (-F.log2(F.sum("count").over(decade_window))).alias("BIRTH_DECADE_RARE"),
        )
    )
    return salted_join(
        df,
        date_signals_df,
        ["birth_date"],
        ["raw_id"],
        hot=find_hot_keys(valid_df, ["birth_date"]),
    )


def _z_scores(signals_df: DataFrame) -> dict[str, Column]:
    """Return each signal's z-score, rounded so that floating-point error does not affect ties."""
    stats = signals_df.agg(
        *[F.struct(F.avg(s), F.stddev_pop(s)).alias(s) for s in SIGNALS]
    ).first()
    return {
        signal: F.round(
            (F.col(signal) - (mean or 0.0)) / max(stddev or 0.0, MIN_DEVIATION), 4
        )
        for signal, (mean, stddev) in zip(SIGNALS, stats)
    }
