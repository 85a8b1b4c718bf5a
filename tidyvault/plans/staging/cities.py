"""Standardize city names using a maintained lookup table of spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.text import fold_case
from tidyvault.operators.edit_distance import join_within_edit_distance
from tidyvault.operators.joins import lookup_join
from tidyvault.operators.keys import filter_new_keys
from tidyvault.sources.scratch import materialize


def map_cities(raw_df: DataFrame, spellings_df: DataFrame) -> DataFrame:
    """Return each record's standardized ``city`` and lookup ``outcome``.

    The outcome is MAPPED, AMBIGUOUS (the spelling maps to multiple cities), UNMAPPED or
    MISSING. Only mapped cities are replaced; the others are trimmed.
    """
    lookup_df = spellings_df.groupBy(
        fold_case(F.col("spelling")).alias("spelling")
    ).agg(
        F.min("city").alias("listed_city"),
        (F.min("city") == F.max("city")).alias("is_clear"),
    )
    records_df = raw_df.select(
        "raw_id", "city", fold_case(F.col("city")).alias("spelling")
    )
    is_missing = F.coalesce("spelling", F.lit("")) == ""
    is_mapped = ~is_missing & F.col("is_clear")
    outcome = (
        F.when(is_missing, "MISSING")
        .when(is_mapped, "MAPPED")
        .when(F.col("listed_city").isNotNull(), "AMBIGUOUS")
        .otherwise("UNMAPPED")
    )
    return lookup_join(records_df, lookup_df, ["spelling"], ["raw_id"]).select(
        "raw_id",
        F.when(is_mapped, F.col("listed_city")).otherwise(F.trim("city")).alias("city"),
        outcome.alias("outcome"),
    )


def suggest_spellings(
    raw_df: DataFrame, spellings_df: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unmapped spelling's row count and closest city within ``max_edits``, if any."""
    spelling_counts_df = raw_df.groupBy(fold_case(F.col("city")).alias("spelling")).agg(
        F.count("*").alias("row_count")
    )
    known_spellings_df = spellings_df.select(
        fold_case(F.col("spelling")).alias("spelling")
    ).distinct()
    unmapped_df = materialize(
        filter_new_keys(
            spelling_counts_df.filter(F.col("spelling") != ""),
            known_spellings_df,
            "spelling",
        )
    )

    cities_df = spellings_df.groupBy(fold_case(F.col("city")).alias("folded_city")).agg(
        F.min("city").alias("suggested_city")
    )
    best_matches_df = (
        join_within_edit_distance(
            unmapped_df.select("spelling"),
            "spelling",
            cities_df,
            "folded_city",
            max_edits,
        )
        .groupBy("spelling")
        .agg(F.min(F.struct("edit_count", "suggested_city")).alias("best"))
    )
    return unmapped_df.join(best_matches_df, "spelling", "left").select(
        "spelling", "row_count", "best.suggested_city", "best.edit_count"
    )
