"""Near-duplicate detection for records that email-based deduplication misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.text import to_ascii_lower
from tidyvault.operators.edit_distance import one_edit_pairs
from tidyvault.operators.filters import filter_without_pushdown
from tidyvault.operators.joins import find_hot_keys, salted_join
from tidyvault.plans.staging.standardize import UNKNOWN_LAST_NAME
from tidyvault.sources.scratch import materialize

# Sentinel for a null email in join keys. Safe because staged emails are never empty.
NO_EMAIL = ""

# Records with equal values in these columns form one variant and match the same other records.
VARIANT_COLUMNS = ("birth_date", "name", "email")


def near_duplicate_pairs(staged: DataFrame) -> DataFrame:
    """Return record pairs with the same birth date, names within one edit and no shared email.

    Edit distance is evaluated on distinct names, and emails are compared between their variants.
    Only matching variants are expanded to records, so the cost scales with the output size:
    a common birth date or a heavily duplicated record adds no comparisons.
    """
    records = materialize(_prepare_for_matching(staged))
    variants = materialize(
        records.groupBy(*VARIANT_COLUMNS).agg(
            F.count("*").alias("size"), F.min("raw_id").alias("id")
        )
    )
    matches = materialize(_matching_variants(variants))
    hot_keys = find_hot_keys(records, VARIANT_COLUMNS)

    def expand_side(pairs: DataFrame, side: str) -> DataFrame:
        keyed_pairs = pairs.withColumns(
            {"name": F.col(side)["name"], "email": F.col(side)["email"]}
        )
        joined = salted_join(
            records, keyed_pairs, VARIANT_COLUMNS, ["raw_id"], hot=hot_keys
        )
        return joined.withColumn(f"{side}_id", F.col("raw_id")).select(*pairs.columns)

    # A single-record variant already has that record's id, so most pairs need no join.
    with_ids = matches.withColumns(
        {f"{side}_id": F.col(side)["id"] for side in ("smaller", "larger")}
    )
    both_multi = F.col("smaller.size") > 1
    any_multi = F.col("larger.size") > 1
    half_expanded = expand_side(with_ids.filter(both_multi), "smaller").union(
        with_ids.filter(any_multi & ~both_multi)
    )
    pairs = with_ids.filter(~any_multi).union(expand_side(half_expanded, "larger"))

    ids = (F.col("smaller_id"), F.col("larger_id"))
    return pairs.filter(
        (F.col("smaller.id") != F.col("larger.id")) | (ids[0] < ids[1])
    ).select(
        F.least(*ids).alias("raw_id_a"),
        F.greatest(*ids).alias("raw_id_b"),
        "edit_count",
    )


def _prepare_for_matching(staged: DataFrame) -> DataFrame:
    is_complete = (
        F.col("first_name").isNotNull()
        & (F.col("last_name") != UNKNOWN_LAST_NAME)
        & F.col("birth_date").isNotNull()
    )
    return filter_without_pushdown(staged, is_complete).select(
        "raw_id",
        "birth_date",
        to_ascii_lower(F.concat("first_name", F.lit(" "), "last_name")).alias("name"),
        F.coalesce("email", F.lit(NO_EMAIL)).alias("email"),
    )


def _matching_names(variants: DataFrame) -> DataFrame:
    """Return name pairs one edit apart per birth date, plus self-pairs for repeated names."""
    names = materialize(
        variants.groupBy("birth_date", "name").agg(
            F.sum("size").alias("size"), F.min("id").alias("id")
        )
    )
    exact_matches = names.filter(F.col("size") > 1).select(
        "birth_date", "name", "name", F.lit(0)
    )
    fuzzy_matches = one_edit_pairs(names, "id", ["birth_date"], "name").select(
        "birth_date", "name_a", "name_b", F.lit(1).alias("edit_count")
    )
    return fuzzy_matches.union(exact_matches)


def _matching_variants(variants: DataFrame) -> DataFrame:
    """Return each pair of matching variants once, as ``smaller`` and ``larger``.

    Expanding the smaller variant first avoids joining again after a large one has fanned out.
    """

    def select_side(label: str) -> DataFrame:
        variant_struct = F.struct("size", "id", "name", "email").alias(label)
        return variants.select(
            "birth_date", F.col("name").alias(f"name_{label}"), variant_struct
        )

    a, b = F.col("a"), F.col("b")
    hot_keys = find_hot_keys(variants, ["birth_date", "name"])
    name_pairs = _matching_names(variants)
    with_a = salted_join(
        select_side("a"), name_pairs, ["birth_date", "name_a"], ["a"], hot=hot_keys
    )
    return (
        salted_join(
            select_side("b"), with_a, ["birth_date", "name_b"], ["b"], hot=hot_keys
        )
        .filter((a["email"] != b["email"]) | (a["email"] == NO_EMAIL))
        .filter((F.col("edit_count") > 0) | (a["id"] <= b["id"]))
        .select(
            "birth_date",
            F.least(a, b).alias("smaller"),
            F.greatest(a, b).alias("larger"),
            "edit_count",
        )
    )
