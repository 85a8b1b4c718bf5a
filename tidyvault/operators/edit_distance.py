"""Exact edit distance joins that avoid all-pairs comparison.

Two strings at most k edits apart become equal after deleting at most k code points from each (Mor
and Fraenkel, "A hash code method for detecting and correcting spelling errors", 1982). Joining
on these deletion variants gives no false negatives. The number of distinct strings per variant
is bounded by the string length and alphabet size, not by the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidyvault.operators.id_sets import flag_ids
from tidyvault.operators.joins import lookup_join
from tidyvault.sources.scratch import materialize

SIGNATURE_PARTS = 4


def one_edit_pairs(
    df: DataFrame,
    id_column: str,
    blocking_keys: Sequence[str],
    column: str,
    *,
    swaps: bool = False,
) -> DataFrame:
    """Return pairs of strings that share ``blocking_keys`` and are exactly one edit apart.

    An edit is a code point insertion, deletion, substitution or, with ``swaps``, an adjacent
    transposition. Strings must be distinct within a block. Each pair appears once, smaller id
    first, with the non-blocking columns of both sides suffixed ``_a`` and ``_b``.

    Deletion variants are numerous, so they are generated only for candidate rows and shuffled as a
    hash and an id. ``df`` is scanned several times and should be cheap to read.
    """
    df = materialize(_filter_candidates(df, id_column, blocking_keys, column))
    variants = _deletion_variants(df, column, 1).select(
        F.xxhash64(*blocking_keys, "_form"), id_column
    )
    id_a, id_b = f"{id_column}_a", f"{id_column}_b"
    candidates = (
        variants.toDF("_form", id_a)
        .join(variants.toDF("_form", id_b).hint("merge"), "_form")
        .filter(F.col(id_a) < F.col(id_b))
        .drop("_form")
        .distinct()
    )

    def add_suffix(suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {c: c + suffix for c in df.columns if c not in blocking_keys}
        )

    text_a = F.col(f"{column}_a")
    text_b = F.col(f"{column}_b")
    is_match = F.levenshtein(text_a, text_b, 1) == 1
    if swaps:
        is_match |= _is_transposition(text_a, text_b)
    return (
        candidates.join(add_suffix("_a"), id_a)
        .join(add_suffix("_b"), [id_b, *blocking_keys])
        .filter(is_match)
    )


def join_within_edit_distance(
    df: DataFrame, column: str, words: DataFrame, word_column: str, max_edits: int
) -> DataFrame:
    """Join distinct strings in ``df`` to ``words`` within ``max_edits``, adding ``edit_count``.

    Strings that are too long to match any word are filtered out by length before the join.
    """
    max_word_length = words.agg(F.max(F.length(word_column))).first()[0] or 0
    candidates = df.filter(F.length(column) <= max_word_length + max_edits)
    return (
        _deletion_variants(candidates, column, max_edits)
        .join(_deletion_variants(words, word_column, max_edits), "_form")
        .drop("_form")
        .withColumn("edit_count", F.levenshtein(column, word_column, max_edits))
        .filter(F.col("edit_count") >= 0)
        .distinct()
    )


def _filter_candidates(
    df: DataFrame, id_column: str, blocking_keys: Sequence[str], column: str
) -> DataFrame:
    """Keep rows that share a blocking signature with another row.

    Most shared signatures have just two rows, so the aggregation's min and max give both ids.
    """
    signatures = _blocking_signatures(df, id_column, blocking_keys, column)
    min_max_ids = F.array(F.min(id_column), F.max(id_column)).alias("_ends")
    signature_counts = signatures.groupBy("_outline").agg(
        F.count("*").alias("_texts"), min_max_ids
    )
    shared_signatures = materialize(signature_counts.filter(F.col("_texts") > 1))
    frequent_signatures = shared_signatures.filter(F.col("_texts") > 2).select(
        "_outline"
    )
    candidate_ids = shared_signatures.select(F.explode("_ends").alias(id_column)).union(
        lookup_join(
            signatures, frequent_signatures, ["_outline"], [id_column], "left_semi"
        ).select(id_column)
    )
    if not isinstance(df.schema[id_column].dataType, IntegralType):
        return df.join(candidate_ids, id_column, "left_semi")
    flagged = flag_ids(df, id_column, candidate_ids, {"_shares": F.lit(True)})
    return flagged.filter("_shares").drop("_shares")


def _blocking_signatures(
    df: DataFrame, id_column: str, blocking_keys: Sequence[str], column: str
) -> DataFrame:
    """Generate signatures (``_outline``); strings one edit or transposition apart share at least one.

    If the shorter string has n code points, the common prefix and suffix cover at least n - 2.
    With segments of (n - 1) // ``SIGNATURE_PARTS`` code points, that is all but one segment, split
    between the prefix and the suffix. A string may be either the shorter or the longer of its pair.
    """
    text, width = F.col(column), F.col("_width")

    def get_segment_width(length: Column) -> Column:
        return (F.greatest(length - 1, F.lit(0)) / SIGNATURE_PARTS).cast("int")

    def build_signature(prefix_segments: int) -> Column:
        prefix = F.left(text, width * prefix_segments)
        suffix = F.right(text, width * (SIGNATURE_PARTS - 1 - prefix_segments))
        return F.xxhash64(*blocking_keys, F.lit(prefix_segments), prefix, suffix)

    widths = F.sequence(
        get_segment_width(F.length(text) - 1), get_segment_width(F.length(text))
    )
    signature = F.explode(F.array(*map(build_signature, range(SIGNATURE_PARTS))))
    with_widths = df.withColumn("_width", F.explode(widths))
    return with_widths.select(id_column, signature.alias("_outline"))


def _deletion_variants(df: DataFrame, column: str, max_deletions: int) -> DataFrame:
    """Explode each row into variants (``_form``) with up to ``max_deletions`` code points deleted.

    Deletions are applied right to left, and position 0 means no deletion. The last deletion applies
    only to the first code point in a run of identical ones; the rest would give duplicate variants.
    """
    variant = F.col("_form")
    pos = F.col("_place")
    one = F.lit(1)
    df = df.withColumns({"_form": F.col(column), "_place": F.length(column) + 1})
    for remaining in reversed(range(max_deletions)):
        positions = F.sequence(F.lit(0), F.greatest(pos - 1, F.lit(0)))
        df = df.withColumn("_place", F.explode(positions))
        if not remaining:
            df = df.filter(
                (pos < 2) | (variant.substr(pos, one) != variant.substr(pos - 1, one))
            )
        next_variant = F.when(
            pos > 0, F.overlay(variant, F.lit(""), pos, one)
        ).otherwise(variant)
        df = df.withColumn("_form", next_variant)
    return df.drop("_place")


def _is_transposition(text_a: Column, text_b: Column) -> Column:
    def is_transposed_at(pos: Column) -> Column:
        return F.overlay(text_a, F.reverse(text_a.substr(pos, F.lit(2))), pos) == text_b

    return F.exists(F.sequence(F.lit(1), F.length(text_a)), is_transposed_at)
