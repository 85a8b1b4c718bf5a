"""Classify and estimate the changes to a table since its backup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.sketches import sketch_merge_salt, row_fingerprint
from tidyvault.functions.text import concat_matching_names

# A sketch of 2^15 hashes estimates a fraction with a standard error below 0.003.
SKETCH_BITS = 15


def changes_by_key(base: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Classify keys whose rows differ as ADDED, REMOVED, CHANGED (with column names) or AMBIGUOUS.

    The key need not be unique; a change is ambiguous if either snapshot has multiple distinct rows
    for it. Null keys and duplicate counts are ignored.
    """
    fields = [column for column in base.columns if column != key]
    in_base, in_current = F.col("_was"), F.col("_now")
    tagged = base.withColumn("_was", F.lit(True)).unionByName(
        current.withColumn("_was", F.lit(False))
    )
    key_summary = (
        tagged.dropna(subset=key)
        .groupBy(key, *fields)
        .agg(F.bool_or(in_base).alias("_was"), F.bool_or(~in_base).alias("_now"))
        .groupBy(key)
        .agg(
            F.bool_or(in_base != in_current).alias("differs"),
            F.count_if(in_base).alias("old_rows"),
            F.count_if(in_current).alias("new_rows"),
            F.any_value(F.when(~in_current, F.struct(*fields)), True).alias("old"),
            F.any_value(F.when(~in_base, F.struct(*fields)), True).alias("new"),
        )
    )
    is_one_to_one = (F.col("old_rows") == 1) & (F.col("new_rows") == 1)
    change_type = (
        F.when(F.col("old_rows") == 0, "ADDED")
        .when(F.col("new_rows") == 0, "REMOVED")
        .when(is_one_to_one, "CHANGED")
        .otherwise("AMBIGUOUS")
    )
    changed_columns = concat_matching_names(
        {f: ~F.col("old")[f].eqNullSafe(F.col("new")[f]) for f in fields}
    )
    return key_summary.filter("differs").select(
        key,
        change_type.alias("change_type"),
        F.when(is_one_to_one, changed_columns).alias("changed_columns"),
    )


def estimate_change(base: DataFrame, current: DataFrame) -> DataFrame:
    """Estimate the fraction of distinct rows that appear in only one of the two snapshots.

    Returns one row with the row count of ``current`` and that fraction. Each snapshot is scanned
    into a theta sketch without shuffling its rows, which is far cheaper than the differential
    backup it helps to decide on. Identical sets of rows give exactly 0.
    """

    def build_sketches(df: DataFrame, is_current: bool) -> DataFrame:
        return (
            df.select(
                sketch_merge_salt(), row_fingerprint(df.columns).alias("fingerprint")
            )
            .groupBy("_lane")
            .agg(
                F.count("*").alias("rows"),
                F.theta_sketch_agg("fingerprint", SKETCH_BITS).alias("sketch"),
            )
            .withColumn("is_current", F.lit(is_current))
        )

    def merge_sketches(condition: Column) -> Column:
        return F.theta_union_agg(F.when(condition, F.col("sketch")), SKETCH_BITS)

    is_current = F.col("is_current")
    old = F.col("old")
    new = F.col("new")
    estimate = F.theta_sketch_estimate
    changed_count = estimate(F.theta_difference(old, new)) + estimate(
        F.theta_difference(new, old)
    )
    fraction = F.try_divide(
        changed_count, changed_count + estimate(F.theta_intersection(old, new))
    )
    return (
        build_sketches(base, False)
        .union(build_sketches(current, True))
        .agg(
            F.zeroifnull(F.sum(F.when(is_current, F.col("rows")))).alias("row_count"),
            merge_sketches(~is_current).alias("old"),
            merge_sketches(is_current).alias("new"),
        )
        .select("row_count", F.coalesce(fraction, F.lit(0.0)).alias("changed_share"))
    )
