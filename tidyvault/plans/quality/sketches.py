"""Approximate aggregations that scan once and shuffle mergeable sketches instead of raw values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.sketches import sketch_merge_salt
from tidyvault.functions.text import empty_to_null
from tidyvault.operators.tallies import stack

# 2^14 registers give a standard error of 0.8%.
HLL_BITS = 14

# With 4,096 counters, the count error is at most 0.09% of the total row count.
TRACKED_VALUES = 3_000


def estimate_distinct_contacts(staged_df: DataFrame) -> DataFrame:
    """Count records and estimate distinct emails and phones per day, per month and overall.

    Only daily HyperLogLog sketches are built from the records; longer periods merge those sketches.
    """
    day, month = F.col("day"), F.col("month")
    daily_df = (
        staged_df.filter(F.col("created_at").isNotNull())
        .groupBy(F.col("created_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("email", HLL_BITS).alias("emails"),
            F.hll_sketch_agg(empty_to_null(F.col("phone")), HLL_BITS).alias("phones"),
        )
    )
    grain = (
        F.when(day.isNotNull(), "day")
        .when(month.isNotNull(), "month")
        .otherwise("total")
    )
    return (
        daily_df.withColumn("month", F.trunc(day, "month"))
        .rollup("month", "day")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("emails")).alias("email_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("phones")).alias("phone_estimate"),
        )
        .select(
            grain.alias("grain"),
            F.coalesce(day, month).alias("period_start"),
            "row_count",
            "email_estimate",
            "phone_estimate",
        )
    )


def frequent_values(
    df: DataFrame, fields: Mapping[str, Column], min_share: float
) -> DataFrame:
    """Find heavy hitters: non-null values of string ``fields`` in at least ``min_share`` of rows.

    Returns at most ``1 / min_share`` values per field, regardless of table size.
    """
    max_items_tracked = F.lit(TRACKED_VALUES)
    salted_groups = df.select(
        *[c.alias(name) for name, c in fields.items()], sketch_merge_salt()
    ).groupBy("_lane")
    partial_sketches_df = salted_groups.agg(
        F.count("*").alias("rows"),
        *[
            F.call_function(
                "approx_top_k_accumulate", F.col(name), max_items_tracked
            ).alias(name)
            for name in fields
        ],
    )

    def estimate_top_k(name: str) -> Column:
        merged_sketch = F.call_function(
            "approx_top_k_combine", F.col(name), max_items_tracked
        )
        return F.call_function(
            "approx_top_k_estimate", merged_sketch, max_items_tracked
        ).alias(name)

    # Put all salt buckets in one group: unlike a global aggregate, this merges nothing on empty input.
    return (
        partial_sketches_df.groupBy(F.col("_lane") >= 0)
        .agg(F.sum("rows").alias("rows"), *[estimate_top_k(name) for name in fields])
        .select(
            "rows",
            stack("column_name", {name: {"top": F.col(name)} for name in fields}),
        )
        .select("rows", "column_name", F.inline("top"))
        .filter(
            F.col("item").isNotNull() & (F.col("count") >= min_share * F.col("rows"))
        )
        .select(
            "column_name",
            F.col("item").alias("field_value"),
            F.col("count").alias("count_estimate"),
        )
    )


def frequent_contacts(staged_df: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Find likely placeholder emails, phones and birth dates by their high frequency."""
    fields = {
        "email": F.col("email"),
        "phone": empty_to_null(F.col("phone")),
        "birth_date": F.col("birth_date").cast("string"),
    }
    return frequent_values(staged_df, fields, min_share)
