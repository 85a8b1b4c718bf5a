"""Data profiling for raw fields and the effects of standardization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.text import shape
from tidyvault.operators.tallies import stack, aggregate_by_label
from tidyvault.plans.staging.rules import unusable_fields
from tidyvault.plans.staging.standardize import stage, with_raw_fields
from tidyvault.sources.schemas import CUSTOMER_FIELDS


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string columns: null, blank, padded and distinct counts, max length and top value."""
    value, frequency = F.col("value"), F.col("copies")
    histogram_df = (
        df.select(
            stack("column_name", {name: {"value": F.col(name)} for name in columns})
        )
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("copies"))
    )
    defaults = {"value": F.lit(None).cast("string"), "copies": F.lit(0)}
    defaults_df = df.sparkSession.range(1, numPartitions=1).select(
        stack("column_name", dict.fromkeys(columns, defaults))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency).otherwise(0))

    is_blank = F.trim(value) == ""
    most_frequent = F.min(
        F.when(~is_blank, F.struct((-frequency).alias("rarity"), value))
    )
    return (
        histogram_df.union(defaults_df)
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(is_blank).alias("blank_count"),
            count_rows_where(~is_blank & (F.trim(value) != value)).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["rarity"]).alias("top_count"),
        )
    )


def cleansing_impact(raw_df: DataFrame) -> DataFrame:
    """Count the values per field that standardization keeps, rewrites, sets to null or fills."""

    def count_outcomes(field: str) -> dict[str, Column]:
        before = F.col("received")[field]
        after = F.col(field).cast("string")
        return {
            "unchanged_count": F.count_if(before.eqNullSafe(after)),
            "rewritten_count": F.count_if(before != after),
            "nulled_count": F.count_if(before.isNotNull() & after.isNull()),
            "filled_count": F.count_if(before.isNull() & after.isNotNull()),
        }

    counts_by_field = {field: count_outcomes(field) for field in CUSTOMER_FIELDS}
    return aggregate_by_label(
        stage(with_raw_fields(raw_df)), "column_name", counts_by_field
    )


def value_patterns(raw_df: DataFrame) -> DataFrame:
    """Count rows and validation failures for each raw phone and birth date format."""
    is_invalid = unusable_fields()
    fields = {
        "phone": {
            "pattern": shape(F.col("received.phone")),
            "fails": is_invalid["phone"],
        },
        "birth_date": {
            "pattern": shape(F.col("received.birth_date")),
            "fails": is_invalid["date"],
        },
    }
    return (
        stage(with_raw_fields(raw_df))
        .select(stack("column_name", fields))
        .groupBy("column_name", "pattern")
        .agg(
            F.count("*").alias("row_count"), F.count_if("fails").alias("failing_count")
        )
    )
