"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyvault.operators.ordered import add_running_measures, total
from tidyvault.sources.scratch import materialize


def exact_summary(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the ``count``, ``mean``, ``median`` and ``max`` of the non-null values per key.

    Spark's ``median`` holds all distinct values of a group in one task's memory. This builds a
    histogram instead and selects the values with at most half of the rows on either side. With an
    even count there may be two such values, and the median is their mean.
    """
    value, frequency = F.col(column), F.col("_copies")
    histogram = materialize(
        df.filter(value.isNotNull())
        .groupBy(*keys, column)
        .agg(F.count("*").alias("_copies"))
    )
    cumulative_counts = add_running_measures(
        histogram,
        keys,
        [column],
        before={"_below": total(frequency)},
        after={"_above": total(frequency)},
    )
    is_middle = F.abs(F.col("_below") - F.col("_above")) <= frequency
    return cumulative_counts.groupBy(*keys).agg(
        F.sum(frequency).alias("count"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
        F.avg(F.when(is_middle, value)).alias("median"),
        F.max(value).alias("max"),
    )
