"""Filtering on columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Apply ``df.where(condition)`` while preventing predicate pushdown.

    Spark pushes a regular filter below a projection by inlining each column's full expression at
    every reference. For standardized fields, this repeats the parsing many times and generates a
    method too large to JIT-compile. A generator that yields zero or one row is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")
